"""Scalar helpers on small inputs built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import parse_amount
from ledgerwise.functions.periods import parse_period, period_form, period_label, strftime_pattern
from ledgerwise.functions.text import normalize_header
from ledgerwise.functions.verdicts import variance, variance_percent, verdict_exact, verdict_tolerance

PERIODS = [
    ("2024-03-15", False, dt.date(2024, 3, 15), "Y-M-D"),
    (" 2024-3-5\t", False, dt.date(2024, 3, 5), "Y-M-D"),
    ("2024-03-15 00:00:00", False, dt.date(2024, 3, 15), "Y-M-D H:mm:ss"),
    ("2024-03-15 25:00:00", False, None, "unreadable"),
    ("2024-03", False, dt.date(2024, 3, 1), "Y-M"),
    ("2024_03", True, dt.date(2024, 3, 1), "Y-M"),
    ("2024_03", False, None, "unreadable"),
    ("3/15/2024", False, dt.date(2024, 3, 15), "M/D/Y"),
    ("03/15/2024", False, dt.date(2024, 3, 15), "M/D/Y"),
    ("3/15/2024 9:07", False, dt.date(2024, 3, 15), "M/D/Y H:mm"),
    ("March-2024", False, dt.date(2024, 3, 1), "MonthName-Y"),
    ("Mar-2024", False, dt.date(2024, 3, 1), "Mon-Y"),
    ("March 2024", False, dt.date(2024, 3, 1), "MonthName Y"),
    ("MARCH 2024", False, dt.date(2024, 3, 1), "MonthName Y"),
    ("Mar 2024", False, dt.date(2024, 3, 1), "Mon Y"),
    ("March_2024", True, dt.date(2024, 3, 1), "MonthName-Y"),
    ("3-2024", False, dt.date(2024, 3, 1), "M-Y"),
    ("2/29/2024", False, dt.date(2024, 2, 29), "M/D/Y"),
    ("2/29/2023", False, None, "unreadable"),
    ("2/30/2024", False, None, "unreadable"),
    ("2024-13", False, None, "unreadable"),
    ("15.03.2024", False, None, "unreadable"),
    ("45123", False, None, "unreadable"),
    ("Total", False, None, "unreadable"),
    ("Sept 2024", False, None, "unreadable"),
    ("n/a", False, None, "unreadable"),
    ("   ", False, None, "blank"),
    (None, False, None, "blank"),
]


def test_period_shapes(spark):
    df = spark.createDataFrame([(r, m) for r, m, _, _ in PERIODS], "raw string, month boolean")
    out = df.select("raw", "month", parse_period(F.col("raw"), F.col("month")).alias("d"),
                    period_form(F.col("raw"), F.col("month")).alias("form")).collect()
    got = {(r["raw"], r["month"]): (r["d"], r["form"]) for r in out}
    for raw, month, date, form in PERIODS:
        assert got[(raw, month)] == (date, form), raw


def test_period_labels(spark):
    df = spark.createDataFrame([("%Y-%m",), ("%B_%Y",), ("%b %y",)], "fmt string")
    out = df.select("fmt", period_label(F.lit(dt.date(2024, 3, 15)), strftime_pattern(F.col("fmt"))).alias("l"))
    assert {r["fmt"]: r["l"] for r in out.collect()} == {"%Y-%m": "2024-03", "%B_%Y": "March_2024",
                                                         "%b %y": "Mar 24"}


AMOUNTS = [("120", Decimal("120.0000")), (" -35.10 ", Decimal("-35.1000")), ("+5", Decimal("5.0000")),
           ("1.23455", Decimal("1.2346")), ("-1.23455", Decimal("-1.2346")), ("1,234.50", None),
           ("(12.00)", None), ("$15.00", None), ("NA", None), ("-", None), ("", None), (".5", None),
           ("5.", None), ("1e5", None), ("\t7\n", Decimal("7.0000")), (None, None)]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", parse_amount(F.col("raw")).alias("v")).collect()}
    for raw, value in AMOUNTS:
        assert got[raw] == value, raw


def test_header_normalization(spark):
    df = spark.createDataFrame([("  Date Post\t",), ("LEDGER DATE BY MONTH",), ("Ledger  Date by Month",)], "h string")
    got = [r["n"] for r in df.select(normalize_header(F.col("h")).alias("n")).collect()]
    assert got == ["date post", "ledger date by month", "ledger  date by month"]


# source, ledger, exact, tolerance, strict verdicts with a threshold of 25 (one measure varies).
VERDICTS = [
    ("equal", 100, 100, "Match", "Match", "Match"),
    ("inside", 100, 90, "Mismatch", "Match", "Match"),
    ("on the limit", 100, 75, "Mismatch", "Match", "Match"),
    ("just outside", 100, 74.99, "Mismatch", "Mismatch", "Mismatch"),
    ("ledger higher", 100, 130, "Mismatch", "Mismatch", "Mismatch"),
    ("divisor is the source", 80, 101, "Mismatch", "Mismatch", "Mismatch"),
    ("both zero", 0, 0, "Match", "Match", "Match"),
    ("zero source", 0, 5, "Mismatch", "Mismatch", "Mismatch"),
    ("negative source", -100, -900, "Mismatch", "Match", "Mismatch"),
    ("blank ledger cell", 100, None, "Mismatch", "Match", "Mismatch"),
]


@pytest.mark.parametrize("case", VERDICTS, ids=[v[0] for v in VERDICTS])
def test_verdicts(spark, case):
    _, source, ledger, exact, tolerance, strict = case
    df = spark.createDataFrame([(Decimal(str(source)), None if ledger is None else Decimal(str(ledger)))],
                               "s decimal(38,4), l decimal(18,2)")
    d = variance(F.col("s"), F.col("l"))
    row = df.select(
        verdict_exact([d, F.lit(0), F.lit(0)]).alias("exact"),
        verdict_tolerance([variance_percent(d, F.col("s")), F.lit(0.0), F.lit(0.0)], 25).alias("tolerance"),
        verdict_tolerance([variance_percent(d, F.col("s"), strict=True), F.lit(0.0), F.lit(0.0)], 25)
        .alias("strict")).first()
    assert (row["exact"], row["tolerance"], row["strict"]) == (exact, tolerance, strict)


def test_percent_values(spark):
    df = spark.createDataFrame([(Decimal("80"), Decimal("101")), (Decimal("0"), Decimal("5")),
                                (Decimal("-100"), Decimal("-900"))], "s decimal(38,4), l decimal(18,2)")
    d = variance(F.col("s"), F.col("l"))
    got = [(r["p"], r["q"]) for r in df.select(variance_percent(d, F.col("s")).alias("p"),
                                               variance_percent(d, F.col("s"), True).alias("q")).collect()]
    assert got == [(26.25, 26.25), (float("inf"), float("inf")), (-800.0, 800.0)]
