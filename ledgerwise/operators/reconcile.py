"""Reconciliation of summary totals with a ledger.

Every system's summary rows get a key ``practice + '_' + period``; all systems
are unioned first and joined with the ledger once (no per-system ledger
re-reads). Spark picks broadcast or sort-merge from the runtime sizes; no hint
is given, since the ledger grows with the data. A practice present in two
systems is compared once per system and never summed across systems.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.verdicts import (match_key, variance, variance_percent,
                                           verdict_exact, verdict_tolerance)
from ledgerwise.sources.ledger import LEDGER_KEY, read_ledger


@dataclass(frozen=True)
class MeasurePair:
    """A summary measure, its ledger counterpart and the derived column names."""

    source: str
    ledger: str
    diff: str
    percent: str


# The three measure pairs of the billing reports.
BILLING_MEASURES = (
    MeasurePair("MTDcharges", "Engage_Charges", "EngageDiffCharges", "EngageDiffCharges_Perc"),
    MeasurePair("MTDpayments", "Engage_Payments", "EngageDiffPayments", "EngageDiffPayments_Perc"),
    MeasurePair("EngageAdjustments", "Engage_Adjustments", "EngageDiffAdjustments",
                "EngageDiffAdjustments_Perc"),
)

CONCAT_KEY = "Concat_Key"
DEFAULT_THRESHOLD = 25.0

EXACT_COLUMNS = ["source_system", "entry_id", "Concat_Key", "MTDcharges", "MTDpayments",
                 "Engage_Charges", "Engage_Payments", "EngageAdjustments", "Engage_Adjustments",
                 "EngageDiffCharges", "EngageDiffPayments", "EngageDiffAdjustments", "Match_Status"]

WIDE_COLUMNS = ["source_system", "practice", "period", "MTDcharges", "MTDpayments",
                "EngageAdjustments", "Concat_Key", "entry_id", "Engage_Charges",
                "Engage_Payments", "Engage_Adjustments", "EngageDiffCharges",
                "EngageDiffPayments", "EngageDiffAdjustments", "EngageDiffCharges_Perc",
                "EngageDiffPayments_Perc", "EngageDiffAdjustments_Perc", "Match_Status",
                "Comment", "has_ledger_row"]


def with_match_key(summary: DataFrame, practice: str = "practice", period: str = "period") -> DataFrame:
    """Add ``Concat_Key`` to summary rows."""
    return summary.withColumn(CONCAT_KEY, match_key(F.col(practice), F.col(period)))


def join_ledger(keyed: DataFrame, ledger: DataFrame, how: str,
                key: str = CONCAT_KEY, ledger_key: str = LEDGER_KEY) -> DataFrame:
    """Equi-join summary keys with ledger keys, byte for byte.

    ``how`` is ``inner`` (unmatched summary rows vanish) or ``left`` (they stay,
    with null ledger columns). A duplicated ledger key gives one row per line.
    ``has_ledger_row`` tells the two kinds of left-join rows apart.
    """
    marked = ledger.withColumn("has_ledger_row", F.lit(True))
    joined = keyed.join(marked, keyed[key] == marked[ledger_key], how).drop(marked[ledger_key])
    return joined.withColumn("has_ledger_row", F.coalesce(F.col("has_ledger_row"), F.lit(False)))


def add_variances(df: DataFrame, measures=BILLING_MEASURES) -> DataFrame:
    """Signed variance per measure pair."""
    return df.select("*", *[variance(F.col(m.source), F.col(m.ledger)).alias(m.diff) for m in measures])


def add_percents(df: DataFrame, measures=BILLING_MEASURES, strict: bool = False) -> DataFrame:
    """Variance percentage per measure pair (see ``variance_percent``)."""
    return df.select("*", *[variance_percent(F.col(m.diff), F.col(m.source), strict).alias(m.percent)
                            for m in measures])


def reconcile_exact(keyed: DataFrame, ledger: DataFrame, measures=BILLING_MEASURES) -> DataFrame:
    """Inner join and exact verdict: ``Match`` only when every variance is 0."""
    joined = add_variances(join_ledger(keyed, ledger, "inner"), measures)
    return joined.withColumn("Match_Status", verdict_exact([F.col(m.diff) for m in measures]))


def reconcile_tolerance(keyed: DataFrame, ledger: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                        strict: bool = False, measures=BILLING_MEASURES) -> DataFrame:
    """Left join and tolerance verdict: ``Match`` when every percentage is within the threshold.

    By default rows without a ledger row, blank ledger cells and negative
    source totals pass; ``strict`` makes them fail.
    """
    joined = add_percents(add_variances(join_ledger(keyed, ledger, "left"), measures), measures, strict)
    return (joined
            .withColumn("Match_Status", verdict_tolerance([F.col(m.percent) for m in measures], threshold))
            .withColumn("Comment", F.lit("")))


def exact_report(reconciled: DataFrame) -> DataFrame:
    """The compact eleven-column report, with the system in front."""
    return reconciled.select(*EXACT_COLUMNS)


def wide_report(reconciled: DataFrame) -> DataFrame:
    """The wide report: summary, key, ledger, variances, percentages, verdict."""
    return reconciled.select(*WIDE_COLUMNS)


def reconcile_repaired(keyed: DataFrame, ledger_entries: DataFrame, repairs: DataFrame,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The wide report after joining ledger lines under their repaired keys.

    A repair is accepted when all candidates in ``repairs`` for a line name one
    key; other lines keep their own. ``matchkey`` is the key as written and
    ``repaired`` marks rows whose line joined by a repair. ``Strict_Status`` and
    ``Strict_Before`` are the strict verdicts with and without repairs, so naming
    problems are the repaired rows that go from ``Mismatch`` to ``Match``.
    """
    accepted = (repairs.groupBy("entry_id")
                .agg(F.min("repaired_key").alias("repaired_key"), F.max("repaired_key").alias("_last"))
                .where(F.col("repaired_key") == F.col("_last")).drop("_last"))
    lines = (read_ledger(ledger_entries).join(accepted, "entry_id", "left")
             .withColumns({"matchkey_written": F.col(LEDGER_KEY), "repaired": F.col("repaired_key").isNotNull(),
                           LEDGER_KEY: F.coalesce("repaired_key", LEDGER_KEY)}))
    strict = verdict_tolerance([variance_percent(F.col(m.diff), F.col(m.source), strict=True) for m in BILLING_MEASURES], threshold)
    month = ["source_system", "practice", "period"]
    passed = (reconcile_tolerance(keyed, read_ledger(ledger_entries), threshold, strict=True)
              .where("Match_Status = 'Match'").select(*month).distinct().withColumn("Strict_Before", F.lit("Match")))
    return (reconcile_tolerance(keyed, lines, threshold).withColumn("Strict_Status", strict)
            .join(passed, month, "left")
            .select(*WIDE_COLUMNS, F.col("matchkey_written").alias("matchkey"),
                    F.coalesce("repaired", F.lit(False)).alias("repaired"), "Strict_Status",
                    F.coalesce("Strict_Before", F.lit("Mismatch")).alias("Strict_Before")))
