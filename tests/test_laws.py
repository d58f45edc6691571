"""Properties of summaries and verdicts."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwise.operators.reconcile import BILLING_MEASURES, reconcile_tolerance
from ledgerwise.operators.summarize import sum_by
from ledgerwise.plans import jobs

amounts = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=4,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), amounts), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=7))
def test_totals_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v decimal(18,4)")
    one = {r["k"]: r["v"] for r in sum_by(df.coalesce(1), ["k"], ["v"]).collect()}
    many = {r["k"]: r["v"] for r in sum_by(df.repartition(parts), ["k"], ["v"]).collect()}
    exact = {}
    for k, v in rows:
        exact[k] = exact.get(k, Decimal(0)) + v
    assert one == many == exact


def test_summary_reconciled_with_itself_matches(spark, tiny_dir):
    # Keys are unique within one system, so its summary serves as its own ledger.
    keyed = jobs.plan_for(spark, tiny_dir).keyed.where(F.col("source_system") == "sys_b")
    ledger = keyed.select(F.col("Concat_Key").alias("Matchkey"),
                          *[F.col(m.source).alias(m.ledger) for m in BILLING_MEASURES],
                          F.monotonically_increasing_id().alias("entry_id"))
    report = reconcile_tolerance(keyed, ledger).collect()
    assert len(report) == keyed.count() > 0
    assert {r["Match_Status"] for r in report} == {"Match"}


def test_threshold_never_adds_a_mismatch(spark, tiny_dir):
    rows = sorted(jobs.threshold_sweep(spark, tiny_dir).collect(), key=lambda r: r["threshold"])
    matches = [r["matches"] for r in rows]
    assert matches == sorted(matches)
    assert len({r["matches"] + r["mismatches"] for r in rows}) == 1


def test_strict_matches_are_default_matches(spark, tiny_dir):
    plan = jobs.plan_for(spark, tiny_dir)
    key = ["source_system", "practice", "period", "entry_id"]
    default = plan.tolerance().where(F.col("Match_Status") == "Match").select(*key)
    strict = plan.tolerance(strict=True).where(F.col("Match_Status") == "Match").select(*key)
    assert strict.exceptAll(default).count() == 0
    assert strict.count() <= default.count()


def test_ledger_upsert_in_parts_equals_all_at_once(spark, small_dir):
    from frames import spark_rows
    from ledgerwise.operators.ledger_checks import ledger_latest_lines, upsert_ledger_lines
    from ledgerwise.sources.tables import read_tables

    entries = read_tables(spark, small_dir).ledger_entries
    ids = F.col("entry_id") % 3
    merged = None
    for part in range(3):
        merged = upsert_ledger_lines(merged, entries.where(ids == part))
    latest = merged.where("latest").drop("latest")
    assert spark_rows(latest) == spark_rows(ledger_latest_lines(entries), latest.columns)
