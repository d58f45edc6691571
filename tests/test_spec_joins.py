"""Rows meet their system's spec without being dealt out by system, which would leave one task per system."""

from __future__ import annotations

from ledgerwise.operators.reports import provider_totals
from ledgerwise.sources.tables import read_tables


def test_rows_are_not_shuffled_by_system(spark, tiny_dir):
    systems = read_tables(spark, tiny_dir).spec.systems()
    detail = spark.range(9).selectExpr("string(id) source_system", "string(id) practice", "string(id) period", "string(id) DBPracticeName",
                                       "cast(id as decimal(38,4)) MTDcharges")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # Spark doesn't know how small the derived table is
    try:
        plan = provider_totals(detail, systems)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(source_system" in plan  # the totals themselves
    assert not any("SortMergeJoin" in line and "source_system" in line for line in plan.splitlines())
