"""Systems from passed specs, and exports that look incomplete."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duck_query, spark_rows
from ledgerwise.operators.completeness import partial_exports
from ledgerwise.plans import billing_sql
from ledgerwise.plans.new_systems import NEW_SYSTEMS, reconcile_new_systems, spec_tables
from ledgerwise.session import output_dir
from ledgerwise.sinks.outputs import OutputArea
from ledgerwise.sources.tables import read_tables


def test_configured_specs_give_the_tolerance_report_and_others_keep_their_rows(spark, tiny_dir):
    whole = reconcile_new_systems(spark, tiny_dir, read_tables(spark, tiny_dir).spec)
    assert_same_rows(whole, duck_query(tiny_dir, billing_sql.TOLERANCE_RECONCILIATION_SQL))
    others = spark_rows(whole.where("source_system not in ('sys_d', 'sys_e')"))
    new = reconcile_new_systems(spark, tiny_dir)
    assert {r[0] for r in new.select("source_system").distinct().collect()} <= {"sys_d", "sys_e"} and new.count() > 0
    kept = OutputArea(spark, output_dir(spark, tiny_dir)).read("combined_report").where("source_system not in ('sys_d', 'sys_e')")
    assert spark_rows(kept.select(*whole.columns)) == others


def test_two_specs_of_one_system_are_rejected(spark):
    with pytest.raises(ValueError):
        spec_tables(spark, [NEW_SYSTEMS[0], NEW_SYSTEMS[0]])


def test_only_months_far_below_the_others_are_flagged(spark):
    sizes = {"north": [100, 104, 98, 30, 101], "south": [10, 90, 40, 70, 20], "new": [50, 50, 5]}
    rows = [("s", p, f"m{m}", m, f"/{p}/{m}", True) for p, months in sizes.items() for m, n in enumerate(months) for _ in range(n)]
    rows += [("s", "north", None, 9, "/north/9", True), ("s", "north", "m3", 3, "/north/3", False)]
    found = partial_exports(spark.createDataFrame(
        rows, "source_system string, practice string, period string, file_id int, file_path string, kept boolean")
        .selectExpr("*", "date'2024-01-05' period_date")).collect()
    assert [(r.practice, r.period, r.file_rows, r.usual_rows) for r in found] == [("north", "m3", 30, 100.5)]
