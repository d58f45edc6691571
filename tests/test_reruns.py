"""Registered jobs run again over changed tables: new totals, replaced outputs, merged ledger loads."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck_query
from ledgerwise.plans import billing_sql as S
from ledgerwise.plans import delivery
from ledgerwise.session import output_dir
from ledgerwise.sinks.outputs import OutputArea

DELIVERED_SQL = {
    "standardize_all_systems": S.STANDARDIZED_SUMMARY_SQL,
    "standardize_detail_rows": S.STANDARDIZED_DETAIL_ROWS_SQL,
    "reconcile_exact_report": S.EXACT_RECONCILIATION_SQL,
    "reconcile_tolerance_report": S.TOLERANCE_RECONCILIATION_SQL,
    "reconcile_strict_report": S.STRICT_RECONCILIATION_SQL,
    "write_combined_outputs": S.TOLERANCE_RECONCILIATION_SQL,
    "stage_system_summary": S.STANDARDIZED_SUMMARY_SQL + " WHERE source_system = 'sys_b'",
    "file_audit": S.FILE_AUDIT_REPORT_SQL,
    "quarantine_unreadable_files": S.QUARANTINED_FILES_SQL,
    "ledger_latest_lines": S.LATEST_LEDGER_LINES_SQL,
    "ledger_upsert_history": S.LEDGER_HISTORY_SQL,
    "mismatch_source_rows": S.MISMATCHED_SOURCE_ROWS_SQL,
    "standardize_named_aggregates": S.NAMED_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(DELIVERED_SQL))
def test_delivered_result_matches_sql(spark, tiny_dir, name):
    assert_same_rows(getattr(delivery, name)(spark, tiny_dir), duck_query(tiny_dir, DELIVERED_SQL[name]))


@pytest.fixture
def own_tables(tiny_dir, tmp_path) -> str:
    copy = tmp_path / "tables"
    copy.mkdir()
    for table in Path(tiny_dir).glob("*.parquet"):
        shutil.copyfile(table, copy / table.name)
    return str(copy)


def _keep(spark, tables_dir: str, table: str, condition: str) -> None:
    path = f"{tables_dir}/{table}.parquet"
    kept = spark.read.parquet(path).where(condition).toPandas()
    kept.to_parquet(path, coerce_timestamps="us")


def test_changed_deliveries_give_new_totals(spark, own_tables):
    before = delivery.standardize_all_systems(spark, own_tables).count()
    _keep(spark, own_tables, "export_files", "file_id % 2 = 0")
    after = delivery.standardize_all_systems(spark, own_tables)
    assert 0 < after.count() < before
    assert_same_rows(after, duck_query(own_tables, S.STANDARDIZED_SUMMARY_SQL))
    area = OutputArea(spark, output_dir(spark, own_tables))
    assert area.read("combined_summary").count() == after.count()
    assert area.read("file_audit").count() == duck_query(own_tables, S.FILE_AUDIT_REPORT_SQL).shape[0]


def test_later_ledger_loads_update_the_stored_table(spark, own_tables, tiny_dir):
    middle = spark.read.parquet(f"{tiny_dir}/ledger_entries.parquet").agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    _keep(spark, own_tables, "ledger_entries", f"unix_micros(cast(loaded_at as timestamp)) <= {middle}")
    first = delivery.ledger_latest_lines(spark, own_tables).count()
    shutil.copyfile(f"{tiny_dir}/ledger_entries.parquet", f"{own_tables}/ledger_entries.parquet")
    for _ in range(2):  # a load is merged once
        merged = delivery.ledger_latest_lines(spark, own_tables)
        assert_same_rows(merged, duck_query(tiny_dir, S.LATEST_LEDGER_LINES_SQL))
    assert first < merged.count()
