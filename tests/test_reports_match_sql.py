"""Each report equals its independent DuckDB restatement on the sample tables."""

from __future__ import annotations

import pytest

from ledgerwise.plans import billing_sql as S
from ledgerwise.plans import jobs

from frames import assert_same_rows, duck_query

REPORT_SQL = {
    "scan_source_tree": S.SOURCE_TREE_SQL,
    "select_source_files": S.SELECTED_FILES_SQL,
    "latest_file_versions": S.LATEST_FILE_VERSIONS_SQL,
    "quarantine_unreadable_files": S.QUARANTINED_FILES_SQL,
    "normalize_headers": S.NORMALIZED_HEADERS_SQL,
    "map_columns": S.MAPPED_COLUMNS_SQL,
    "audit_headers": S.HEADER_AUDIT_SQL,
    "header_collisions": S.HEADER_COLLISIONS_SQL,
    "resolve_period": S.PERIOD_COLUMNS_SQL,
    "period_label": S.PERIOD_LABELS_SQL,
    "parse_amount": S.PARSED_AMOUNTS_SQL,
    "filter_not_empty": S.NOT_EMPTY_COUNTS_SQL,
    "standardize_detail_rows": S.STANDARDIZED_DETAIL_ROWS_SQL,
    "standardize_all_systems": S.STANDARDIZED_SUMMARY_SQL,
    "aggregate_named_functions": S.NAMED_AGGREGATES_SQL,
    "reconcile_exact_report": S.EXACT_RECONCILIATION_SQL,
    "reconcile_tolerance_report": S.TOLERANCE_RECONCILIATION_SQL,
    "reconcile_strict_report": S.STRICT_RECONCILIATION_SQL,
    "read_ledger": S.LEDGER_SQL,
    "ledger_validation": S.LEDGER_VALIDATION_SQL,
    "ledger_only_keys": S.LEDGER_ONLY_KEYS_SQL,
    "duplicate_ledger_keys": S.DUPLICATE_LEDGER_KEYS_SQL,
    "ledger_latest_lines": S.LATEST_LEDGER_LINES_SQL,
    "near_miss_keys": S.NEAR_MISS_KEYS_SQL,
    "verdict_counts_by_system_period": S.VERDICT_COUNTS_SQL,
    "top_variances": S.TOP_VARIANCES_SQL,
    "practice_in_many_systems": S.PRACTICE_IN_MANY_SYSTEMS_SQL,
    "threshold_sweep": S.THRESHOLD_SWEEP_SQL,
    "missing_export_months": S.MISSING_EXPORT_MONTHS_SQL,
    "cumulative_variance": S.CUMULATIVE_VARIANCE_SQL,
    "system_totals_by_month": S.SYSTEM_TOTALS_SQL,
    "practice_period_coverage": S.PRACTICE_PERIOD_COVERAGE_SQL,
    "strict_vs_default_diff": S.STRICT_VS_DEFAULT_SQL,
    "exact_vs_tolerance_diff": S.EXACT_VS_TOLERANCE_SQL,
    "provider_totals": S.PROVIDER_TOTALS_SQL,
    "month_over_month_change": S.MONTH_OVER_MONTH_SQL,
    "mismatch_streaks": S.MISMATCH_STREAKS_SQL,
    "unreconciled_practices": S.UNRECONCILED_PRACTICES_SQL,
    "summary_vs_ledger_totals": S.SUMMARY_VS_LEDGER_SQL,
    "order_report": S.ORDERED_REPORT_SQL,
    "late_delivery_report": S.LATE_DELIVERIES_SQL,
    "review_outcome_rates": S.REVIEW_OUTCOME_RATES_SQL,
    "reviewed_mismatch_backlog": S.REVIEW_BACKLOG_SQL,
    "restated_file_changes": S.RESTATED_FILES_SQL,
    "spec_validation": S.SPEC_PROBLEMS_SQL,
    "file_audit": S.FILE_AUDIT_REPORT_SQL,
    "data_quality_by_system": S.DATA_QUALITY_SQL,
    "first_sheet_cells": S.WORKBOOK_CELLS_SQL,
    "read_delimited_rows": S.DELIMITED_CELLS_SQL,
    "period_format_inventory": S.PERIOD_FORMS_SQL,
}

# The reports that carry the most logic, also checked on the tables with nulls,
# repeated rows and repeated keys.
ODD_TABLE_REPORTS = ("standardize_detail_rows", "standardize_all_systems", "reconcile_exact_report",
                     "reconcile_tolerance_report", "reconcile_strict_report", "file_audit",
                     "ledger_validation", "period_label")


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, tiny_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, tiny_dir), duck_query(tiny_dir, REPORT_SQL[name]))


@pytest.mark.parametrize("name", ODD_TABLE_REPORTS)
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_query(odd_dir, REPORT_SQL[name]))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_texts_of_a_group_can_run_together(spark, request, folder):
    tables = request.getfixturevalue(folder)
    first, every = "first(DBPracticeName ORDER BY", "string_agg(DBPracticeName, '' ORDER BY"
    assert first in S.STANDARDIZED_SUMMARY_SQL
    assert_same_rows(jobs.standardize_all_systems(spark, tables, text="concat"),
                     duck_query(tables, S.STANDARDIZED_SUMMARY_SQL.replace(first, every)))
