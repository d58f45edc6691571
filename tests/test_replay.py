"""Verdict changes between month ends equal a reconciliation repeated for every month end."""

from __future__ import annotations

import duckdb
import pytest

from ledgerwise.plans import billing_sql, jobs

COMPARED = ("Match_Status", "has_ledger_row", "MTDcharges", "MTDpayments", "EngageAdjustments",
            "Engage_Charges", "Engage_Payments", "Engage_Adjustments")
CLOSES = [f"{y}-{m:02}-01" for y in range(2023, 2027) for m in range(1, 13)][1:45]


def reports_at_closes(tables_dir: str):
    """Per close, the whole report over what had arrived by then: practice-month to compared values."""
    con = duckdb.connect()
    for name in ("source_systems", "header_maps", "export_rows"):
        con.execute(f"CREATE TABLE {name} AS FROM '{tables_dir}/{name}.parquet'")
    for close in CLOSES:
        con.execute(f"CREATE OR REPLACE VIEW export_files AS FROM '{tables_dir}/export_files.parquet' WHERE modified_at < '{close}'")
        con.execute(f"""CREATE OR REPLACE VIEW ledger_entries AS
            SELECT DISTINCT ON (matchkey) line_id AS entry_id, * EXCLUDE (line_id), NULL::VARCHAR AS memo FROM '{tables_dir}/ledger_loads.parquet'
            WHERE loaded_at < '{close}' AND matchkey IS NOT NULL ORDER BY matchkey, loaded_at DESC, line_id DESC""")
        rows = con.execute(f"SELECT source_system, practice, period, {', '.join(COMPARED)} FROM ({billing_sql.TOLERANCE_RECONCILIATION_SQL})")
        yield close, {r[:3]: r[3:] for r in rows.fetchall()}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_changes_equal_repeated_reconciliation(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    expected, before, gone = set(), {}, (None,) * len(COMPARED)
    for close, report in reports_at_closes(tables_dir):
        for month in report.keys() | before.keys():
            new, old = report.get(month, gone), before.get(month, gone)
            if new[:2] != old[:2]:
                expected.add((close, *month, *new[:2], old[0], new[2:5] != old[2:5], new[5:] != old[5:]))
        before = report
    found = [(str(r[0]), *r[1:]) for r in jobs.reconcile_at_month_ends(spark, tables_dir).collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == expected
