"""Timing shifts, layout changes and the impact of changed specs, against brute force and SQL."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, permutations

import duckdb
import pytest

from frames import duck_query, spark_rows
from ledgerwise.operators.layout_changes import header_changes
from ledgerwise.plans import jobs, spec_changes
from ledgerwise.plans.billing_sql import TOLERANCE_RECONCILIATION_SQL

MONTH_SQL = "coalesce(try_strptime(period, '%Y-%m'), try_strptime(period, '%B_%Y'))"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_shifts_take_all_they_can_from_the_earliest_month_on(spark, request, folder):
    tables = request.getfixturevalue(folder)
    report = duck_query(tables, f"""SELECT source_system, practice, period, year({MONTH_SQL}) * 12 + month({MONTH_SQL}) AS month,
        EngageDiffCharges::VARCHAR AS charges, EngageDiffPayments::VARCHAR AS payments, EngageDiffAdjustments::VARCHAR AS adjustments
        FROM ({TOLERANCE_RECONCILIATION_SQL}) QUALIFY count(*) OVER (PARTITION BY source_system, practice, period) = 1""")
    series = defaultdict(dict)
    for row in report.itertuples():
        for measure in ("charges", "payments", "adjustments"):
            value = getattr(row, measure)
            series[row.source_system, row.practice, measure][row.month] = (row.period, round(float(value) * 10_000) if isinstance(value, str) else 0)
    expected = set()
    for key, months in series.items():
        left = {m: abs(v) for m, (_, v) in months.items()}
        for month in sorted(months):
            if month + 1 in months and months[month][1] * months[month + 1][1] < 0:
                shift = min(left[month], left[month + 1])
                left[month], left[month + 1] = left[month] - shift, left[month + 1] - shift
                if shift:
                    expected.add((*key, months[month][0], months[month + 1][0], months[month][1], months[month + 1][1], shift))
    found = {tuple(int(x * 10_000) if i > 4 else x for i, x in enumerate(r)) for r in jobs.explain_timing_shifts(spark, tables).collect()}
    assert found == expected and expected


def test_fewest_headers_count_as_moved():
    assert header_changes(["a", "b", "c"], ["a", "x", "c", "d"]) == [("renamed", "x", "b"), ("added", "d", None)]
    assert header_changes(["a"], ["b"]) == [("renamed", "b", "a")] and header_changes(["a", "b"], ["b"]) == [("dropped", None, "a")]
    before = "abcde"
    for after in permutations(before):
        in_order = lambda stay: [after[i] for i in stay] == sorted(after[i] for i in stay)
        stay = next(s for n in range(5, 0, -1) for s in combinations(range(5), n) if in_order(s))
        assert {h for _, h, _ in header_changes(before, after)} == {h for i, h in enumerate(after) if i not in stay}


def test_layouts_are_compared_with_the_delivery_before(spark, small_dir):
    plan = jobs.plan_for(spark, small_dir)
    order = defaultdict(list)
    for r in plan.selected.where("headers is not null").collect():
        order[r.source_system, r.practice, r.extension].append((r.modified_at, r.file_id, list(dict.fromkeys(h.strip().lower() for h in r.headers))))
    expected = {(b[1], a[1], *c) for files in order.values() for a, b in zip(sorted(files), sorted(files)[1:]) for c in header_changes(a[2], b[2])}
    assert {tuple(r) for r in jobs.layout_changes(spark, small_dir).collect()} == expected and expected


def reports(tables: str, change: str) -> dict:
    con = duckdb.connect()
    for name in ("export_files", "export_rows", "ledger_entries", "source_systems", "header_maps"):
        con.execute(f"CREATE TABLE {name} AS FROM '{tables}/{name}.parquet'")
    con.execute(change)
    rows = con.execute(f"""SELECT source_system, practice, strftime({MONTH_SQL}, '%Y-%m'), max(Match_Status), max(has_ledger_row),
        max(MTDcharges), max(MTDpayments), max(EngageAdjustments) FROM ({TOLERANCE_RECONCILIATION_SQL}) GROUP BY 1, 2, 3""").fetchall()
    return {r[:3]: r[3:] for r in rows}


def test_impact_lists_what_a_changed_spec_changes(spark, small_dir):
    old = reports(small_dir, "")
    new = reports(small_dir, """UPDATE source_systems SET period_format = '%Y-%m' WHERE system_code = 'sys_c';
        UPDATE header_maps SET target_column = CASE target_column WHEN 'Charge' THEN 'MTDcharges' WHEN 'Total Payment' THEN 'MTDpayments'
        WHEN 'Adjustment' THEN 'EngageAdjustments' ELSE target_column END WHERE system_code = 'sys_d'""")
    none = (None,) * 5
    expected = {(*k, *old.get(k, none), *new.get(k, none)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {tuple(r) for r in spec_changes.spec_change_impact(spark, small_dir).collect()} == expected and expected
    assert spark_rows(spec_changes.spec_change_impact(spark, small_dir, {"sys_b": spec_changes.SpecChange()})) == []
    with pytest.raises(ValueError):
        spec_changes.spec_change_impact(spark, small_dir, {"sys_b": spec_changes.SpecChange(period_format="%Q")})
