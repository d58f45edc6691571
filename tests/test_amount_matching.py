"""Ledger lines paired with practice-months by amounts, against the best of all pairings."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from functools import cache

import pytest

from frames import duck_query
from ledgerwise.operators.amount_matching import match_by_amounts
from ledgerwise.plans import jobs
from ledgerwise.plans.billing_sql import LEDGER_ONLY_KEYS_SQL, TOLERANCE_RECONCILIATION_SQL

LINE = "entry_id long, matchkey string, engage_charges decimal(18,2), engage_payments decimal(18,2), engage_adjustments decimal(18,2)"
MONTH = ("source_system string, practice string, period string, period_month date, "
         "MTDcharges decimal(38,4), MTDpayments decimal(38,4), EngageAdjustments decimal(38,4)")


def distance(line, month, percent=1):
    """Distance of a line and a month, or None where they may not pair; both are (calendar month, amounts)."""
    if None in line[1] or None in month[1] or line[0] not in (None, month[0]):
        return None
    apart = [abs(a - b) for a, b in zip(line[1], month[1])]
    return sum(apart) if all(100 * d <= percent * abs(b) for d, b in zip(apart, month[1])) else None


def best_pairing(lines, months):
    """(-pairs, total distance) of the best pairing, trying every choice."""
    @cache
    def best(i, used):
        if i == len(lines):
            return 0, Decimal(0)
        found = [best(i + 1, used)]
        for j, month in enumerate(months):
            d = distance(lines[i], month)
            if d is not None and not used >> j & 1:
                pairs, total = best(i + 1, used | 1 << j)
                found.append((pairs - 1, total + d))
        return min(found)

    return best(0, 0)


# Made-up amounts: close ones that compete, copies, zeros, negative ones and nulls.
def made_up(seed):
    pick = random.Random(seed)
    near = lambda: Decimal(10_000 + pick.randrange(-110, 110))
    amounts = lambda: pick.choice([(near(), Decimal(0), Decimal(0)), (near(), Decimal(500), Decimal(-70)), (Decimal(0),) * 3, (near(), None, near())])
    lines = [(pick.choice([None, "2024-03", "2024-04"]), amounts()) for _ in range(11)]
    months = [(pick.choice(["2024-03", "2024-04"]), amounts()) for _ in range(9)]
    return lines + lines[:2], months + months[:1]


@pytest.mark.parametrize("seed, max_links", [(1, 5000), (2, 5000), (3, 5000), (1, 0)])
def test_pairing_is_the_best_of_all(spark, seed, max_links):
    lines, months = made_up(seed)
    keys = {None: "no label", "2024-03": "Elm_March_2024", "2024-04": "Elm_2024-04"}
    line_rows = spark.createDataFrame([(i, keys[m], *a) for i, (m, a) in enumerate(lines)], LINE)
    month_rows = spark.createDataFrame([("sys", f"p{j}", m, date.fromisoformat(m + "-01"), *a) for j, (m, a) in enumerate(months)], MONTH)
    found = match_by_amounts(line_rows, month_rows, max_links_in_task=max_links).collect()
    for r in found:
        assert r["distance"] == distance(lines[r["entry_id"]], months[int(r["practice"][1:])])
    assert len({r["entry_id"] for r in found}) == len({r["practice"] for r in found}) == len(found)
    assert (-len(found), sum(r["distance"] for r in found)) == best_pairing(lines, months) and found


def test_tables_without_rows_and_wrong_shares(spark):
    none = spark.createDataFrame([], LINE), spark.createDataFrame([], MONTH)
    assert match_by_amounts(*none).collect() == []
    with pytest.raises(ValueError):
        match_by_amounts(*none, percent=100)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_delivered_tables_are_paired(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pairs = duck_query(tables, f"""WITH l AS ({LEDGER_ONLY_KEYS_SQL}), m AS ({TOLERANCE_RECONCILIATION_SQL})
        SELECT l.entry_id, m.source_system, m.practice, m.period FROM l JOIN m ON NOT m.has_ledger_row
          AND 100 * abs(l.engage_charges - m.MTDcharges) <= abs(m.MTDcharges)
          AND 100 * abs(l.engage_payments - m.MTDpayments) <= abs(m.MTDpayments)
          AND 100 * abs(l.engage_adjustments - m.EngageAdjustments) <= abs(m.EngageAdjustments)""")
    allowed = {tuple(r) for r in pairs.itertuples(index=False)}
    found = [(r["entry_id"], r["source_system"], r["practice"], r["period"]) for r in jobs.match_unkeyed_ledger_lines(spark, tables).collect()]
    print(len(allowed), len(found))
    assert set(found) <= allowed and len({r[1:] for r in found}) == len(found)
