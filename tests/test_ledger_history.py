"""Ledger history, named aggregates and key repairs on small hand-written rows."""

from __future__ import annotations

import math

import pytest

from frames import spark_rows
from ledgerwise.operators.ledger_checks import extend_ledger_history, ledger_history
from ledgerwise.operators.reconcile import reconcile_repaired


def test_history_does_not_depend_on_the_order_of_loads(spark):
    rows = [(5, "a", 1, 10), (2, "a", 2, 10), (3, "a", 2, None), (4, "a", 3, None), (1, "b", 1, 7), (6, None, 1, 1)]
    lines = spark.createDataFrame(rows, "line_id long, matchkey string, day int, amount int").selectExpr(
        "line_id", "matchkey", "timestamp_seconds(day * 86400) loaded_at", "cast(amount as decimal(18,2)) engage_charges",
        "cast(1 as decimal(18,2)) engage_payments", "cast(null as decimal(18,2)) engage_adjustments")
    whole = ledger_history(lines)
    assert {r.line_id: (r.load_no, r.prev_line_id, r.restated) for r in whole.collect()} == {
        5: (1, None, None), 2: (2, 5, False), 3: (3, 2, True), 4: (4, 3, False), 1: (1, None, None)}
    stored = None
    for part in ("line_id in (3, 5)", "line_id in (4, 1)", "true"):
        stored = extend_ledger_history(stored, lines.where(part))
    assert spark_rows(stored) == spark_rows(whole)


def test_only_unambiguous_repairs_are_applied(spark):
    ten = "cast(10 as decimal(38,4))"
    keyed = spark.createDataFrame([("s", "North", "m"), ("s", "South", "m"), ("s", "East", "m")], "source_system string, practice string, period string").selectExpr(
        "*", f"{ten} MTDcharges", f"{ten} MTDpayments", f"{ten} EngageAdjustments", "practice || '_' || period Concat_Key")
    entries = spark.createDataFrame([(1, "north_m"), (2, "sooth_m"), (3, "East_m")], "entry_id long, matchkey string").selectExpr(
        "*", *[f"cast(10 as decimal(18,2)) engage_{a}" for a in ("charges", "payments", "adjustments")])
    repairs = spark.createDataFrame([(1, "North_m"), (1, "North_m"), (2, "South_m"), (2, "North_m")], "entry_id long, repaired_key string")
    rows = {r.practice: (r.entry_id, r.matchkey, r.repaired, r.Strict_Before, r.Strict_Status)
            for r in reconcile_repaired(keyed, entries, repairs).collect()}
    assert rows == {"North": (1, "north_m", True, "Mismatch", "Match"), "South": (None, None, False, "Mismatch", "Mismatch"),
                    "East": (3, "East_m", False, "Match", "Match")}
