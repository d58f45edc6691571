"""Jobs over the export rows read them once, and shuffle only what differs between the rows of a file."""

from __future__ import annotations

import re

import pytest

from ledgerwise.operators import insights, replay
from ledgerwise.plans import jobs
from ledgerwise.plans.delivery import NAMED_AGGREGATES


def scans_of_rows(df) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*export_rows", df._jdf.queryExecution().executedPlan().toString()))


def test_facts_of_a_file_stay_out_of_the_row_shuffle(spark, tiny_dir):
    plan = jobs.plan_for(spark, tiny_dir).detail._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "hashpartitioning(" in line and "row_no" in line]
    assert shuffled and not any(re.search(r"file_path|practice#|source_system", line) for line in shuffled)


@pytest.mark.parametrize("job", ["missing_export_months", "ledger_key_repair", "mismatch_cause_classifier",
                                 "reconcile_at_month_ends", "provider_totals_by_identity", "provider_name_normalization"])
def test_export_rows_are_read_once(spark, tiny_dir, monkeypatch, job):
    scans = []
    for module in (jobs, insights, replay):
        write = module.staged
        monkeypatch.setattr(module, "staged", lambda df, label, write=write: scans.append(scans_of_rows(df)) or write(df, label))
    result = getattr(jobs, job)(spark, tiny_dir)
    assert sum(scans) + scans_of_rows(result) == 1
