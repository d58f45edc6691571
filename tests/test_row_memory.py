"""Jobs over the export rows hold, sort and write no more of each row than they need."""

from __future__ import annotations

import re

import pytest

from ledgerwise.plans import delivery, jobs
from ledgerwise.sinks.outputs import OutputArea
from ledgerwise.sources.tables import read_tables
from ledgerwise.streaming.live_months import LiveAggregates


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_periods_are_not_parsed_again_to_join_rows_with_their_layout(spark, tiny_dir):
    dated = jobs.plan_for(spark, tiny_dir).detail.where("period is not null")
    joins = [line for line in dated._jdf.queryExecution().optimizedPlan().toString().splitlines() if re.match(r"[\s:+-]*Join", line)]
    assert joins and not any("RLIKE" in line for line in joins)


def test_live_aggregates_keep_one_state_per_month_of_a_file(spark, tiny_dir, tmp_path):
    live = LiveAggregates(spark, read_tables(spark, tiny_dir), str(tmp_path), delivery.NAMED_AGGREGATES)
    live.start()
    states = live._read("states", live._state_schema)
    assert 0 < states.count() == states.select("file_path", "period").distinct().count()


@pytest.mark.parametrize("job", ["late_delivery_report", "approx_distinct_practices", "month_over_month_change", "near_miss_keys",
                                 "strict_vs_default_diff", "cumulative_variance"])
def test_texts_that_a_job_does_not_use_stay_out_of_the_row_shuffle(spark, tiny_dir, job):
    plan = executed(getattr(jobs, job)(spark, tiny_dir))
    shuffled = [line for line in plan.splitlines() if "hashpartitioning(" in line and "row_no" in line]
    assert shuffled and not any(re.search(r"raw_period|DBPracticeName|_raw_", line) for line in shuffled)


def test_values_are_counted_without_sorting_rows(spark, tiny_dir):
    assert "SortAggregate" not in executed(jobs.aggregate_named_functions(spark, tiny_dir))


def test_detail_rows_are_written_once(spark, tiny_dir, monkeypatch):
    written, write = [], OutputArea.write
    monkeypatch.setattr(OutputArea, "write", lambda self, df, name, *rest, **more: written.append(name) or write(self, df, name, *rest, **more))
    delivery.standardize_detail_rows(spark, tiny_dir)
    assert written == [delivery.DETAIL_TABLE]
