"""Rows and deliveries as two streams: whichever comes first, the summary ends as that of the whole tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from frames import assert_same_rows
from ledgerwise.operators.summarize import summary_report
from ledgerwise.plans import jobs
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.sources.tables import read_tables
from ledgerwise.streaming.arrivals import delivery_stream
from ledgerwise.streaming.waiting_rows import ArrivingSummary, rows_with_deliveries, run_arrivals


def test_rows_wait_for_their_delivery_and_late_rows_count(spark, tiny_dir):
    tables = read_tables(spark, tiny_dir)
    work = tempfile.mkdtemp(prefix="waiting-rows-")
    files, rows = tables.export_files.coalesce(1), tables.export_rows.where("file_id is not null").coalesce(1)
    known = jobs.standardize_detail_rows(spark, tiny_dir).where("period is not null")
    by_file = known.groupBy("file_id").agg(F.min("row_no").alias("row_no")).orderBy("file_id").collect()
    late_row, late_file = by_file[0], by_file[-1]
    is_late_row = (F.col("file_id") == late_row.file_id) & (F.col("row_no") == late_row.row_no)
    is_late_file = F.col("file_id") == late_file.file_id
    # The job never looks rows up in a table.
    stream_tables = tables.with_frames(export_rows=None)

    def run(some_files, some_rows, turn):
        some_files.write.parquet(f"{work}/files/{turn}")
        some_rows.write.parquet(f"{work}/rows/{turn}")
        summary = ArrivingSummary(spark, stream_tables, f"{work}/state")
        run_arrivals(rows_with_deliveries(delivery_stream(spark, f"{work}/files", files.schema),
                                          delivery_stream(spark, f"{work}/rows", rows.schema), parts=2),
                     summary.process_arrivals, f"{work}/checkpoint")
        return summary

    first = run(files.where(~is_late_file), rows.where(~is_late_row), 0)
    without = tables.with_frames(export_files=files.where(~is_late_file), export_rows=rows.where(~is_late_row))
    assert_same_rows(first.current(), summary_report(BillingPlan(without).summary).toPandas())

    # The missing records come with some that were there before.
    second = run(files.where(is_late_file | (F.col("file_id") == late_row.file_id)),
                 rows.where(F.col("file_id") == late_row.file_id), 1)
    assert_same_rows(second.current(), jobs.standardize_all_systems(spark, tiny_dir).toPandas())
    judged = spark.read.parquet(f"{work}/state/results").where("turn = 1").select("source_system", "practice", "period").distinct()
    expected = known.where(is_late_file | is_late_row).select("source_system", "practice", "period").distinct()
    assert {tuple(r) for r in judged.collect()} == {tuple(r) for r in expected.collect()}


def test_rows_that_wait_lie_in_tables_and_not_in_the_streams_state(spark, tiny_dir):
    tables = read_tables(spark, tiny_dir)
    work = tempfile.mkdtemp(prefix="waiting-rows-")
    file_id = jobs.standardize_detail_rows(spark, tiny_dir).where("period is not null").agg(F.min("file_id")).first()[0]
    files, rows = (df.where(F.col("file_id") == file_id).coalesce(1) for df in (tables.export_files, tables.export_rows))
    for turn, some_files in enumerate((files.limit(0), files)):  # the second turn brings the delivery, and copies of the rows
        some_files.write.parquet(f"{work}/files/{turn}")
        rows.write.parquet(f"{work}/rows/{turn}")
        summary = ArrivingSummary(spark, tables.with_frames(export_rows=None), f"{work}/state")
        run_arrivals(rows_with_deliveries(delivery_stream(spark, f"{work}/files", files.schema), delivery_stream(spark, f"{work}/rows", rows.schema)),
                     summary.process_arrivals, f"{work}/checkpoint")
    assert_same_rows(summary.current(), summary_report(BillingPlan(tables.with_frames(export_files=files)).summary).toPandas())
    assert not os.path.exists(f"{work}/checkpoint/state")
