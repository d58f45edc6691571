"""Summary and report from two streams: deliveries of files, and the rows of those files.

Neither stream waits for the other. A row that comes before its delivery is kept in a
table of waiting rows until a delivery of its file comes. Rows are standardized once,
when both are there, and later copies of them count for nothing.

Every micro-batch adds partial totals to the stored states of its files. Only the
practice-months that its new rows, or a replaced file, belong to are put together
and judged again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.amounts import TOTAL_TYPE
from ledgerwise.operators.reconcile import BILLING_MEASURES, WIDE_COLUMNS
from ledgerwise.operators.standardize import standardize_detail
from ledgerwise.operators.summarize import SUMMARY_COLUMNS
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.session import staged
from ledgerwise.spec import PROVIDER_TARGET
from ledgerwise.streaming.incremental import GROUP, MEASURES
from ledgerwise.streaming.live_months import LiveMonths

# Waiting rows lie in this many folders, by file, so a delivery opens only the folder of its file.
PARTS = 8

_ROW = "sheet_no int, row_no long, cells array<string>"
_WAITING = f"file_id long, {_ROW}, part int"
_COUNTED = ("file_id long, row_no long, source_system string, practice string, file_path string, period string, period_date date, "
            + ", ".join(f"{m} {TOTAL_TYPE}" for m in MEASURES) + f", {PROVIDER_TARGET} string, record long")


def rows_with_deliveries(deliveries: DataFrame, rows: DataFrame, parts: int = PARTS) -> DataFrame:
    """Deliveries and first-sheet rows as one stream (both inputs are streams).

    Returns ``file_id``, ``part`` (the folder in which rows of the file wait), ``delivery``
    and ``row``: records of the two inputs, one of them set. Records without a
    ``file_id`` belong to no file and are left out.
    """
    part = F.pmod(F.xxhash64("file_id"), F.lit(parts)).cast("int").alias("part")
    row = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(_ROW)])
    of_files = deliveries.select("file_id", part, F.struct(*deliveries.columns).alias("delivery"),
                                 F.lit(None).cast(T.StructType.fromDDL(_ROW)).alias("row"))
    of_rows = rows.where("sheet_no = 1").select("file_id", part, F.lit(None).cast(deliveries.schema).alias("delivery"), row.alias("row"))
    return of_files.unionByName(of_rows).where("file_id is not null")


def run_arrivals(arrived: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    (arrived.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


class ArrivingSummary(LiveMonths):
    """The standardized summary under ``state_dir``, fed by :func:`rows_with_deliveries`."""

    STATE = (", ".join(f"{m} {TOTAL_TYPE}" for m in MEASURES)
             + ", first_provider struct<file_path: string, row_no: bigint, v: string>, period_date date")
    RESULT = ", ".join(f"{m} {TOTAL_TYPE}" for m in MEASURES) + f", {PROVIDER_TARGET} string"
    COLUMNS = SUMMARY_COLUMNS

    def _file_states(self, detail: DataFrame) -> DataFrame:
        return self._contributions(detail)

    def _results(self, states: DataFrame) -> DataFrame:
        return self._summary_of(states).select(*SUMMARY_COLUMNS)

    def process_arrivals(self, arrived: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch; use as ``foreachBatch`` function. Replayed batches count for nothing."""
        if self.is_committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        kind, waiting = self.tables.export_files.schema, T.StructType.fromDDL(_WAITING)
        came = arrived.where("delivery is not null").select("delivery.*").distinct()
        earlier = self._read("deliveries", kind).select("file_id")
        self._write(came.join(earlier, "file_id", "left_anti").select(*kind.fieldNames()), "deliveries", batch_id, attempt)
        delivered = self._batch_rows("deliveries", kind, batch_id, attempt).select(*kind.fieldNames())
        known = self._all("deliveries", kind, batch_id, attempt)
        new_rows = arrived.where("row is not null").select("file_id", "row.*", "part")
        self._write(new_rows.join(known.select("file_id"), "file_id", "left_anti").select(*waiting.fieldNames()),
                    "waiting", batch_id, attempt, "part")

        # Every delivery of the paths at hand, so that rows of replaced ones are left out.
        at_hand = known.join(new_rows.select("file_id").distinct(), "file_id", "left_semi").unionByName(delivered)
        files = staged(known.join(at_hand.select("file_path").distinct(), "file_path", "left_semi").select(*kind.fieldNames()), "files")
        plan = BillingPlan(self.tables.with_frames(export_files=files))
        versions = staged(plan.current.select("file_path", F.col("modified_at").alias("changed_at"), F.col("file_id").alias("change_id"),
                                              "source_system", "practice", "readable"), "versions")
        seen = self._read("versions", versions.schema).select("change_id")
        self._write(versions.join(seen, "change_id", "left_anti").select(*versions.columns), "versions", batch_id, attempt)

        part = arrived.where("delivery is not null").select("file_id", "part").distinct()
        waited = self._read("waiting", waiting).join(part, ["file_id", "part"], "left_semi")
        self._count_rows(standardize_detail(plan.layouts, new_rows.drop("part").unionByName(waited.select("file_id", "sheet_no", "row_no", "cells"))),
                         batch_id, attempt)
        states = self._file_states(self._batch_rows("rows", T.StructType.fromDDL(_COUNTED), batch_id, attempt))
        states = states.withColumnRenamed("file_id", "change_id").join(versions.select("change_id", "file_path"), "change_id")
        self._write(states.select(*self._state_schema.fieldNames()), "states", batch_id, attempt)

        replaced = (self._read("states", self._state_schema)
                    .join(self._batch_rows("versions", versions.schema, batch_id, attempt), "file_path", "left_semi"))
        touched = self._batch_rows("states", self._state_schema, batch_id, attempt).unionByName(replaced).select(*GROUP)
        self._judge(staged(touched.distinct(), "touched-months"), batch_id, attempt)

    def _count_rows(self, detail: DataFrame, batch_id: int, attempt: str) -> None:
        """Write the standardized rows with a period that no earlier batch has counted."""
        counted = T.StructType.fromDDL(_COUNTED)
        record = F.xxhash64(F.to_json(F.struct("raw_period", *MEASURES, PROVIDER_TARGET)))
        place = ["file_id", "row_no", "record"]
        earlier = self._read("rows", counted).select(*place)
        rows = detail.where("period is not null").withColumn("record", record)
        self._write(rows.join(earlier, place, "left_anti").select(*counted.fieldNames()), "rows", batch_id, attempt)

    def current(self) -> DataFrame:
        """The result as of the last committed batch; a practice-month may have several rows."""
        schema = T.StructType.fromDDL(f"source_system string, practice string, period string, {self.RESULT}, there boolean, turn long")
        rows = self._read("results", schema)
        last = rows.groupBy(*GROUP).agg(F.max("turn").alias("turn"))
        return rows.join(last, [*GROUP, "turn"], "left_semi").where("there").select(*self.COLUMNS)


class ArrivingReport(ArrivingSummary):
    """The tolerance report under ``state_dir``, against the whole ledger of ``tables``."""

    RESULT = ("Concat_Key string, entry_id long, Match_Status string, Comment string, has_ledger_row boolean, "
              + ", ".join(f"{m.source} {TOTAL_TYPE}, {m.diff} {TOTAL_TYPE}, {m.ledger} decimal(18,2), {m.percent} double"
                          for m in BILLING_MEASURES))
    COLUMNS = WIDE_COLUMNS

    def _results(self, states: DataFrame) -> DataFrame:
        return self._report_of(staged(self._summary_of(states), "touched-totals"))
