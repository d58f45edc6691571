"""Keeping the summary current from changes of the export tree that carry their own rows.

The tree is first as the delivery tables give it. A change then writes a file
anew or removes it, and brings the file's headers and rows along, so a batch reads
only its own rows and the stored per-file totals of the folders it touches. Per
path only the latest change counts, whatever the order of arrival, and it
overrides every delivery of that path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.standardize import standardize_detail
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.sources.tables import BillingTables
from ledgerwise.sources.tree import quarantine_unreadable_files
from ledgerwise.streaming.incremental import FOLDER, IncrementalStandardizer, folder_of_path, rows_of_static_table

FIRST_TREE = -1  # batch number of the tree as it was before any change


def changed_rows(changes: DataFrame) -> DataFrame:
    """The rows that changes carry, in the shape of ``export_rows`` (``file_id`` is the change's id)."""
    return changes.select(F.col("change_id").alias("file_id"), F.posexplode("rows").alias("at", "cells")).select(
        "file_id", F.lit(1).alias("sheet_no"), (F.col("at") + 1).cast("long").alias("row_no"),
        F.coalesce("cells", F.array().cast("array<string>")).alias("cells"))


class ChangedTreeStandardizer(IncrementalStandardizer):
    """Maintains the standardized summary under ``state_dir`` while files are written anew and removed."""

    def __init__(self, spark: SparkSession, tables: BillingTables, state_dir: str):
        super().__init__(spark, tables, state_dir, rows_of_static_table(tables.export_rows))

    def _plan(self, changes: DataFrame) -> BillingPlan:
        """The plan over changed files as if they were deliveries."""
        known = {"file_id": "change_id", "file_path": "file_path", "modified_at": "changed_at", "headers": "headers"}
        return BillingPlan(self.tables.with_frames(export_files=changes.select(*[
            (F.col(known[f.name]) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.tables.export_files.schema])))

    def process_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch of changes. Replayed batches and repeated changes count once."""
        self.process(self.tables.export_files, FIRST_TREE)
        if self.is_committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        self._write(changes, "changes", batch_id, attempt)
        batch = self._batch_rows("changes", changes.schema, batch_id, attempt).drop("batch_id", "attempt")
        prior = self._read("changes", changes.schema).drop("batch_id", "attempt", "rows")
        fresh = batch.join(prior.select("change_id"), "change_id", "left_anti")
        plan = self._plan(fresh)
        newest = plan.current.where("readable").select(F.col("file_id").alias("change_id"))
        detail = standardize_detail(plan.layouts, changed_rows(fresh.join(newest, "change_id", "left_semi")))
        self._write(self._contributions(detail), "change_contributions", batch_id, attempt)

        touched = plan.selected.select(*FOLDER).distinct()
        folders = fresh.select(folder_of_path().alias("_folder")).distinct()
        here = lambda files: files.withColumn("_folder", folder_of_path()).join(folders, "_folder", "left_semi").drop("_folder")
        latest = (here(prior.unionByName(fresh.drop("rows"))).groupBy("file_path")
                  .agg(F.max_by(F.struct("change_id", "changed_at", "removed", "headers"), F.struct("changed_at", "change_id")).alias("_"))
                  .select("file_path", "_.*"))
        changed = self._plan(latest.where("not removed")).current
        deliveries = here(self._read("deliveries", self.tables.export_files.schema).drop("batch_id", "attempt"))
        unchanged = BillingPlan(self.tables.with_frames(
            export_files=deliveries.join(latest, "file_path", "left_anti"))).current

        schema = self._contribution_schema()
        of_changes = self._read("change_contributions", schema).unionByName(
            self._batch_rows("change_contributions", schema, batch_id, attempt))
        live = (self._read("contributions", schema).join(unchanged.select("file_id"), "file_id", "left_semi")
                .unionByName(of_changes.join(changed.select("file_id"), "file_id", "left_semi")))
        unreadable = quarantine_unreadable_files(unchanged).unionByName(quarantine_unreadable_files(changed))
        self._publish(touched, live, unreadable, batch_id, attempt)

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Use as ``writeStream.foreachBatch(standardizer.foreach_batch)``."""
        self.process_changes(batch, batch_id)
