"""The export tree: which delivered files a job opens, and which version of each.

Files are delivered into ``<root>/<system>/<practice>/<file name>``. The folder
names are data: the system folder picks the spec, the practice folder becomes
the practice key, byte for byte. A later delivery of the same path replaces
the earlier one, so every job works on the newest delivery of each path.

All steps are DataFrame operations over the ``export_files`` table; at no point
is a file list collected to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.spec import Spec

LOCK_FILE_PREFIX = "~$"


def _path_pattern(root: str) -> str:
    return "^" + re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", root.rstrip("/")) + "/([^/]+)/([^/]+)/([^/]+)$"


def scan_source_tree(export_files: DataFrame, spec: Spec, root: str, deduplicate: bool = True) -> DataFrame:
    """Deliveries that lie exactly one folder below a configured system folder.

    One row per distinct delivery (``file_id``) with ``source_system``,
    ``practice`` and ``file_name`` taken from the path. Loose files, deeper
    folders and folders no spec names are left out. On a stream, pass
    ``deduplicate=False`` and remove repeats with the stream's own state.
    """
    pattern = _path_pattern(root)
    path = F.col("file_path")
    systems = spec.source_systems.select(F.col("system_code").alias("source_system"),
                                         "config_rank", "file_extensions")
    scanned = (export_files
            .where(path.rlike(pattern))
            .withColumn("source_system", F.regexp_extract(path, pattern, 1))
            .withColumn("practice", F.regexp_extract(path, pattern, 2))
            .withColumn("file_name", F.regexp_extract(path, pattern, 3))
            .join(systems, "source_system"))
    return scanned.distinct() if deduplicate else scanned


def tree_paths(scanned: DataFrame) -> DataFrame:
    """One row per path of the scan with its number of distinct deliveries."""
    return (scanned.groupBy("file_path", "source_system", "practice", "file_name")
            .agg(F.count("*").alias("deliveries")))


def select_source_files(scanned: DataFrame) -> DataFrame:
    """Deliveries the job opens: not lock files, ending in a configured extension.

    Endings are matched case-sensitively, so ``.XLSX`` and ``.txt`` are left out.
    ``extension`` is the matched ending without its dot.
    """
    name = F.col("file_name")
    matched = F.filter("file_extensions", lambda e: F.endswith(name, e))
    return (scanned
            .where(~name.startswith(LOCK_FILE_PREFIX))
            .withColumn("extension", F.regexp_replace(F.element_at(matched, 1), r"^\.", ""))
            .where(F.size(matched) > 0))


def latest_file_versions(selected: DataFrame) -> DataFrame:
    """The newest delivery of each eligible path.

    Newest is the greatest ``modified_at``, ties broken by the greatest
    ``file_id``. ``readable`` is true when that delivery has headers;
    ``replaced`` counts the path's other deliveries. The delivery's own columns
    come along, so later steps need no join back to ``export_files``.
    """
    order = F.struct("modified_at", "file_id")
    keep = [c for c in selected.columns if c != "file_path"]
    newest = F.max_by(F.struct(*keep), order)
    return (selected
            .groupBy("file_path")
            .agg(newest.alias("newest"), F.count("*").alias("deliveries"))
            .select("file_path", "newest.*",
                    (F.col("deliveries") - 1).alias("replaced"))
            .withColumn("readable", F.col("headers").isNotNull()))


def current_files(export_files: DataFrame, spec: Spec, root: str) -> DataFrame:
    """Newest delivery of every eligible path of a configured system."""
    return latest_file_versions(select_source_files(scan_source_tree(export_files, spec, root)))


def replaced_deliveries(selected: DataFrame) -> DataFrame:
    """Eligible deliveries that a newer delivery of the same path replaced."""
    current = latest_file_versions(selected).select("file_id")
    return selected.join(current, "file_id", "left_anti")


def quarantine_unreadable_files(current: DataFrame) -> DataFrame:
    """Current eligible files that could not be decoded (no headers)."""
    return (current.where(~F.col("readable"))
            .select("file_id", "file_path", "source_system", "practice",
                    "size_bytes", "lead_bytes"))


def restated_file_changes(selected: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Paths delivered two or more times: the newest delivery and the one before it."""
    order = F.struct("modified_at", "file_id")
    deliveries = selected.select("file_path", "file_id", "modified_at")
    ranked = (deliveries.groupBy("file_path")
              .agg(F.max_by(F.struct("file_id", "modified_at"), order).alias("newest"),
                   F.count("*").alias("n")))
    # The previous delivery is the newest among the others.
    previous = (deliveries.join(ranked.select("file_path", F.col("newest.file_id").alias("newest_id")),
                                "file_path")
                .where(F.col("file_id") != F.col("newest_id"))
                .groupBy("file_path")
                .agg(F.max_by(F.struct("file_id", "modified_at"), order).alias("prev")))
    counts = (export_rows.where(F.col("sheet_no") == 1)
              .select("file_id", "row_no").distinct()
              .groupBy("file_id").agg(F.count("*").alias("rows")))
    out = (ranked.where(F.col("n") >= 2).join(previous, "file_path")
           .select("file_path",
                   F.col("newest.file_id").alias("file_id"),
                   F.col("newest.modified_at").alias("modified_at"),
                   F.col("prev.file_id").alias("prev_file_id"),
                   F.col("prev.modified_at").alias("prev_modified_at")))
    prev_counts = counts.select(F.col("file_id").alias("prev_file_id"), F.col("rows").alias("prev_rows"))
    return (out.join(counts, "file_id", "left").join(prev_counts, "prev_file_id", "left")
            .select("file_path", "file_id", "modified_at",
                    F.coalesce("rows", F.lit(0)).alias("rows"),
                    "prev_file_id", "prev_modified_at",
                    F.coalesce("prev_rows", F.lit(0)).alias("prev_rows")))
