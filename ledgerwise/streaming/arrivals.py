"""Structured Streaming over file deliveries.

Deliveries (``export_files`` records) arrive as a stream. The summary and the
report are maintained by :class:`~ledgerwise.streaming.incremental.IncrementalStandardizer`
through ``foreachBatch``, whose batch-keyed commits make restarts exactly-once.
Quarantine alerts are a plain streaming query: eligible undecodable deliveries,
de-duplicated on ``file_id`` by the stream's state store, written to a file
sink whose commit log keeps them free of duplicates across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.sources.tree import scan_source_tree, select_source_files
from ledgerwise.spec import Spec
from ledgerwise.streaming.incremental import IncrementalStandardizer


def delivery_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                    files_per_batch: int = 1) -> DataFrame:
    """Deliveries landing as Parquet files under ``landing_dir``, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def run_standardize_stream(deliveries: DataFrame, standardizer: IncrementalStandardizer,
                           checkpoint_dir: str) -> None:
    """Process every delivery available now, then stop (restartable from the checkpoint)."""
    query = (deliveries.writeStream
             .foreachBatch(standardizer.foreach_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def quarantine_alerts(deliveries: DataFrame, spec: Spec, root: str) -> DataFrame:
    """One alert per distinct undecodable delivery of an eligible path (streaming)."""
    eligible = select_source_files(scan_source_tree(deliveries, spec, root, deduplicate=False))
    return (eligible.where(F.col("headers").isNull())
            .select("file_id", "file_path", "modified_at")
            .dropDuplicates(["file_id"]))


def run_alerts_stream(alerts: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append alerts to a Parquet sink, exactly once across restarts."""
    query = (alerts.writeStream.format("parquet")
             .option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
