"""Written outputs with a lasting home: staged summaries, reports, audits, detail tables.

Every write of a table is a new version in a folder of its own; a row in the
``commits`` table then makes it the current one. Readers follow the latest
commit, so a rerun replaces what it wrote before, readers never see half a
table, and nothing is deleted. Tables are Parquet, so types survive the round
trip (a practice named ``0071`` keeps its zeros, ``NA`` stays text, infinite
percentages stay infinite).
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "name string, part string, path string, schema string, committed_at timestamp"


class OutputArea:
    """The current versions of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, tuple[str, T.StructType]] = {}

    def path(self, name: str) -> str:
        """A folder of this area that no version uses yet."""
        return f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"

    def _commit(self, name: str, versions: dict[str, str], schema: T.StructType) -> None:
        now = datetime.now(timezone.utc)
        rows = [(name, part, path, schema.json(), now) for part, path in versions.items()]
        self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of table ``name``, replacing the earlier one whole."""
        path = self.path(name)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        self._commit(name, {"": path}, df.schema)
        self._written[name] = (path, df.schema)
        return path

    def write_parts(self, df: DataFrame, name: str, part_column: str) -> list[str]:
        """Write ``df`` by the values of ``part_column``, replacing only the parts it holds, which are returned.

        One commit row per part: parts are configured systems, not data values.
        """
        path = self.path(name)
        df.write.partitionBy(part_column).parquet(path)
        schema = T.StructType([f for f in df.schema if f.name != part_column])
        written = self.spark.read.schema(T.StructType([T.StructField(part_column, T.StringType())])).parquet(path)
        parts = [r[0] for r in written.distinct().collect()]
        if parts:
            self._commit(name, {p: f"{path}/{part_column}={p}" for p in parts}, schema)
        return parts

    def write_systems(self, df: DataFrame, name: str, systems: DataFrame) -> None:
        """Write ``df`` as the rows of ``systems`` in table ``name``; other systems keep their earlier rows."""
        earlier = self.read(name)
        if earlier is not None:
            df = df.unionByName(earlier.join(systems, "source_system", "left_anti"), allowMissingColumns=True)
        self.write(df, name, partition_by=["source_system"])

    def read(self, name: str, part: str = "") -> DataFrame | None:
        """The current version of a table, or of one part; None if there is none."""
        if not part and name in self._written:
            path, schema = self._written[name]
            return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        try:
            commits = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/commits")
            last = (commits.where((F.col("name") == name) & (F.col("part") == part))
                    .orderBy(F.desc("committed_at")).limit(1).collect())
        except AnalysisException:  # nothing was ever written here
            return None
        if not last:
            return None
        schema = T.StructType.fromJson(json.loads(last[0]["schema"]))
        return self.spark.read.schema(schema).parquet(last[0]["path"]).select(*schema.fieldNames())

    def written(self, name: str) -> bool:
        """Whether this run wrote the table."""
        return name in self._written


STAGING = "staging"


def stage_summaries(area: OutputArea, summary: DataFrame, systems: DataFrame) -> list[str]:
    """Stage summaries under each system's staging name, in one partitioned write.

    Staging again, in this run or a later one, replaces only the systems present
    in ``summary``; other systems' staged rows are untouched. Systems without
    rows stage nothing. The staging names written are returned.
    """
    names = systems.select(F.col("system_code").alias("source_system"), "staging_name")
    return area.write_parts(summary.join(names, "source_system"), STAGING, "staging_name")


def read_staged(area: OutputArea, staging_name: str) -> DataFrame | None:
    """The rows staged last under a staging name, read back typed; None if there are none."""
    return area.read(STAGING, staging_name)


def write_combined(area: OutputArea, report: DataFrame, summary: DataFrame) -> DataFrame | None:
    """Write the combined report (partitioned by system) and summary; read the report back.

    Nothing is written when no system contributes a row.
    """
    if summary.isEmpty():
        return None
    area.write(summary, "combined_summary")
    area.write(report, "combined_report", partition_by=["source_system"])
    return area.read("combined_report")
