"""Loading the billing tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.spec import Spec

# Root of the export tree that the file paths in ``export_files`` are under.
DEFAULT_EXPORT_ROOT = "/srv/exports/billing"


@dataclass
class BillingTables:
    """Lazy handles on the tables one job reads.

    ``folder`` holds one ``<name>.parquet`` per table. Nothing is read until a
    table is used, and every read is a plain Parquet scan, so column pruning
    and filter pushdown reach the files.
    """

    spark: SparkSession
    folder: str
    export_root: str = DEFAULT_EXPORT_ROOT
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """A table given as a DataFrame, else the Parquet file of that name."""
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def with_frames(self, **frames: DataFrame) -> "BillingTables":
        """The same tables with some replaced by DataFrames (for example, arrived deliveries)."""
        return BillingTables(self.spark, self.folder, self.export_root, {**self.frames, **frames})

    @cached_property
    def source_systems(self) -> DataFrame:
        return self.table("source_systems")

    @cached_property
    def header_maps(self) -> DataFrame:
        return self.table("header_maps")

    @cached_property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @cached_property
    def export_rows(self) -> DataFrame:
        return self.table("export_rows")

    @cached_property
    def ledger_entries(self) -> DataFrame:
        return self.table("ledger_entries")

    @cached_property
    def review_notes(self) -> DataFrame:
        return self.table("review_notes")

    @cached_property
    def spec(self) -> Spec:
        return Spec(self.source_systems, self.header_maps)


def read_tables(spark: SparkSession, folder: str,
                export_root: str = DEFAULT_EXPORT_ROOT) -> BillingTables:
    """Handles on the billing tables in ``folder``."""
    return BillingTables(spark, folder, export_root)
