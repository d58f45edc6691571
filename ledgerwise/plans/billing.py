"""The shared plan of the billing jobs, built once per job from the tables.

Each property is a lazy DataFrame; a report picks the ones it needs and Spark
plans the whole chain at once, pruning unused columns down to the Parquet
scans. Nothing is materialized unless a job writes an output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.audit import file_audit
from ledgerwise.operators.mapping import audit_headers, file_layouts
from ledgerwise.operators.reconcile import (reconcile_exact, reconcile_tolerance,
                                            with_match_key, DEFAULT_THRESHOLD)
from ledgerwise.functions.amounts import parse_amount
from ledgerwise.operators.standardize import (file_quality, filter_not_empty_counts, layout_rows,
                                              standardize_source_rows)
from ledgerwise.spec import MEASURE_TARGETS, PROVIDER_TARGET
from ledgerwise.operators.summarize import reconcilable_summary, summarize
from ledgerwise.session import staged
from ledgerwise.sources.ledger import read_ledger
from ledgerwise.sources.tables import BillingTables
from ledgerwise.sources.tree import (latest_file_versions, scan_source_tree,
                                     select_source_files)


class BillingPlan:
    """Intermediate DataFrames of standardization and reconciliation."""

    def __init__(self, tables: BillingTables):
        self.tables = tables
        self.spec = tables.spec

    @cached_property
    def scanned(self) -> DataFrame:
        """Deliveries one folder below a configured system folder."""
        return scan_source_tree(self.tables.export_files, self.spec, self.tables.export_root)

    @cached_property
    def selected(self) -> DataFrame:
        """Eligible deliveries (extension and lock-file rules)."""
        return select_source_files(self.scanned)

    @cached_property
    def current(self) -> DataFrame:
        """Newest delivery of each eligible path."""
        return latest_file_versions(self.selected)

    @cached_property
    def layouts(self) -> DataFrame:
        """Per current file: target positions, not-empty checks and system facts (written once per run)."""
        return staged(file_layouts(self.current, self.spec), "layouts")

    def rows_with_layouts(self) -> DataFrame:
        """Sheet-1 rows of current files joined with their layouts."""
        return layout_rows(self.layouts, self.tables.export_rows)

    @cached_property
    def source_rows(self) -> DataFrame:
        """Typed rows of all current files with their quality flags (one pass)."""
        return standardize_source_rows(self.layouts, self.tables.export_rows)

    @cached_property
    def delivered_rows(self) -> DataFrame:
        """Standardized rows of every eligible delivery, replaced ones included."""
        every = self.selected.withColumn("readable", F.col("headers").isNotNull())
        layouts = staged(file_layouts(every, self.spec), "delivered-layouts")
        return standardize_source_rows(layouts, self.tables.export_rows).where(F.col("kept"))

    @cached_property
    def detail(self) -> DataFrame:
        """Standardized detail rows: source rows passing the not-empty conditions."""
        return self.source_rows.where(F.col("kept"))

    @cached_property
    def summary(self) -> DataFrame:
        """Standardized summary per system, practice and period."""
        return summarize(self.detail, self.spec)

    @cached_property
    def amounts(self) -> DataFrame:
        """The detail rows without the texts of their cells, which takes less memory."""
        return standardize_source_rows(self.layouts, self.tables.export_rows, texts=()).where(F.col("kept"))

    @cached_property
    def totals(self) -> DataFrame:
        """The summary without provider names."""
        unnamed = self.amounts.withColumn(PROVIDER_TARGET, F.lit(None).cast("string"))
        return summarize(unnamed, self.spec).drop(PROVIDER_TARGET)

    @cached_property
    def keyed(self) -> DataFrame:
        """Totals of reconcilable systems with their ``Concat_Key``."""
        return with_match_key(reconcilable_summary(self.totals, self.spec))

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger lines under the report names."""
        return read_ledger(self.tables.ledger_entries)


    def detail_labels(self) -> DataFrame:
        """Distinct raw period cells per system and their month labels."""
        return (self.source_rows
                .select("source_system", F.col("raw_period").alias("raw"), F.col("period").alias("label"))
                .dropDuplicates(["source_system", "raw"]))

    def amount_values(self) -> DataFrame:
        """Distinct raw measure cells of current source rows and their parsed values."""
        rows = self.rows_with_layouts()
        cells = F.array(*[
            F.when(F.col(f"pos_{t}").isNotNull(),
                   F.struct(F.try_element_at(F.col("cells"), F.col(f"pos_{t}")).alias("raw")))
            for t in MEASURE_TARGETS])
        raw = (rows.select(F.explode(cells).alias("c")).where(F.col("c").isNotNull())
               .select("c.raw").distinct())
        return raw.select("raw", parse_amount(F.col("raw")).alias("value"))

    def file_audit(self, source_rows: DataFrame | None = None) -> DataFrame:
        """Per current eligible file: status, rows, missing headers and unusable cells."""
        rows = self.source_rows if source_rows is None else source_rows
        return file_audit(self.current, audit_headers(self.current, self.spec), file_quality(rows))

    def not_empty_counts(self) -> DataFrame:
        """Per system with not-empty headers: rows in and rows the condition drops."""
        with_ne = (self.spec.header_rows().where(F.col("not_empty"))
                   .select(F.col("system_code").alias("source_system")).distinct())
        counts = filter_not_empty_counts(self.layouts, self.tables.export_rows)
        zero = F.lit(0).cast("long")
        return (with_ne.join(counts, "source_system", "left")
                .select("source_system", F.coalesce("rows_in", zero).alias("rows_in"),
                        F.coalesce("rows_dropped", zero).alias("rows_dropped")))

    def exact(self) -> DataFrame:
        return reconcile_exact(self.keyed, self.ledger)

    def tolerance(self, threshold: float = DEFAULT_THRESHOLD, strict: bool = False) -> DataFrame:
        return reconcile_tolerance(self.keyed, self.ledger, threshold, strict)

    def skipped_systems(self) -> DataFrame:
        """Configured systems left out of reconciliation, with the reason."""
        return (self.spec.systems().where(~F.col("reconcilable"))
                .select(F.col("system_code").alias("source_system"),
                        F.when(F.col("period_column").isNull(), F.lit("no_period"))
                        .otherwise(F.lit("measures_unmapped")).alias("reason")))
