"""Jobs that deliver outputs: they write tables into their lasting home, where a
rerun replaces what it wrote before, and return what they read back.

A standardization run writes the detail table first (partitioned by system)
and builds the summary from it, so the heavy parsing happens once, lineage is
cut at a durable table, and a lost executor only costs the tasks of the
current stage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.reconcile import (DEFAULT_THRESHOLD, exact_report, reconcile_exact, reconcile_tolerance,
                                            wide_report, with_match_key)
from ledgerwise.operators.aggregates import check_aggregates, summarize_by_named_aggregates
from ledgerwise.operators.standardize import DETAIL_COLUMNS, other_cells, standardize_source_rows
from ledgerwise.operators.summarize import (SUMMARY_COLUMNS, reconcilable_summary, summarize,
                                            summary_report)
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.session import output_dir, staged
from ledgerwise.operators.ledger_checks import extend_ledger_history, upsert_ledger_lines
from ledgerwise.sinks import workbooks
from ledgerwise.sinks.outputs import OutputArea, read_staged, stage_summaries, write_combined
from ledgerwise.sources.cells import row_cells
from ledgerwise.sources.tables import read_tables
from ledgerwise.sources.tree import quarantine_unreadable_files as unreadable_files

SOURCE_TABLE = "source_rows"
DETAIL_TABLE = "standardized_detail"


@dataclass
class StandardizationRun:
    """The outputs of one standardization run."""

    plan: BillingPlan
    area: OutputArea

    def write_source_rows(self) -> DataFrame:
        """Write the typed source rows (with quality flags) partitioned by system; read them back."""
        if not self.area.written(SOURCE_TABLE):
            self.area.write(self.plan.source_rows, SOURCE_TABLE, partition_by=["source_system"])
        return self.area.read(SOURCE_TABLE)

    def write_detail(self) -> DataFrame:
        """Write the standardized detail rows (those that pass the not-empty conditions); read them back."""
        if not self.area.written(DETAIL_TABLE):
            rows = self.write_source_rows() if self.area.written(SOURCE_TABLE) else self.plan.source_rows
            self.area.write(rows.where(F.col("kept")).drop("kept"), DETAIL_TABLE, ["source_system"])
        return self.area.read(DETAIL_TABLE)

    def summary(self) -> DataFrame:
        """Summary from the written source rows when there are any, else from the plan."""
        rows = self.write_source_rows() if self.area.written(SOURCE_TABLE) else self.plan.source_rows
        return summarize(rows.where(F.col("kept")), self.plan.spec)

    def write_summary(self) -> DataFrame:
        """Write the combined summary and read it back; reports start from it."""
        self.area.write(self.summary(), "combined_summary")
        return self.area.read("combined_summary")

    def run(self) -> DataFrame:
        """Detail, staged and combined summaries, audit and quarantine list; returns the summary."""
        source_rows = self.write_source_rows()
        summary = self.write_summary()
        stage_summaries(self.area, summary, self.plan.spec.source_systems)
        self.area.write(self.plan.file_audit(source_rows), "file_audit")
        self.area.write(unreadable_files(self.plan.current), "quarantine")
        return self.area.read("combined_summary")


def _run(spark: SparkSession, tables_dir: str) -> StandardizationRun:
    plan = BillingPlan(read_tables(spark, tables_dir))
    return StandardizationRun(plan, OutputArea(spark, output_dir(spark, tables_dir)))


def standardize_all_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize every configured system: staged and combined summaries, audit, quarantine."""
    return _run(spark, tables_dir).run().select(*SUMMARY_COLUMNS)


def standardize_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the standardized detail table partitioned by system and read it back."""
    return _run(spark, tables_dir).write_detail().select(*DETAIL_COLUMNS)


def stage_system_summary(spark: SparkSession, tables_dir: str, system: str = "sys_b") -> DataFrame:
    """Stage one system's summary under its staging name and read it back typed."""
    run = _run(spark, tables_dir)
    summary = run.summary().where(F.col("source_system") == system).select(*SUMMARY_COLUMNS)
    names = stage_summaries(run.area, summary, run.plan.spec.source_systems)
    back = read_staged(run.area, names[0]) if names else None  # what an earlier run staged is not this run's result
    return back.select(*SUMMARY_COLUMNS) if back is not None else summary.limit(0)


def _reconcile(spark: SparkSession, tables_dir: str, exact: bool = False, strict: bool = False,
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    run = _run(spark, tables_dir)
    plan = run.plan
    keyed = with_match_key(reconcilable_summary(run.write_summary(), plan.spec))
    if exact:
        name, report = "exact_report", exact_report(reconcile_exact(keyed, plan.ledger))
    else:
        name = "strict_report" if strict else "combined_report"
        report = wide_report(reconcile_tolerance(keyed, plan.ledger, threshold, strict))
    run.area.write(plan.skipped_systems(), "skipped_systems")
    run.area.write(report, name, partition_by=["source_system"])
    return run.area.read(name)


def reconcile_exact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact reconciliation, written with the combined summary; skipped systems audited."""
    return _reconcile(spark, tables_dir, exact=True)


def reconcile_tolerance_report(spark: SparkSession, tables_dir: str,
                               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Reconciliation within ``threshold`` percent, written with the combined summary; skipped systems audited."""
    return _reconcile(spark, tables_dir, threshold=threshold)


def reconcile_strict_report(spark: SparkSession, tables_dir: str,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The tolerance report in which missing ledger values and negative totals fail."""
    return _reconcile(spark, tables_dir, strict=True, threshold=threshold)


def write_combined_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the combined report and summary of all systems; return the report read back."""
    run = _run(spark, tables_dir)
    summary = staged(run.summary(), "summary")
    report = wide_report(reconcile_tolerance(with_match_key(reconcilable_summary(summary, run.plan.spec)),
                                             run.plan.ledger))
    back = write_combined(run.area, report, summary_report(summary))
    return back if back is not None else report.limit(0)


def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every current eligible file and write the audit table."""
    run = _run(spark, tables_dir)
    run.area.write(run.plan.file_audit(), "file_audit")
    return run.area.read("file_audit")


def quarantine_unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of current eligible files that cannot be decoded."""
    run = _run(spark, tables_dir)
    run.area.write(unreadable_files(run.plan.current), "quarantine")
    return run.area.read("quarantine")


def export_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the tolerance report as one workbook per system; return the sheet manifest."""
    run = _run(spark, tables_dir)
    report = wide_report(run.plan.tolerance())
    manifest = workbooks.export_workbooks(report, ["practice", "period", "entry_id"], run.area.path("workbooks"))
    run.area.write(manifest, "workbook_manifest")
    return run.area.read("workbook_manifest")


def ledger_latest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ledger lines that the stored table lacks into it, and return each key's latest line.

    Lines may arrive in any order and more than once.
    """
    run = _run(spark, tables_dir)
    run.area.write(upsert_ledger_lines(run.area.read("ledger_lines"), run.plan.tables.ledger_entries), "ledger_lines")
    return run.area.read("ledger_lines").where("latest").drop("latest")


def ledger_upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the ledger loads that the stored history lacks, closing the lines they replace."""
    area = _run(spark, tables_dir).area
    loads = read_tables(spark, tables_dir).table("ledger_loads")
    area.write(extend_ledger_history(area.read("ledger_history"), loads), "ledger_history")
    return area.read("ledger_history")


def mismatch_source_rows(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The export rows behind every mismatched practice-month, with all their cells.

    The extract is written in order of system and practice, so that a filter on
    one practice reads only the files and row groups that hold it.
    """
    run = _run(spark, tables_dir)
    month = ["source_system", "practice", "period"]
    detail = run.write_detail()
    keyed = with_match_key(reconcilable_summary(summarize(detail, run.plan.spec), run.plan.spec))
    failed = (reconcile_tolerance(keyed, run.plan.ledger, threshold)
              .where("Match_Status = 'Mismatch'").select(*month).distinct())
    rows = staged(detail.join(failed, month, "left_semi")
                  .select(*month, "file_id", "row_no", "file_path", "MTDcharges", "MTDpayments", "EngageAdjustments"), "mismatched")
    files = run.plan.current.join(rows.select("file_id").distinct(), "file_id", "left_semi")
    traced = rows.join(row_cells(files, run.plan.tables.export_rows), ["file_id", "row_no"])
    order = [*month, "file_id", "row_no"]
    run.area.write(traced.select(*rows.columns, "cells").repartitionByRange(*order).sortWithinPartitions(*order), "mismatch_rows")
    return run.area.read("mismatch_rows")


def combine_with_pass_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One output for all systems: totals where the spec names aggregates, single rows elsewhere.

    Single rows keep the cells that no spec header claims in ``other_cells``. Rows
    are read once; the combined output is written by system.
    """
    run = _run(spark, tables_dir)
    plan = run.plan
    single = ~F.col("has_aggregates")
    rows = staged(standardize_source_rows(plan.layouts, plan.tables.export_rows, single=single, others=F.when(single, other_cells()))
                  .where("kept"), "rows")
    totals = summarize(rows.where("not single"), plan.spec).select(*SUMMARY_COLUMNS)
    singles = rows.where("single").select(*DETAIL_COLUMNS, F.map_from_entries("others").alias("other_cells"))
    columns = ["source_system", "practice", "period", "file_id", "row_no", *SUMMARY_COLUMNS[3:], "other_cells"]
    run.area.write(singles.unionByName(totals, allowMissingColumns=True).select(*columns), "combined_rows", partition_by=["source_system"])
    return run.area.read("combined_rows")


# The aggregate of each measure where it is not the sum.
NAMED_AGGREGATES = {
    "sys_a": {"MTDcharges": "mean", "MTDpayments": "median", "EngageAdjustments": "nunique"},
    "sys_b": {"MTDcharges": "max", "MTDpayments": "min", "EngageAdjustments": "std"},
    "sys_c": {"MTDcharges": "count", "MTDpayments": "first", "EngageAdjustments": "last"},
    "sys_d": {"Charge": "size", "Total Payment": "var", "Adjustment": "prod"},
}


def standardize_named_aggregates(spark: SparkSession, tables_dir: str,
                                 aggregates: Mapping[str, Mapping[str, str]] = NAMED_AGGREGATES) -> DataFrame:
    """Standardize all systems with the aggregate named per system and measure; others are summed.

    Unknown names raise ``ValueError`` before any file is read.
    """
    check_aggregates(aggregates)
    run = _run(spark, tables_dir)
    run.area.write(summarize_by_named_aggregates(run.write_detail(), run.plan.spec, aggregates), "named_summary")
    return run.area.read("named_summary")
