"""Standardizing and reconciling systems from specs that the caller passes in."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.reconcile import DEFAULT_THRESHOLD, reconcile_tolerance, wide_report, with_match_key
from ledgerwise.operators.summarize import reconcilable_summary, summarize, summary_report
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.session import output_dir, staged
from ledgerwise.sinks.outputs import OutputArea
from ledgerwise.sources.tables import read_tables
from ledgerwise.sources.tree import quarantine_unreadable_files
from ledgerwise.spec import Spec, spec_validation


@dataclass(frozen=True)
class SystemSpec:
    """One system: its folder name and which source header feeds which target column."""

    system: str
    headers: dict[str, str]
    not_empty: tuple[str, ...] = ()
    period_format: str = "%Y-%m"
    file_extensions: tuple[str, ...] = (".xlsx", ".xls", ".csv", ".tsv")


NEW_SYSTEMS = (
    SystemSpec("sys_d", {"Ledger Date by Month": "Month", "Charge": "MTDcharges", "Total Payment": "MTDpayments",
                         "Adjustment": "EngageAdjustments"}, not_empty=("Ledger Date by Month",)),
    SystemSpec("sys_e", {"PostingDate": "Date Post", "Charges": "MTDcharges", "Amount1": "MTDpayments",
                         "Amount": "EngageAdjustments", "PracticeName": "DBPracticeName"}),
)


def spec_tables(spark: SparkSession, specs: Sequence[SystemSpec]) -> Spec:
    """The two spec tables of some systems. A system named twice raises ``ValueError``."""
    names = [s.system for s in specs]
    if len(set(names)) < len(names):
        raise ValueError(f"a system has more than one spec: {names}")
    systems = [(s.system, n, s.period_format, None, None, f"{s.system}_summary", list(s.file_extensions))
               for n, s in enumerate(specs, 1)]
    headers = [(s.system, n, header, target, None, header in s.not_empty)
               for s in specs for n, (header, target) in enumerate(s.headers.items(), 1)]
    return Spec(
        spark.createDataFrame(systems, "system_code string, config_rank int, period_format string, practice_column string, "
                                       "system_column string, staging_name string, file_extensions array<string>"),
        spark.createDataFrame(headers, "system_code string, map_order int, source_header string, target_column string, "
                                       "aggregate string, not_empty boolean"))


def reconcile_new_systems(spark: SparkSession, tables_dir: str, specs: Sequence[SystemSpec] | Spec = NEW_SYSTEMS,
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The tolerance report as if ``specs`` were the only configured systems.

    Problems of the specs are written before any file is read. The combined
    summary and report, the file audit (with the mapped headers that files lack)
    and the quarantine list get new rows for these systems; other systems keep theirs.
    """
    spec = specs if isinstance(specs, Spec) else spec_tables(spark, specs)
    systems = spec.source_systems.select(F.col("system_code").alias("source_system"))
    area = OutputArea(spark, output_dir(spark, tables_dir))
    area.write_systems(spec_validation(spec).withColumnRenamed("system_code", "source_system"), "spec_problems", systems)

    plan = BillingPlan(read_tables(spark, tables_dir).with_frames(source_systems=spec.source_systems, header_maps=spec.header_maps))
    rows = staged(plan.source_rows, "source-rows")
    summary = staged(summarize(rows.where("kept"), spec), "summary")
    report = wide_report(reconcile_tolerance(with_match_key(reconcilable_summary(summary, spec)), plan.ledger, threshold))
    area.write_systems(plan.file_audit(rows), "file_audit", systems)
    area.write_systems(quarantine_unreadable_files(plan.current), "quarantine", systems)
    area.write_systems(summary_report(summary), "combined_summary", systems)
    area.write_systems(report, "combined_report", systems)
    return area.read("combined_report").join(systems, "source_system", "left_semi").select(*report.columns)
