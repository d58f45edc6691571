"""End-to-end jobs: each reads the billing tables in a folder and returns one report.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
also deliver outputs (staged summaries, combined reports, audits) write them
into a fresh run folder under the session's shared folder and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.verdicts import variance_percent
from ledgerwise.operators.layout_changes import layout_changes as changed_layouts
from ledgerwise.operators.timing import timing_shifts
from ledgerwise.operators import audit as audits
from ledgerwise.operators import ledger_checks as checks
from ledgerwise.operators import clusters, insights, reports, sketches
from ledgerwise.operators.aggregates import measure_values, place_number, value_aggregates
from ledgerwise.operators.amount_matching import match_by_amounts
from ledgerwise.operators.completeness import partial_exports
from ledgerwise.operators.mapping import (audit_headers as audit_file_headers,
                                          header_collisions as find_header_collisions,
                                          map_columns as match_columns,
                                          normalize_headers as normalized_file_headers)
from ledgerwise.operators.reconcile import BILLING_MEASURES, exact_report, reconcile_repaired, reconcile_tolerance, wide_report
from ledgerwise.operators.replay import verdict_changes
from ledgerwise.operators.standardize import detail_report
from ledgerwise.operators.summarize import summarize, summary_report
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.session import shared_dir, staged
from ledgerwise.sources.cells import first_sheet_cells as workbook_cells
from ledgerwise.sources.cells import read_delimited_rows as delimited_cells
from ledgerwise.sources.ledger import read_ledger as ledger_lines
from ledgerwise.sources.tables import read_tables
from ledgerwise.sources.tree import quarantine_unreadable_files as unreadable_files
from ledgerwise.sources.tree import restated_file_changes as restated_files
from ledgerwise.sources.tree import tree_paths
from ledgerwise.spec import PROVIDER_TARGET
from ledgerwise.spec import resolve_period as period_columns
from ledgerwise.spec import spec_validation as validate_spec


def plan_for(spark: SparkSession, tables_dir: str) -> BillingPlan:
    return BillingPlan(read_tables(spark, tables_dir))


# -- export tree and files -------------------------------------------------

def scan_source_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths one folder below a configured system folder, with their deliveries."""
    return tree_paths(plan_for(spark, tables_dir).scanned)


def select_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible paths: spreadsheet and delimited files, lock files dropped."""
    return (plan_for(spark, tables_dir).selected
            .select("file_path", "source_system", "practice", "file_name", "extension")
            .dropDuplicates(["file_path"]))


def latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest delivery of each eligible path."""
    return plan_for(spark, tables_dir).current.select(
        "file_path", "file_id", "modified_at", "readable", "replaced")


def quarantine_unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current eligible files that cannot be decoded."""
    return unreadable_files(plan_for(spark, tables_dir).current)


def first_sheet_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of current workbooks as header-to-text maps."""
    plan = plan_for(spark, tables_dir)
    return workbook_cells(plan.current, plan.tables.export_rows)


def read_delimited_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of current CSV/TSV exports as header-to-text maps."""
    plan = plan_for(spark, tables_dir)
    return delimited_cells(plan.current, plan.tables.export_rows)


# -- headers ---------------------------------------------------------------

def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header of each current file, as written and normalized."""
    return normalized_file_headers(plan_for(spark, tables_dir).current)


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header positions of current files and the spec target each feeds."""
    plan = plan_for(spark, tables_dir)
    return match_columns(plan.current, plan.spec).select("file_id", "col_no", "header", "target_column")


def audit_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current file: headers as written and spec headers it lacks."""
    plan = plan_for(spark, tables_dir)
    return audit_file_headers(plan.current, plan.spec)


def header_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers that repeat an earlier header of the same file after normalization."""
    return find_header_collisions(plan_for(spark, tables_dir).current)


def resolve_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system, the column that carries its period."""
    return period_columns(plan_for(spark, tables_dir).spec)


# -- standardization -------------------------------------------------------

def standardize_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized detail rows of all systems, before grouping."""
    return detail_report(plan_for(spark, tables_dir).detail)


def standardize_all_systems(spark: SparkSession, tables_dir: str, text: str = "first") -> DataFrame:
    """One summary row per system, practice and period; ``text`` is ``first`` or ``concat``."""
    plan = plan_for(spark, tables_dir)
    return summary_report(summarize(plan.detail, plan.spec, text))


def period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw period cells per system and the month label each gives."""
    plan = plan_for(spark, tables_dir)
    return plan.detail_labels()


def parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw amount cells and the decimal each gives."""
    return plan_for(spark, tables_dir).amount_values()


# -- reconciliation ----------------------------------------------------------

def reconcile_exact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact report of exact matches with the ledger."""
    return exact_report(plan_for(spark, tables_dir).exact())


def reconcile_tolerance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide report within a 25 percent tolerance, unmatched rows kept."""
    return wide_report(plan_for(spark, tables_dir).tolerance())


def reconcile_strict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide report with the strict option."""
    return wide_report(plan_for(spark, tables_dir).tolerance(strict=True))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger under the report column names."""
    return ledger_lines(read_tables(spark, tables_dir).ledger_entries)


# -- ledger checks -----------------------------------------------------------

def ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger line: duplicated keys, blank amounts, summary rows it matches."""
    plan = plan_for(spark, tables_dir)
    return checks.ledger_validation(plan.tables.ledger_entries, plan.keyed)


def ledger_only_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines that no standardized summary row reaches."""
    plan = plan_for(spark, tables_dir)
    return checks.ledger_only_keys(plan.tables.ledger_entries, plan.keyed)


def duplicate_ledger_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys loaded more than once."""
    return checks.duplicate_ledger_keys(read_tables(spark, tables_dir).ledger_entries)


def ledger_latest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger key's latest line."""
    return checks.ledger_latest_lines(read_tables(spark, tables_dir).ledger_entries)


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys that differ from a summary key only by case or white space."""
    plan = plan_for(spark, tables_dir)
    return checks.near_miss_keys(plan.tables.ledger_entries, plan.keyed)


# -- analyst reports -----------------------------------------------------------

def verdict_counts_by_system_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation outcomes per system and period."""
    return reports.verdict_counts(plan_for(spark, tables_dir).tolerance())


def top_variances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system, the 20 practice-months with the largest charges variance."""
    return reports.top_variances(plan_for(spark, tables_dir).tolerance(), k=20)


def practice_in_many_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practice-months exported by more than one system."""
    return reports.practice_in_many_systems(plan_for(spark, tables_dir).keyed)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and mismatches for thresholds 0, 5, 10, 25, 50 and 100."""
    return reports.threshold_sweep(plan_for(spark, tables_dir).tolerance())


def missing_export_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months the ledger has for a practice but its exports lack."""
    plan = plan_for(spark, tables_dir)
    return reports.missing_export_months(staged(plan.keyed.drop(PROVIDER_TARGET), "summary"), plan.tables.ledger_entries)


def cumulative_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running charges difference per practice across months."""
    plan = plan_for(spark, tables_dir)
    return reports.cumulative_variance(plan.keyed, plan.ledger)


def system_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system and period, the totals across practices."""
    return reports.system_totals_by_month(plan_for(spark, tables_dir).totals)


def practice_period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system and practice, months exported and months matched."""
    return reports.practice_period_coverage(plan_for(spark, tables_dir).tolerance())


def strict_vs_default_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that pass the default tolerance test but fail the strict one."""
    report = plan_for(spark, tables_dir).tolerance()
    strict = {m.percent: variance_percent(F.col(m.diff), F.col(m.source), strict=True)
              for m in BILLING_MEASURES}
    return reports.strict_vs_default(report, strict)


def exact_vs_tolerance_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mismatches that pass the tolerance test."""
    return reports.exact_vs_tolerance(plan_for(spark, tables_dir).tolerance())


def provider_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges per system, practice, period and provider name."""
    plan = plan_for(spark, tables_dir)
    return reports.provider_totals(plan.detail, plan.spec.systems())


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each practice's charges against its previous calendar month."""
    return reports.month_over_month_change(plan_for(spark, tables_dir).totals)


def mismatch_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive failing months per practice."""
    return reports.mismatch_streaks(plan_for(spark, tables_dir).tolerance())


def unreconciled_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices whose months never meet a ledger line."""
    return reports.unreconciled_practices(plan_for(spark, tables_dir).tolerance())


def summary_vs_ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system, grand totals of matched summary rows and ledger lines."""
    return reports.summary_vs_ledger_totals(plan_for(spark, tables_dir).tolerance())


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tolerance report numbered in spec, practice and period-text order."""
    return reports.order_report(plan_for(spark, tables_dir).tolerance())


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files carrying periods two or more months before their delivery."""
    plan = plan_for(spark, tables_dir)
    return reports.late_delivery_report(plan.amounts, plan.current)


def review_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyst review outcomes per cause."""
    return reports.review_outcome_rates(read_tables(spark, tables_dir).review_notes)


def reviewed_mismatch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatches no analyst has reviewed, largest percentage first."""
    plan = plan_for(spark, tables_dir)
    return reports.reviewed_mismatch_backlog(plan.tolerance(), plan.tables.review_notes)


def restated_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered again: newest delivery against the one it replaced."""
    plan = plan_for(spark, tables_dir)
    return restated_files(plan.selected, plan.tables.export_rows)


# -- audits ------------------------------------------------------------------

def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current eligible file: status, rows read, missing headers, unusable cells."""
    plan = plan_for(spark, tables_dir)
    return plan.file_audit()


def data_quality_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system, how much of the raw export was unreadable or dropped."""
    plan = plan_for(spark, tables_dir)
    return audits.data_quality_by_system(plan.spec.systems(), plan.file_audit(), plan.current)


def period_format_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system, which written shapes its period cells use."""
    plan = plan_for(spark, tables_dir)
    return audits.period_format_inventory(plan.rows_with_layouts())


def filter_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system with not-empty headers, rows in and rows dropped."""
    plan = plan_for(spark, tables_dir)
    return plan.not_empty_counts()


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each configured system's spec and folder."""
    plan = plan_for(spark, tables_dir)
    return validate_spec(plan.spec, plan.selected)


# -- estimates -----------------------------------------------------------------

def approx_distinct_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct practices per system and period."""
    return sketches.approx_distinct_practices(plan_for(spark, tables_dir).amounts)


def approx_variance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of charge variance percentages per system."""
    return sketches.approx_variance_quantiles(plan_for(spark, tables_dir).tolerance())


def approx_heavy_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices holding a large share of all source rows."""
    return sketches.heavy_practices(plan_for(spark, tables_dir).amounts)


def aggregate_named_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named aggregate over charges per system, practice and period."""
    plan = plan_for(spark, tables_dir)
    charged = (plan.spec.systems().where(F.array_contains("named_targets", "MTDcharges"))
               .select(F.col("system_code").alias("source_system")))
    found = value_aggregates(measure_values(plan.amounts.join(charged, "source_system"), ["MTDcharges"], "file_no"), place_number())
    return found.select("source_system", "practice", "period", F.col("size").alias("n_rows"), F.col("count").alias("n_values"),
                        F.col("nunique").alias("n_distinct"), "mean", "median", "min", "max", "std", "var", "first", "last")


# -- name clusters -----------------------------------------------------------

def practice_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the same practice across folders and ledger keys, grouped."""
    plan = plan_for(spark, tables_dir)
    return clusters.practice_name_clusters(plan.scanned.select("practice"), plan.tables.ledger_entries)


def ledger_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired keys for unmatched ledger lines whose practice clusters with a summary practice."""
    plan = plan_for(spark, tables_dir)
    groups = clusters.practice_name_clusters(plan.scanned.select("practice"), plan.tables.ledger_entries)
    return clusters.ledger_key_repair(plan.tables.ledger_entries, staged(plan.keyed.drop(PROVIDER_TARGET), "summary"), groups)


# -- learned and scored views --------------------------------------------------

def cause_training_set(plan: BillingPlan) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features per key, labelled keys, report rows) for the cause classifier."""
    keyed = staged(plan.keyed.drop(PROVIDER_TARGET), "summary")
    report = staged(reconcile_tolerance(keyed, plan.ledger), "report")
    cumulative = reports.cumulative_variance(keyed, plan.ledger)
    features = insights.key_features(report, plan.tables.ledger_entries, keyed, cumulative).checkpoint()
    labelled = insights.labelled_keys(plan.tables.review_notes, features).checkpoint()
    return features, labelled, report


def mismatch_cause_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely cause of each unreviewed mismatch, learned from past reviews."""
    plan = plan_for(spark, tables_dir)
    shared_dir(spark)
    features, labelled, report = cause_training_set(plan)
    model = insights.cause_model().fit(labelled)
    return insights.predict_causes(model, features, report, plan.tables.review_notes)


def header_mapping_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A spec target suggested for each file header spelling no spec row maps."""
    plan = plan_for(spark, tables_dir)
    files = plan.current.select("file_id", "source_system")
    headers = normalized_file_headers(plan.current).join(files, "file_id")
    mapped = match_columns(plan.current, plan.spec).join(files, "file_id")
    return insights.header_mapping_suggestions(headers, mapped, plan.spec.header_rows())


def variance_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges variances scored against the practice's own months and its peers."""
    return insights.variance_anomaly_scores(staged(wide_report(plan_for(spark, tables_dir).tolerance()), "report"))


def provider_name_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider name spellings resolved to one identity per provider."""
    return insights.provider_name_normalization(plan_for(spark, tables_dir).detail)


def provider_totals_by_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges per system, practice, period and provider identity, spellings merged."""
    return insights.provider_totals_by_identity(plan_for(spark, tables_dir).detail)


# -- key repairs -----------------------------------------------------------------

def reconcile_with_repaired_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tolerance report with unambiguous key repairs applied, and strict verdicts before and after."""
    plan = plan_for(spark, tables_dir)
    keyed = staged(plan.keyed, "summary")
    entries = plan.tables.ledger_entries
    groups = clusters.practice_name_clusters(plan.scanned.select("practice"), entries)
    return reconcile_repaired(keyed, entries, clusters.ledger_key_repair(entries, keyed, groups))


def match_unkeyed_ledger_lines(spark: SparkSession, tables_dir: str, percent: float = 1.0) -> DataFrame:
    """Ledger lines that reach no summary row, paired by amounts with practice-months that lack a line."""
    plan = plan_for(spark, tables_dir)
    keyed = staged(plan.keyed, "summary")
    lines = checks.ledger_only_keys(plan.tables.ledger_entries, keyed)
    return match_by_amounts(lines, reconcile_tolerance(keyed, plan.ledger).where("not has_ledger_row"), percent)


def partial_export_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files of practice-months with far fewer rows than the practice's other months."""
    return partial_exports(plan_for(spark, tables_dir).source_rows)


def reconcile_at_month_ends(spark: SparkSession, tables_dir: str, first_close: str = "2023-02-01",
                            last_close: str = "2026-09-01") -> DataFrame:
    """When, and from which side, each practice-month's verdict changed between month ends."""
    plan = plan_for(spark, tables_dir)
    return verdict_changes(plan.delivered_rows, plan.selected, plan.tables.table("ledger_loads"), plan.spec, first_close, last_close)


def explain_timing_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger differences that cancel between neighbouring months of a practice."""
    return timing_shifts(plan_for(spark, tables_dir).tolerance())


def layout_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers added, dropped, renamed or moved since a practice's delivery before."""
    return changed_layouts(plan_for(spark, tables_dir).selected)
