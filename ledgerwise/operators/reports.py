"""Analyst reports over summaries and reconciled rows.

Inputs are the un-projected DataFrames of the billing plan, which still carry
``config_rank`` and ``period_month`` (first day of the period's month) for
spec order and calendar order. Windows are only partitioned by a system and
practice, whose rows are bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import TOTAL_TYPE
from ledgerwise.functions.text import strip_ws
from ledgerwise.functions.verdicts import MATCH, MISMATCH, verdict_exact
from ledgerwise.operators.ordering import attach_totals, with_ordinal
from ledgerwise.operators.reconcile import BILLING_MEASURES
from ledgerwise.spec import MEASURE_COLUMNS, PROVIDER_TARGET

PERCENTS = [m.percent for m in BILLING_MEASURES]
DIFFS = [m.diff for m in BILLING_MEASURES]


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def max_percent() -> Column:
    """Largest of the three variance percentages of a report row."""
    return F.greatest(*[F.col(p) for p in PERCENTS])


def verdict_counts(report: DataFrame) -> DataFrame:
    """Outcomes per system and period; rows without a ledger row counted apart."""
    infinite = F.lit(False)
    for p in PERCENTS:
        infinite = infinite | (F.col(p) == F.lit(float("inf")))
    return (report.groupBy("source_system", "period")
            .agg(F.count("*").alias("rows"),
                 F.count(F.when(F.col("Match_Status") == MATCH, 1)).alias("matches"),
                 F.count(F.when(F.col("Match_Status") == MISMATCH, 1)).alias("mismatches"),
                 F.count(F.when(~F.col("has_ledger_row"), 1)).alias("no_ledger"),
                 F.count(F.when(infinite, 1)).alias("infinite")))


def top_variances(report: DataFrame, k: int = 20) -> DataFrame:
    """Per system, the k rows with the largest absolute charges variance.

    The rank filter lets Spark keep only k rows per system in each task before
    the shuffle (a partial window group limit), so a large system never lands
    whole in one task.
    """
    w = Window.partitionBy("source_system").orderBy(
        F.abs("EngageDiffCharges").desc(), "practice", "period", F.col("entry_id").asc_nulls_first())
    return (report.where(F.col("EngageDiffCharges").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("source_system", F.col("rank").cast("int"), "practice", "period",
                    "entry_id", "EngageDiffCharges"))


def practice_in_many_systems(keyed: DataFrame) -> DataFrame:
    """Practice-months exported by two or more reconcilable systems."""
    return (keyed.groupBy("practice", "period")
            .agg(F.sort_array(F.collect_list(F.struct("config_rank", "source_system"))).alias("s"),
                 F.sum("MTDcharges").cast(TOTAL_TYPE).alias("charges_sum"))
            .where(F.size("s") >= 2)
            .select("practice", "period", F.col("s.source_system").alias("systems"), "charges_sum"))


def threshold_sweep(report: DataFrame, thresholds=(0.0, 5.0, 10.0, 25.0, 50.0, 100.0)) -> DataFrame:
    """Matches and mismatches for each candidate threshold, in one pass over the report."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    return (report.select(max_percent().alias("_max"), F.explode(ts).alias("threshold"))
            .groupBy("threshold")
            .agg(F.count(F.when(F.col("_max") <= F.col("threshold"), 1)).alias("matches"),
                 F.count(F.when(~(F.col("_max") <= F.col("threshold")) | F.col("_max").isNull(), 1))
                 .alias("mismatches")))


def missing_export_months(keyed: DataFrame, ledger_entries: DataFrame,
                          first_month: str = "2023-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """Months the ledger has for a practice but its system's exports lack."""
    practices = keyed.select("source_system", "practice", "spark_pattern").distinct()
    months = F.explode(F.sequence(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)),
                                  F.expr("INTERVAL 1 MONTH")))
    grid = (practices.select("source_system", "practice", "spark_pattern", months.alias("m"))
            .select("source_system", "practice",
                    F.call_function("date_format", F.col("m"), F.col("spark_pattern")).alias("period")))
    keys = ledger_entries.select(F.col("matchkey").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    wanted = grid.join(keys, F.concat("practice", F.lit("_"), "period") == F.col("_key"), "left_semi")
    return wanted.join(keyed.select("source_system", "practice", "period"),
                       ["source_system", "practice", "period"], "left_anti")


def cumulative_variance(keyed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Running charges difference per practice across months."""
    ledger_charges = (ledger.groupBy("Matchkey")
                      .agg(F.sum(F.coalesce("Engage_Charges", F.lit(0))).alias("_ledger")))
    joined = keyed.join(ledger_charges, keyed["Concat_Key"] == ledger_charges["Matchkey"], "left")
    diff = (F.col("MTDcharges") - F.coalesce(F.col("_ledger"), F.lit(0))).cast(TOTAL_TYPE)
    w = (Window.partitionBy("source_system", "practice").orderBy("period_month", "period")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (joined.withColumn("month_diff", diff)
            .withColumn("cum_diff", F.sum("month_diff").over(w).cast(TOTAL_TYPE))
            .select("source_system", "practice", "period", "month_diff", "cum_diff"))


def system_totals_by_month(summary: DataFrame) -> DataFrame:
    """Per system and period: practices and totals of the three reconciled measures."""
    sums = [F.sum(c).cast(TOTAL_TYPE).alias(c) for c in ("MTDcharges", "MTDpayments", "EngageAdjustments")]
    return summary.groupBy("source_system", "period").agg(F.count("*").alias("practices"), *sums)


def practice_period_coverage(report: DataFrame) -> DataFrame:
    """Per system and practice: months exported, months matched, first and last month."""
    return (report.groupBy("source_system", "practice")
            .agg(F.count_distinct("period").alias("periods"),
                 F.count_distinct(F.when(F.col("has_ledger_row"), F.col("period"))).alias("matched_periods"),
                 F.min_by("period", F.struct("period_month", "period")).alias("first_period"),
                 F.max_by("period", F.struct("period_month", "period")).alias("last_period")))


def strict_vs_default(default_report: DataFrame, strict_percents: dict[str, Column],
                      threshold: float = 25.0) -> DataFrame:
    """Rows that pass the default test but fail the strict one, with the reason."""
    strict_ok = F.lit(True)
    for c in strict_percents.values():
        strict_ok = strict_ok & F.coalesce(c <= threshold, F.lit(False))
    any_blank = F.lit(False)
    for m in BILLING_MEASURES:
        any_blank = any_blank | F.col(m.ledger).isNull()
    reason = (F.when(~F.col("has_ledger_row"), F.lit("no_ledger_row"))
              .when(any_blank, F.lit("blank_ledger_value"))
              .otherwise(F.lit("negative_total")))
    return (default_report.where((F.col("Match_Status") == MATCH) & ~strict_ok)
            .select("source_system", "practice", "period", "entry_id", reason.alias("reason")))


def exact_vs_tolerance(report: DataFrame) -> DataFrame:
    """Ledger-matched rows that differ from the ledger but pass the tolerance test."""
    exact = verdict_exact([F.col(d) for d in DIFFS])
    return (report.where(F.col("has_ledger_row") & (F.col("Match_Status") == MATCH) & (exact == MISMATCH))
            .select("source_system", "Concat_Key", "entry_id", max_percent().alias("max_perc")))


def provider_totals(detail: DataFrame, systems: DataFrame) -> DataFrame:
    """Charges per system, practice, period and provider name as written (stripped)."""
    named = (systems.where(F.array_contains("named_targets", PROVIDER_TARGET))
             .select(F.col("system_code").alias("source_system")))
    return (detail.where(F.col("period").isNotNull())
            .join(named, "source_system")
            .groupBy("source_system", "practice", "period",
                     strip_ws(F.col(PROVIDER_TARGET)).alias("provider"))
            .agg(F.count("*").alias("rows"),
                 F.coalesce(F.sum(MEASURE_COLUMNS["MTDcharges"]), F.lit(0)).cast(TOTAL_TYPE)
                 .alias("MTDcharges")))


def month_over_month_change(summary: DataFrame) -> DataFrame:
    """Each practice's charges against its previous calendar month in the same system."""
    rows = summary.where(F.col("MTDcharges").isNotNull())
    w = Window.partitionBy("source_system", "practice").orderBy("period_month", "period")
    prev_month = F.lag("period_month").over(w)
    prev_value = F.lag("MTDcharges").over(w)
    is_previous = F.add_months(prev_month, 1) == F.col("period_month")
    return (rows.withColumn("prev_charges", F.when(is_previous, prev_value))
            .select("source_system", "practice", "period", "MTDcharges",
                    F.col("prev_charges").cast(TOTAL_TYPE).alias("prev_charges"),
                    (F.col("MTDcharges") - F.col("prev_charges")).cast(TOTAL_TYPE).alias("change")))


def mismatch_streaks(report: DataFrame) -> DataFrame:
    """Per practice, the longest run of consecutive failing months and where it starts."""
    failing = (report.groupBy("source_system", "practice", "period", "period_month")
               .agg(F.max((F.col("Match_Status") == MISMATCH).cast("int")).alias("fails"))
               .where(F.col("fails") == 1))
    w = Window.partitionBy("source_system", "practice").orderBy("period_month")
    islands = (failing.withColumn("_grp", _month_index(F.col("period_month")) - F.row_number().over(w))
               .groupBy("source_system", "practice", "_grp")
               .agg(F.count("*").alias("length"),
                    F.min_by("period", "period_month").alias("start"),
                    F.min("period_month").alias("start_month")))
    best = F.min(F.struct((-F.col("length")).alias("neg"), "start_month", "start"))
    return (islands.groupBy("source_system", "practice").agg(best.alias("b"))
            .select("source_system", "practice", (-F.col("b.neg")).cast("int").alias("longest_streak"),
                    F.col("b.start").alias("streak_start")))


def unreconciled_practices(report: DataFrame) -> DataFrame:
    """Practices none of whose exported months meets a ledger line."""
    return (report.groupBy("source_system", "practice")
            .agg(F.max(F.col("has_ledger_row").cast("int")).alias("_any"),
                 F.count_distinct("period").alias("periods"))
            .where(F.col("_any") == 0)
            .drop("_any"))


def summary_vs_ledger_totals(report: DataFrame) -> DataFrame:
    """Per system: report rows, and charges of matched rows on both sides."""
    matched = F.col("has_ledger_row")
    summary = F.coalesce(F.sum(F.when(matched, F.col("MTDcharges"))), F.lit(0)).cast(TOTAL_TYPE)
    ledger = F.coalesce(F.sum(F.when(matched, F.coalesce("Engage_Charges", F.lit(0)))), F.lit(0)).cast(TOTAL_TYPE)
    return (report.groupBy("source_system")
            .agg(F.count("*").alias("rows"), summary.alias("summary_charges"), ledger.alias("ledger_charges"))
            .withColumn("net_diff", (F.col("summary_charges") - F.col("ledger_charges")).cast(TOTAL_TYPE)))


def order_report(report: DataFrame) -> DataFrame:
    """Report rows numbered in spec order of systems, then practice, then period as text."""
    order = [F.col("config_rank"), F.col("practice"), F.col("period"), F.col("entry_id").asc_nulls_first()]
    return (with_ordinal(report, order)
            .select("ordinal", "source_system", "practice", "period", "entry_id"))


def late_delivery_report(detail: DataFrame, current: DataFrame, min_lag: int = 2) -> DataFrame:
    """Current files whose earliest labelled period is two or more months before delivery."""
    earliest = (detail.where(F.col("period").isNotNull())
                .groupBy("file_id").agg(F.trunc(F.min("period_date"), "month").alias("_m")))
    files = current.where(F.col("readable")).select("file_id", "file_path", "modified_at")
    lag = _month_index(F.col("modified_at")) - _month_index(F.col("_m"))
    return (files.join(earliest, "file_id")
            .select("file_id", "file_path", "modified_at",
                    F.date_format("_m", "yyyy-MM").alias("earliest_period"),
                    lag.cast("int").alias("lag_months"))
            .where(F.col("lag_months") >= min_lag))


def review_outcome_rates(review_notes: DataFrame) -> DataFrame:
    """Per review cause: reviews, distinct keys, share of all reviews, reviews with a note."""
    per_cause = (review_notes.groupBy("cause")
                 .agg(F.count("*").alias("reviews"),
                      F.count_distinct("matchkey").alias("keys"),
                      F.count("note").alias("with_note")))
    total = review_notes.agg(F.count("*").alias("_all"))
    return (attach_totals(per_cause, total)
            .select("cause", "reviews", "keys", (F.col("reviews") / F.col("_all")).alias("share"),
                    "with_note"))


def reviewed_mismatch_backlog(report: DataFrame, review_notes: DataFrame) -> DataFrame:
    """Mismatched rows no review covers, largest charge percentage first."""
    reviewed = review_notes.select(F.col("matchkey").alias("Concat_Key")).distinct()
    backlog = (report.where(F.col("Match_Status") == MISMATCH)
               .join(reviewed, "Concat_Key", "left_anti")
               .select("source_system", "Concat_Key", "entry_id", max_percent().alias("max_perc")))
    order = [F.col("max_perc").desc(), F.col("source_system"), F.col("Concat_Key"),
             F.col("entry_id").asc_nulls_first()]
    return (with_ordinal(backlog, order, "rank")
            .select("rank", "source_system", "Concat_Key", "entry_id", "max_perc"))
