"""Summaries: one row per system, practice and period.

Grouping runs with map-side partial aggregation, so a practice holding a large
share of all rows is pre-aggregated on every executor before the shuffle and
reaches the final aggregation as one partial row per task. Decimal sums do not
depend on how rows are split into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import TOTAL_TYPE
from ledgerwise.spec import MEASURE_COLUMNS, MEASURE_TARGETS, PROVIDER_TARGET, Spec, names_target

SUMMARY_KEYS = ("source_system", "practice", "period")
SUMMARY_COLUMNS = (list(SUMMARY_KEYS) + [MEASURE_COLUMNS[t] for t in MEASURE_TARGETS]
                   + [PROVIDER_TARGET])


def first_non_null(value: str, *order: str) -> Column:
    """The non-null value with the smallest ordering columns (partial-aggregatable)."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("v")))).getField("v")


def joined_text(value: str, *order: str) -> Column:
    """All non-null values in the order of the ordering columns, run together; null when there are none."""
    found = F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("v")))))
    return F.when(F.size(found) > 0, F.array_join(F.transform(found, lambda s: s["v"]), ""))


# How the texts of a group become one.
TEXT_AGGREGATES = {"first": first_non_null, "concat": joined_text}


def summarize(detail: DataFrame, spec: Spec, text: str = "first") -> DataFrame:
    """Standardized summary of detail rows with a period label.

    Each measure the system's spec names is the sum of its parsed values (0 when
    all are null); a measure it never names is null. ``DBPracticeName`` is null
    for systems with configured aggregates, else the first non-null value in
    ``(file_path, row_no)`` order, or with ``text="concat"`` all of them run together,
    which grows with the group. ``period_month`` (first day of the period's
    month) is kept for calendar order.
    """
    sums = [F.sum(MEASURE_COLUMNS[t]).alias(MEASURE_COLUMNS[t]) for t in MEASURE_TARGETS]
    grouped = (detail.where(F.col("period").isNotNull())
               .groupBy(*SUMMARY_KEYS)
               .agg(*sums,
                    TEXT_AGGREGATES[text](PROVIDER_TARGET, "file_path", "row_no").alias("provider"),
                    F.trunc(F.min("period_date"), "month").alias("period_month")))
    systems = spec.systems().select(F.col("system_code").alias("source_system"),
                                    "named_targets", "has_aggregates")
    measures = [
        F.when(names_target(t), F.coalesce(F.col(MEASURE_COLUMNS[t]), F.lit(0)))
        .cast(TOTAL_TYPE).alias(MEASURE_COLUMNS[t])
        for t in MEASURE_TARGETS
    ]
    provider = F.when(~F.col("has_aggregates"), F.col("provider")).alias(PROVIDER_TARGET)
    return (grouped.join(systems, "source_system")
            .select(*SUMMARY_KEYS, *measures, provider, "period_month"))


def summary_report(summary: DataFrame) -> DataFrame:
    """The summary with its published columns only."""
    return summary.select(*SUMMARY_COLUMNS)


def reconcilable_summary(summary: DataFrame, spec: Spec) -> DataFrame:
    """Summary rows of systems whose spec names a period and all reconciled measures."""
    ok = spec.systems().where(F.col("reconcilable")).select(
        F.col("system_code").alias("source_system"), "config_rank", "spark_pattern")
    return summary.join(ok, "source_system")


def sum_by(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Decimal totals per key: each measure summed, 0 when all its values are null.

    Rows with a null key are left out of the totals.
    """
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL_TYPE).alias(m) for m in measures])
