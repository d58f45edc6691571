"""Exports that look incomplete, judged by a practice's other months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """Exact median of an array of numbers without nulls; null when it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    # Position 0, which an empty array would ask for, is an error in Spark.
    at = lambda i: F.try_element_at(ordered, F.greatest(F.floor(i).cast("int"), F.lit(1)))
    return (at((n + 1) / 2) + at((n + 2) / 2)) / 2


def partial_exports(source_rows: DataFrame, min_months: int = 3, max_share: float = 0.6, spread: float = 3.0) -> DataFrame:
    """Files of practice-months with far fewer rows than the practice's other months.

    ``usual_rows`` is the median over the other months, and ``usual_spread`` their
    median distance from it. A month is flagged when its rows are under
    ``max_share`` of the usual and below it by more than ``spread`` standard
    deviations, as estimated from that distance. Practices with fewer than
    ``min_months`` other months have no usual yet. ``last_day`` is the last day
    with a row: an export cut short often ends early.
    """
    month = ["source_system", "practice", "period"]
    per_file = (source_rows.where("kept and period is not null").groupBy(*month, "file_id", "file_path")
                .agg(F.count("*").alias("file_rows"), F.max("period_date").alias("last_day")))
    months = per_file.groupBy(*month).agg(F.sum("file_rows").alias("month_rows"))
    # At most one entry per month, however many rows a practice has.
    history = months.groupBy("source_system", "practice").agg(F.collect_list(F.struct("period", "month_rows")).alias("months"))
    others = F.transform(F.filter("months", lambda m: m["period"] != F.col("period")), lambda m: m["month_rows"].cast("double"))
    judged = (months.join(history, ["source_system", "practice"]).withColumn("others", others)
              .where(F.size("others") >= min_months).withColumn("usual_rows", _median(F.col("others")))
              .withColumn("usual_spread", _median(F.transform("others", lambda n: F.abs(n - F.col("usual_rows"))))))
    # 1.4826 times the median distance estimates the standard deviation.
    low = judged.where((F.col("month_rows") < max_share * F.col("usual_rows"))
                       & (F.col("month_rows") < F.col("usual_rows") - spread * 1.4826 * F.col("usual_spread")))
    return (per_file.join(low.drop("months", "others"), month)
            .select(*month, "file_id", "file_path", "file_rows", "last_day", "month_rows", "usual_rows", "usual_spread",
                    (F.col("month_rows") / F.col("usual_rows")).alias("share_of_usual")))
