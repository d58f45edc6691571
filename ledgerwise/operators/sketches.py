"""Cheap estimates that stay small at any scale: distinct counts, quantiles, heavy keys.

All three aggregate with mergeable partial states, so each executor reduces its
rows to a sketch before the shuffle and no group is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.ordering import attach_totals

# HLL sketch size: 2^14 buckets, about 0.8% relative error; small sets are
# counted exactly while the sketch is still in its list mode.
HLL_LG_K = 14

# Accuracy of approximate percentiles: rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct_practices(detail: DataFrame) -> DataFrame:
    """Estimated distinct practices per system and period.

    Repeats go first, in a hash aggregate: building a sketch per group sorts its input when there are many groups.
    """
    return (detail.where(F.col("period").isNotNull())
            .select("source_system", "period", "practice").distinct()
            .groupBy("source_system", "period")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("practice", HLL_LG_K)).alias("practices")))


def approx_variance_quantiles(report: DataFrame, percent: str = "EngageDiffCharges_Perc") -> DataFrame:
    """Estimated median and upper quantiles of absolute variance percentages per system."""
    p = F.col(percent)
    finite = p.isNotNull() & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf")))
    q = F.percentile_approx(F.abs(p), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (report.where(finite).groupBy("source_system").agg(q.alias("q"))
            .select("source_system", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_practices(detail: DataFrame, share: float = 0.045) -> DataFrame:
    """Practices holding at least ``share`` of all detail rows.

    Counts per practice are combined map-side, so a practice with a third of
    all rows costs one partial count per task; the total is a one-row aggregate.
    """
    counts = detail.groupBy("practice").agg(F.count("*").alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_all"))
    return (attach_totals(counts, total)
            .where(F.col("approx_rows") >= F.col("_all") * F.lit(share))
            .select("practice", "approx_rows"))
