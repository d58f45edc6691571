"""Explaining ledger differences by amounts posted one month early or late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import TOTAL_TYPE
from ledgerwise.operators.reconcile import BILLING_MEASURES
from ledgerwise.operators.summarize import SUMMARY_KEYS

MEASURE_NAMES = ("charges", "payments", "adjustments")


def timing_shifts(reconciled: DataFrame) -> DataFrame:
    """Amounts that cancel between consecutive months of a practice, one row per pair of months.

    ``reconciled`` holds judged summary rows with their ``period_month``; months
    compared with several ledger lines are left out, and a null variance is 0. Going
    from the earliest month on, each pair of opposite variances takes all it can,
    which explains the greatest total. A practice's months are few, so they are
    worked through as one array.
    """
    variances = [F.struct(F.lit(name).alias("measure"), F.coalesce(m.diff, F.lit(0)).cast(TOTAL_TYPE).alias("variance"))
                 for name, m in zip(MEASURE_NAMES, BILLING_MEASURES)]
    months = (reconciled.groupBy(*SUMMARY_KEYS).agg(F.count("*").alias("n"), F.max("period_month").alias("month"),
                                                    *[F.max(m.diff).alias(m.diff) for m in BILLING_MEASURES])
              .where("n = 1").select(*SUMMARY_KEYS, (F.year("month") * 12 + F.month("month")).alias("month"), F.explode(F.array(*variances)).alias("_"))
              .groupBy("source_system", "practice", "_.measure")
              .agg(F.sort_array(F.collect_list(F.struct("month", "period", "_.variance"))).alias("months")))
    cents = lambda c: c.cast(TOTAL_TYPE)
    start = F.struct(cents(F.abs(F.col("months")[0]["variance"])).alias("left"), F.array().cast(f"array<{TOTAL_TYPE}>").alias("shifts"))

    def step(state, i):
        one, other = F.col("months")[i - 1], F.col("months")[i]
        opposite = (other["month"] == one["month"] + 1) & (F.signum(one["variance"]) * F.signum(other["variance"]) < 0)
        shift = cents(F.when(opposite, F.least(state["left"], F.abs(other["variance"]))).otherwise(0))
        return F.struct(cents(F.abs(other["variance"]) - shift).alias("left"), F.concat(state["shifts"], F.array(shift)).alias("shifts"))

    shifts = F.aggregate(F.sequence(F.lit(1), F.size("months") - 1), start, step)["shifts"]
    pair = lambda i: (F.col("months")[F.col("i")], F.col("months")[F.col("i") + 1])
    one, other = pair("i")
    return (months.where(F.size("months") > 1).select("*", F.posexplode(shifts).alias("i", "shifted")).where("shifted > 0")
            .select("source_system", "practice", "measure", one["period"].alias("period"), other["period"].alias("next_period"),
                    one["variance"].alias("variance"), other["variance"].alias("next_variance"), "shifted"))
