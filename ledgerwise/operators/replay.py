"""The reconciliation as it stood at every month end, from one pass over all deliveries.

Nothing is reconciled per month. Each delivery adds its totals at the first close
after it arrived and takes them back at the first close after the next delivery of
its path; a running total per practice-month gives its summary at every close.
Ledger lines count from the first close after their load. A practice-month is
judged only at the closes where its summary or its ledger line can have changed,
so windows hold at most one row per close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import TOTAL_TYPE
from ledgerwise.functions.verdicts import verdict_tolerance
from ledgerwise.operators.reconcile import (BILLING_MEASURES, CONCAT_KEY, DEFAULT_THRESHOLD, add_percents, add_variances,
                                            with_match_key)
from ledgerwise.operators.summarize import SUMMARY_KEYS, reconcilable_summary
from ledgerwise.session import staged
from ledgerwise.spec import Spec

SOURCE = [m.source for m in BILLING_MEASURES]
LEDGER = [m.ledger for m in BILLING_MEASURES]


def close_after(at: Column, first_close: str) -> Column:
    """The first month end (midnight starting the next month) later than ``at``."""
    return F.greatest(F.add_months(F.trunc(at, "month"), 1), F.lit(first_close).cast("date"))


def live_spans(selected: DataFrame, first_close: str) -> DataFrame:
    """Per eligible delivery that is its path's newest at some close: the first such close, and the first after them."""
    versions = Window.partitionBy("file_path").orderBy("modified_at", "file_id")
    return (selected.select("file_id", F.lead("modified_at").over(versions).alias("replaced_at"), "modified_at")
            .select("file_id", close_after(F.col("modified_at"), first_close).alias("opens"),
                    F.when(F.col("replaced_at").isNotNull(), close_after(F.col("replaced_at"), first_close)).alias("ends"))
            .where("ends is null or opens < ends"))


def _summaries_by_close(detail: DataFrame, spans: DataFrame) -> DataFrame:
    """Totals and rows of each practice-month from each close at which they may change."""
    per_file = (detail.where("period is not null").groupBy("file_id", *SUMMARY_KEYS)
                .agg(F.count("*").alias("n"), *[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL_TYPE).alias(m) for m in SOURCE]))
    parts = ["n", *SOURCE]
    added = F.struct(F.col("opens").alias("close_date"), *parts)
    taken_back = F.struct(F.col("ends").alias("close_date"), *[(-F.col(c)).alias(c) for c in parts])
    changes = (per_file.join(spans, "file_id")
               .select(*SUMMARY_KEYS, F.explode(F.array(added, taken_back)).alias("c"))
               .where("c.close_date is not null")
               .groupBy(*SUMMARY_KEYS, "c.close_date").agg(*[F.sum(f"c.{c}").alias(c) for c in parts]))
    so_far = Window.partitionBy(*SUMMARY_KEYS).orderBy("close_date")
    return changes.select(*SUMMARY_KEYS, "close_date", F.struct(
        F.sum("n").over(so_far).alias("n"), *[F.sum(m).over(so_far).cast(TOTAL_TYPE).alias(m) for m in SOURCE]).alias("source"))


def _ledger_by_close(loads: DataFrame, first_close: str) -> DataFrame:
    """The latest line of each key from each close at which it may change."""
    amounts = F.struct(*[F.col(c).alias(m) for c, m in zip(("engage_charges", "engage_payments", "engage_adjustments"), LEDGER)])
    return (loads.where("matchkey is not null")
            .groupBy(F.col("matchkey").alias(CONCAT_KEY), close_after(F.col("loaded_at"), first_close).alias("close_date"))
            .agg(F.max_by(amounts, F.struct("loaded_at", "line_id")).alias("ledger")))


def verdict_changes(detail: DataFrame, selected: DataFrame, loads: DataFrame, spec: Spec, first_close: str, last_close: str,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per close and practice-month that appears, disappears or gets another verdict.

    ``detail`` holds the standardized rows of every eligible delivery in
    ``selected``, replaced ones included; ``loads`` every ledger line ever loaded.
    A practice-month counts as gone while no delivery has rows for it, and its
    totals and ledger amounts then count as null. ``source_changed`` and
    ``ledger_changed`` tell which side differs from the close before.
    """
    summaries = _summaries_by_close(detail, live_spans(selected, first_close))
    keyed = staged(with_match_key(reconcilable_summary(summaries, spec))
                   .select(*SUMMARY_KEYS, CONCAT_KEY, "close_date", "source"), "summaries-by-close")
    ledger = (keyed.select(*SUMMARY_KEYS, CONCAT_KEY).distinct().join(_ledger_by_close(loads, first_close), CONCAT_KEY)
              .select(*SUMMARY_KEYS, "close_date", "ledger"))
    events = (keyed.drop(CONCAT_KEY).unionByName(ledger, allowMissingColumns=True)
              .where(F.col("close_date") <= F.lit(last_close).cast("date"))
              .groupBy(*SUMMARY_KEYS, "close_date").agg(F.max("source").alias("source"), F.max("ledger").alias("ledger")))

    by_close = Window.partitionBy(*SUMMARY_KEYS).orderBy("close_date")
    known = events.select(*SUMMARY_KEYS, "close_date", *[F.last(c, ignorenulls=True).over(by_close).alias(c) for c in ("source", "ledger")])
    there = F.coalesce(F.col("source.n") > 0, F.lit(False))
    report = known.select(*SUMMARY_KEYS, "close_date", there.alias("there"),
                          F.when(there, F.col("ledger").isNotNull()).alias("has_ledger_row"),
                          *[F.when(there, F.col(f"source.{m}")).alias(m) for m in SOURCE],
                          *[F.when(there, F.col(f"ledger.{m}")).alias(m) for m in LEDGER])
    judged = add_percents(add_variances(report)).withColumn(
        "Match_Status", F.when(F.col("there"), verdict_tolerance([F.col(m.percent) for m in BILLING_MEASURES], threshold)))

    before = lambda c: F.lag(c).over(by_close)
    differs = lambda columns: ~F.struct(*columns).eqNullSafe(F.struct(*[F.col(f"_{c}").alias(c) for c in columns]))
    compared = judged.select("*", *[before(c).alias(f"_{c}") for c in ("Match_Status", "has_ledger_row", *SOURCE, *LEDGER)])
    return (compared.where(differs(["Match_Status", "has_ledger_row"]))
            .select("close_date", *SUMMARY_KEYS, "Match_Status", "has_ledger_row", F.col("_Match_Status").alias("previous_status"),
                    differs(SOURCE).alias("source_changed"), differs(LEDGER).alias("ledger_changed")))
