"""Variances, variance percentages and match verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import TOTAL_TYPE

MATCH = "Match"
MISMATCH = "Mismatch"
INFINITY = float("inf")


def match_key(practice: Column, period: Column) -> Column:
    """``practice + '_' + period`` with no trimming or case folding."""
    return F.concat(practice, F.lit("_"), period)


def variance(source: Column, ledger: Column) -> Column:
    """Signed ``source - ledger``; null when either side is null."""
    return (source - ledger).cast(TOTAL_TYPE)


def variance_percent(diff: Column, source: Column, strict: bool = False) -> Column:
    """Absolute variance as a percentage of the source measure.

    Default: 0 when the variance is null or 0, +Infinity when the source is 0,
    else ``100 * |diff| / source`` with the signed source as divisor, so a
    negative source total gives a negative percentage. Strict: null when the
    variance is null, and the divisor is ``|source|``.
    Results are rounded to 10 decimal places.
    """
    d = diff.cast("double")
    s = source.cast("double")
    divisor = F.abs(s) if strict else s
    ratio = F.round(F.abs(d) / divisor * F.lit(100.0), 10)
    null_value = F.lit(None).cast("double") if strict else F.lit(0.0)
    return (F.when(diff.isNull(), null_value)
            .when(diff == 0, F.lit(0.0))
            .when(source == 0, F.lit(INFINITY))
            .otherwise(ratio))


def verdict_exact(diffs: list[Column]) -> Column:
    """``Match`` when every variance is exactly 0; a null variance is a mismatch."""
    cond = diffs[0] == 0
    for d in diffs[1:]:
        cond = cond & (d == 0)
    return F.when(cond, F.lit(MATCH)).otherwise(F.lit(MISMATCH))


def verdict_tolerance(percents: list[Column], threshold: float | Column) -> Column:
    """``Match`` when every percentage is at most the threshold (null fails)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    cond = percents[0] <= t
    for p in percents[1:]:
        cond = cond & (p <= t)
    return F.when(cond, F.lit(MATCH)).otherwise(F.lit(MISMATCH))
