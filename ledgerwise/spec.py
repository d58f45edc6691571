"""The declarative spec: which systems exist and how their headers map.

A spec is two small tables. ``source_systems`` holds one row per configured
system (folder name, order, period label format, added columns, staging name,
file endings). ``header_maps`` holds one row per mapped source header
(system, order, header, target column, optional aggregate, not-empty flag).

Everything here stays a DataFrame, so specs are joined to data like any other
table and nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.periods import has_only_known_directives, strftime_pattern
from ledgerwise.functions.text import normalize_header

# Period targets, in order of preference.
DATE_POST = "Date Post"
MONTH = "Month"
PERIOD_TARGETS = (DATE_POST, MONTH)

# Measure targets of the standardized schema, and the output column of each.
MEASURE_TARGETS = ("MTDcharges", "MTDpayments", "EngageAdjustments",
                   "Charge", "Total Payment", "Adjustment")
MEASURE_COLUMNS = {"MTDcharges": "MTDcharges", "MTDpayments": "MTDpayments",
                   "EngageAdjustments": "EngageAdjustments", "Charge": "Charge",
                   "Total Payment": "Total_Payment", "Adjustment": "Adjustment"}

# The three measures compared with the ledger.
RECONCILED_MEASURES = ("MTDcharges", "MTDpayments", "EngageAdjustments")

# The provider (name) target.
PROVIDER_TARGET = "DBPracticeName"

# Aggregate names a spec may request.
KNOWN_AGGREGATES = ("sum", "prod", "mean", "median", "min", "max", "count", "size",
                    "nunique", "std", "var", "first", "last")


@dataclass(frozen=True)
class Spec:
    """The two spec tables."""

    source_systems: DataFrame
    header_maps: DataFrame

    def header_rows(self) -> DataFrame:
        """Spec header rows, copies removed, with the normalized header."""
        return self._header_rows

    def systems(self) -> DataFrame:
        """One row per configured system with derived facts (see ``_systems``).

        Joins with it broadcast it: dealing rows out by system would leave one task per system.
        """
        return F.broadcast(self._systems)

    @cached_property
    def _header_rows(self) -> DataFrame:
        return (self.header_maps
                .dropDuplicates(["system_code", "source_header"])
                .withColumn("normalized", normalize_header(F.col("source_header"))))

    @cached_property
    def _systems(self) -> DataFrame:
        """One row per configured system with the facts jobs derive from its spec.

        Columns: the ``source_systems`` columns, plus ``period_column`` ('Date Post',
        'Month' or null), ``spark_pattern`` (the label format as a Spark pattern),
        ``named_targets`` (targets its header rows name), ``has_aggregates``
        (any configured aggregate) and ``reconcilable`` (it names a period and
        all three reconciled measures).
        """
        per_system = (self.header_maps
                      .groupBy("system_code")
                      .agg(F.collect_set("target_column").alias("named_targets"),
                           F.max(F.col("aggregate").isNotNull()).alias("has_aggregates")))
        named = F.coalesce(F.col("named_targets"), F.array().cast("array<string>"))
        period = (F.when(F.array_contains(named, DATE_POST), F.lit(DATE_POST))
                  .when(F.array_contains(named, MONTH), F.lit(MONTH)))
        reconcilable = period.isNotNull()
        for target in RECONCILED_MEASURES:
            reconcilable = reconcilable & F.array_contains(named, target)
        return (self.source_systems
                .join(per_system, "system_code", "left")
                .select(*[F.col(c) for c in self.source_systems.columns],
                        period.alias("period_column"),
                        strftime_pattern(F.col("period_format")).alias("spark_pattern"),
                        named.alias("named_targets"),
                        F.coalesce(F.col("has_aggregates"), F.lit(False)).alias("has_aggregates"),
                        reconcilable.alias("reconcilable")))


def names_target(target: str) -> Column:
    """Over :meth:`Spec.systems` rows: does the system's spec name this target?"""
    return F.array_contains(F.col("named_targets"), target)


def resolve_period(spec: Spec) -> DataFrame:
    """Per system, the column that carries its period (null: not reconcilable).

    ``Date Post`` wins over ``Month``. The choice follows the spec, not the
    columns a file happens to hold.
    """
    return spec.systems().select(F.col("system_code").alias("source_system"), "period_column")


def spec_validation(spec: Spec, eligible_files: DataFrame | None = None) -> DataFrame:
    """Problems that would skip or empty a configured system, one row each.

    ``eligible_files`` is the output of ``select_source_files``. Without it only
    the spec itself is checked, and no file is read.
    """
    systems = spec.systems()
    with_files = (systems.select("system_code", F.lit(None).alias("n_files")) if eligible_files is None else
                  eligible_files.groupBy(F.col("source_system").alias("system_code")).agg(F.count("*").alias("n_files")))
    unknown = (spec.header_maps
               .where(F.col("aggregate").isNotNull()
                      & ~F.col("aggregate").isin(*KNOWN_AGGREGATES))
               .select("system_code").distinct()
               .withColumn("unknown_aggregate", F.lit(True)))
    checked = (systems.join(with_files, "system_code", "left")
               .join(unknown, "system_code", "left"))
    all_measures = F.lit(True)
    for target in RECONCILED_MEASURES:
        all_measures = all_measures & names_target(target)
    problems = F.array(
        F.when(F.col("n_files").isNull() & F.lit(eligible_files is not None), F.lit("no_files")),
        F.when(F.col("period_column").isNull(), F.lit("no_period")),
        F.when(~all_measures, F.lit("measures_unmapped")),
        F.when(F.col("unknown_aggregate"), F.lit("unknown_aggregate")),
        F.when(~has_only_known_directives(F.col("period_format")), F.lit("bad_period_format")),
    )
    return (checked
            .select("system_code", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))
