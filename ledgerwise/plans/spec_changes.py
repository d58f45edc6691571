"""What a changed spec does to totals and verdicts, before anyone adopts it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.reconcile import DEFAULT_THRESHOLD
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.session import staged
from ledgerwise.sources.tables import read_tables
from ledgerwise.spec import RECONCILED_MEASURES, Spec, spec_validation


@dataclass(frozen=True)
class SpecChange:
    """New values for one system: its period format, and the target of some of its mapped columns."""

    period_format: str | None = None
    targets: Mapping[str, str] = field(default_factory=dict)


CHANGES = {"sys_c": SpecChange(period_format="%Y-%m"),
           "sys_d": SpecChange(targets={"Charge": "MTDcharges", "Total Payment": "MTDpayments", "Adjustment": "EngageAdjustments"})}

COMPARED = ["status", "has_ledger_row", *RECONCILED_MEASURES]


def changed_spec(spec: Spec, changes: Mapping[str, SpecChange]) -> Spec:
    """``spec`` with the changes; each target named in them is replaced wherever the system's headers feed it."""
    def replaced(column: str, cases: list[tuple[Column, str]]) -> Column:
        return reduce(lambda kept, case: F.when(case[0], F.lit(case[1])).otherwise(kept), cases, F.col(column))

    here = lambda system: F.col("system_code") == system
    formats = [(here(s), c.period_format) for s, c in changes.items() if c.period_format]
    targets = [(here(s) & (F.col("target_column") == old), new) for s, c in changes.items() for old, new in c.targets.items()]
    return Spec(spec.source_systems.withColumn("period_format", replaced("period_format", formats)),
                spec.header_maps.withColumn("target_column", replaced("target_column", targets)))


def spec_change_impact(spark: SparkSession, tables_dir: str, changes: Mapping[str, SpecChange] = CHANGES,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Practice-months whose totals or verdict differ between the stored specs and the changed ones.

    Only systems with changes are read. A changed spec with a period format that
    can't be written raises ``ValueError`` before any file is read. Nothing is
    stored: specs and outputs stay as they are.
    """
    tables = read_tables(spark, tables_dir)
    some = F.col("system_code").isin(*changes)
    stored = Spec(tables.source_systems.where(some), tables.header_maps.where(some))
    changed = changed_spec(stored, changes)
    broken = [r.system_code for r in spec_validation(changed).where("problem = 'bad_period_format'").collect()]
    if broken:
        raise ValueError(f"unknown directives in the period format of {broken}")

    def report(spec: Spec, prefix: str) -> DataFrame:
        plan = BillingPlan(tables.with_frames(source_systems=spec.source_systems, header_maps=spec.header_maps))
        judged = plan.tolerance(threshold).groupBy("source_system", "practice", F.date_format("period_month", "yyyy-MM").alias("month")).agg(
            F.max("Match_Status").alias("status"), F.max("has_ledger_row").alias("has_ledger_row"), *[F.max(m).alias(m) for m in RECONCILED_MEASURES])
        return staged(judged.withColumnsRenamed({c: f"{prefix}_{c}" for c in COMPARED}), f"{prefix}-report")

    side = lambda prefix: F.struct(*[F.col(f"{prefix}_{c}").alias(c) for c in COMPARED])
    month = ["source_system", "practice", "month"]
    return report(stored, "old").join(report(changed, "new"), month, "full").where(~side("old").eqNullSafe(side("new"))).select(
        *month, *[f"old_{c}" for c in COMPARED], *[f"new_{c}" for c in COMPARED])
