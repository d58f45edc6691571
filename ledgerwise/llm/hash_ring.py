"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hash values; a row belongs to the next
point clockwise. A shard takes its own rows first. Once it is full, further rows
continue clockwise to the next point whose shard has room. Capacities differ by
at most one row and add up to all rows, so shards are balanced, and only rows
that overflow leave the shard that their key names.

The ring is planned from row counts per point: a table whose size depends on the
settings, not on the data. Rows are then placed by built-in expressions alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.numbering import running_total
from ledgerwise.session import staged

POINTS_PER_SHARD = 64

# Tasks that may share the rows of one point, so that a key with very many rows is no single task's.
PARTS_PER_POINT = 64


@dataclass(frozen=True)
class Stretch:
    """Rows from ``start`` on, in ring order, go to ``shard``, from its place ``slot`` on."""

    start: int
    shard: int
    slot: int


def ring_points(spark: SparkSession, shards: int, per_shard: int) -> list[tuple[int, int]]:
    """``(hash, shard)`` of every point, in ring order."""
    points = (spark.range(shards).withColumnRenamed("id", "shard")
              .select("shard", F.explode(F.sequence(F.lit(1), F.lit(per_shard))).alias("replica"))
              .select(F.xxhash64(F.lit("point"), "shard", "replica").alias("at"), "shard"))
    return sorted((r["at"], r["shard"]) for r in points.collect())


def plan_stretches(owners: list[int], demand: list[int], capacity: list[int]) -> list[Stretch]:
    """Where rows go: ``demand[i]`` rows, in ring order, belong to point ``i`` of shard ``owners[i]``."""
    taken, stretches, overflow, start = [0] * len(capacity), [], [], 0
    for i, (shard, rows) in enumerate(zip(owners, demand)):
        own = min(rows, capacity[shard] - taken[shard])
        if own:
            stretches.append(Stretch(start, shard, taken[shard]))
            taken[shard] += own
        if rows > own:
            overflow.append((i, start + own, rows - own))
        start += rows
    for at, begin, rows in overflow:
        while rows:
            at = (at + 1) % len(owners)
            shard = owners[at]
            room = min(rows, capacity[shard] - taken[shard])
            if room:
                stretches.append(Stretch(begin, shard, taken[shard]))
                taken[shard] += room
                begin, rows = begin + room, rows - room
    return sorted(stretches, key=lambda s: s.start)


def _count_at_most(ordered: list[int], value: Column) -> Column:
    """How many entries of an ascending list are at most ``value``, by binary search."""
    steps = F.lit([1 << k for k in reversed(range(len(ordered).bit_length()))])
    table = F.lit(ordered)
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.coalesce(F.get(table, n + step - 1) <= value, F.lit(False)), n + step).otherwise(n))


def assign_shards(rows: DataFrame, key: str, shards: int, per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards hold equally many rows, or one more or less. Rows with equal or null
    keys lie at one place of the ring and overflow like all others. ``rows`` is
    written once, so it should be narrow; it may not have columns ``shard``,
    ``slot`` or names that start with ``_ring``. An empty table stays empty.
    """
    points = ring_points(rows.sparkSession, shards, per_shard)
    # Rows behind the last point belong to the first one.
    owners = [shard for _, shard in points] + [points[0][1]]
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    hashed = rows.withColumns({"_ring_point": _count_at_most([at for at, _ in points], F.xxhash64(F.lit("key"), F.col(key))),
                               "_ring_tie": tie})
    hashed = staged(hashed.withColumn("_ring_part", F.col("_ring_point") * PARTS_PER_POINT
                                      + F.pmod("_ring_tie", F.lit(PARTS_PER_POINT)).cast("int")), "ring")
    counts = dict(hashed.groupBy("_ring_point").count().collect())
    total = sum(counts.values())
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    plan = plan_stretches(owners, [counts.get(i, 0) for i in range(len(owners))], capacity)
    if not plan:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).where("false")
    ranked = running_total(hashed, [], "_ring_part", ["_ring_tie"], F.lit(1), "_ring_rank")
    at = F.col("_ring_stretch")
    return (ranked.withColumn("_ring_stretch", _count_at_most([s.start for s in plan], F.col("_ring_rank")) - 1)
            .withColumns({"shard": F.get(F.lit([s.shard for s in plan]), at).cast("int"),
                          "slot": (F.get(F.lit([s.slot for s in plan]), at) + F.col("_ring_rank")
                                   - F.get(F.lit([s.start for s in plan]), at)).cast("long")})
            .drop("_ring_point", "_ring_tie", "_ring_part", "_ring_rank", "_ring_stretch"))
