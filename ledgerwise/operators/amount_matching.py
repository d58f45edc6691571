"""Pairing ledger lines whose key reaches nothing with practice-months that lack one, by amounts.

Equal lines are interchangeable, and so are equal practice-months. So the pairing
is worked out between distinct amounts that carry counts, and copies are told
apart only at the end. Links between amounts come from a join on logarithmic
cells, never from all pairs. Each group of linked amounts is a least-cost flow
problem of its own: small groups are solved one by one in tasks, large ones by
joins over all their links, one cheapest path per group and round.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Mapping
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import TOTAL_TYPE
from ledgerwise.functions.periods import label_month
from ledgerwise.operators.clusters import key_label
from ledgerwise.operators.components import connected_components
from ledgerwise.operators.ordering import with_ordinal
from ledgerwise.operators.reconcile import BILLING_MEASURES
from ledgerwise.session import staged

MAX_LINKS_IN_TASK = 5_000
ANY_MONTH = "any"
_AMOUNTS = ("charges", "payments", "adjustments")


def _counted(rows: DataFrame, kind: str) -> DataFrame:
    """Distinct amounts and months of ``rows``, each with a name (``kind`` first) and its count."""
    return (rows.groupBy("month", *_AMOUNTS).agg(F.count("*").alias("n"))
            .withColumn(kind, F.concat_ws("|", F.lit(kind), "month", *_AMOUNTS)))


def _cells(amount: Column, width: float, reach: float) -> Column:
    """Logarithmic cells within ``reach`` cells of an amount, with its sign."""
    at = F.ln(F.abs(amount).cast("double")) / width
    cells = F.sequence(F.floor(at - reach), F.floor(at + reach))
    return F.when(amount == 0, F.array(F.lit("0"))).otherwise(
        F.transform(cells, lambda c: F.concat_ws(":", F.signum(amount).cast("int"), c)))


def _links(lines: DataFrame, months: DataFrame, percent: float) -> DataFrame:
    """``(line, month, distance, supply, demand)`` for amounts that differ by at most ``percent``."""
    # Cells are twice as wide as amounts may lie apart, so a practice-month looks into two at most.
    width = 2 * (-math.log1p(-percent / 100) * 1.001 + 1e-9)
    here = lines.select("line", F.col("n").alias("supply"), F.col("month").alias("when"), *[F.col(a).alias(f"line_{a}") for a in _AMOUNTS],
                        *[_cells(F.col(a), width, 0)[0].alias(f"cell_{a}") for a in _AMOUNTS])
    there = months.withColumnRenamed("month", "own").withColumnRenamed("practice_month", "month").withColumn(
        "when", F.explode(F.array("own", F.lit(ANY_MONTH))))
    for a in _AMOUNTS:
        there = there.withColumn(f"cell_{a}", F.explode(_cells(F.col(a), width, 0.5)))
    apart = {a: F.abs(F.col(f"line_{a}") - F.col(a)) for a in _AMOUNTS}
    near = [apart[a] * 100 <= F.abs(F.col(a)) * F.lit(Decimal(str(percent))) for a in _AMOUNTS]
    return (here.join(there, ["when", *[f"cell_{a}" for a in _AMOUNTS]]).where(near[0] & near[1] & near[2])
            .select("line", "month", sum(apart.values()).cast(TOTAL_TYPE).alias("distance"), "supply", F.col("n").alias("demand")))


def cheapest_flow(distance: Mapping[tuple[str, str], Decimal], supply: Mapping[str, int],
                  demand: Mapping[str, int]) -> dict[tuple[str, str], int]:
    """How many pairs each link ``(line, month)`` gives: most pairs first, then least total distance."""
    supply, demand, flow = dict(supply), dict(demand), defaultdict(int)
    months, lines = defaultdict(list), defaultdict(list)
    for line, month in distance:
        months[line].append(month)
        lines[month].append(line)
    while True:
        cost = {line: Decimal(0) for line, n in supply.items() if n}
        came_from, waiting = {}, deque(cost)
        while waiting:
            node = waiting.popleft()
            if node in months:
                steps = [(month, distance[node, month]) for month in months[node]]
            else:
                steps = [(line, -distance[line, node]) for line in lines[node] if flow[line, node]]
            for other, step in steps:
                if other not in cost or cost[node] + step < cost[other]:
                    cost[other], came_from[other] = cost[node] + step, node
                    waiting.append(other)
        ends = [month for month, n in demand.items() if n and month in cost]
        if not ends:
            return {link: n for link, n in flow.items() if n}
        end = start = min(ends, key=cost.get)
        given, taken_back = [], []
        while start in came_from:
            before = came_from[start]
            if before in months:
                given.append((before, start))
            else:
                taken_back.append((start, before))
            start = before
        n = min([supply[start], demand[end], *[flow[link] for link in taken_back]])
        supply[start] -= n
        demand[end] -= n
        for link in given:
            flow[link] += n
        for link in taken_back:
            flow[link] -= n


def _solve_group(links: pd.DataFrame) -> pd.DataFrame:
    flow = cheapest_flow(dict(zip(zip(links["line"], links["month"]), links["distance"])),
                         dict(zip(links["line"], links["supply"])), dict(zip(links["month"], links["demand"])))
    return pd.DataFrame([(*link, n) for link, n in flow.items()], columns=["line", "month", "n"])


def _least(paths: DataFrame, node: str) -> DataFrame:
    """The cheapest, then shortest path to each node."""
    return paths.groupBy("part", node).agg(F.min(F.struct("cost", "steps", "path", "room")).alias("_")).select("part", node, "_.*")


def _flow_by_joins(links: DataFrame) -> DataFrame:
    """The flow of :func:`cheapest_flow` for groups of any size, all groups at a time."""
    flow = links.select("line", "month", F.lit(0).cast("long").alias("n")).limit(0)
    step = lambda sign: F.concat("path", F.array(F.struct("line", "month", F.lit(sign).alias("sign"))))
    while True:
        state = staged(links.join(flow, ["line", "month"], "left").withColumn("n", F.coalesce("n", F.lit(0))), "flow")
        starts = (state.groupBy("part", "line").agg((F.max("supply") - F.sum("n")).alias("room")).where("room > 0")
                  .select("part", "line", F.lit(0).cast(TOTAL_TYPE).alias("cost"), F.lit(0).alias("steps"),
                          F.expr("cast(array() as array<struct<line: string, month: string, sign: int>>)").alias("path"), "room"))
        reached, mark = staged(starts, "paths"), None
        while True:
            to_months = _least(reached.join(state.select("part", "line", "month", "distance"), ["part", "line"]).select(
                "part", "month", (F.col("cost") + F.col("distance")).cast(TOTAL_TYPE).alias("cost"), (F.col("steps") + 1).alias("steps"),
                step(1).alias("path"), "room"), "month")
            to_months = staged(to_months, "paths")
            now = to_months.agg(F.count("*"), F.sum("cost")).first()
            if now == mark:
                break
            mark = now
            back = to_months.join(state.where("n > 0").select("part", "line", "month", "distance", "n"), ["part", "month"]).select(
                "part", "line", (F.col("cost") - F.col("distance")).cast(TOTAL_TYPE).alias("cost"), (F.col("steps") + 1).alias("steps"),
                step(-1).alias("path"), F.least("room", "n").alias("room"))
            reached = staged(_least(reached.unionByName(back), "line"), "paths")
        open_months = state.groupBy("part", "month").agg((F.max("demand") - F.sum("n")).alias("open")).where("open > 0")
        chosen = staged(to_months.join(open_months, ["part", "month"]).groupBy("part")
                        .agg(F.min(F.struct("cost", "steps", "path", F.least("room", "open").alias("room"))).alias("_"))
                        .select(F.explode("_.path").alias("link"), "_.room"), "chosen")
        if chosen.isEmpty():
            return state.where("n > 0").select("line", "month", "n")
        flow = (state.select("line", "month", "n").union(chosen.select("link.line", "link.month", F.col("room") * F.col("link.sign")))
                .groupBy("line", "month").agg(F.sum("n").alias("n")))


def _numbered(rows: DataFrame, kind: str, flow: DataFrame) -> DataFrame:
    """``rows`` that the flow pairs, with their link and their place among the link's pairs."""
    ranked = with_ordinal(rows.withColumn(kind, F.concat_ws("|", F.lit(kind), "month", *_AMOUNTS)), [F.col(kind)])
    firsts = ranked.groupBy(kind).agg(F.min("ordinal").alias("first"))
    before = F.sum("n").over(Window.partitionBy(kind).orderBy("link").rowsBetween(Window.unboundedPreceding, -1))
    spans = flow.withColumn("low", F.coalesce(before, F.lit(0))).join(firsts, kind).withColumn("low", F.col("low") + F.col("first"))
    return (ranked.join(spans.select(kind, "link", "low", "n"), kind).where("ordinal >= low and ordinal < low + n")
            .withColumn("place", F.col("ordinal") - F.col("low")))


def match_by_amounts(lines: DataFrame, months: DataFrame, percent: float = 1.0,
                     max_links_in_task: int = MAX_LINKS_IN_TASK) -> DataFrame:
    """Pairs of ledger lines and practice-months: as many as possible, then with the least total distance.

    A pair's charges, payments and adjustments each differ by at most ``percent``
    (below 100) of the practice-month's own amount. A line whose key ends in a month label
    pairs only within that month; names play no part. Lines or months with a null
    amount stay alone, and none is used twice. Rows that repeat count as rows of their own.
    """
    if not 0 <= percent < 100:
        raise ValueError("percent must be at least 0 and below 100")
    amounts = lambda names: [F.col(name).cast(TOTAL_TYPE).alias(a) for name, a in zip(names, _AMOUNTS)]
    known = " and ".join(f"{a} is not null" for a in _AMOUNTS)
    label = key_label(F.col("matchkey"))
    key_month = F.coalesce(label_month(label, F.lit("yyyy-MM")), label_month(label, F.lit("MMMM_yyyy")))
    lines = staged(lines.select("entry_id", "matchkey", F.coalesce(F.date_format(key_month, "yyyy-MM"), F.lit(ANY_MONTH)).alias("month"),
                                *amounts(m.ledger.lower() for m in BILLING_MEASURES)).where(known), "lone-lines")
    months = staged(months.select("source_system", "practice", "period", F.date_format("period_month", "yyyy-MM").alias("month"),
                                  *amounts(m.source for m in BILLING_MEASURES)).where(known), "lone-months")
    links = staged(_links(_counted(lines, "line"), _counted(months, "practice_month"), percent), "amount-links")
    parts = connected_components(links.select("line", "month")).select(F.col("node").alias("line"), F.col("component").alias("part"))
    links = links.join(parts, "line")
    sizes = links.groupBy("part").agg((F.count("*") > max_links_in_task).alias("large"))
    links = staged(links.join(sizes, "part"), "amount-groups")
    flow = links.where("not large").groupBy("part").applyInPandas(_solve_group, "line string, month string, n long")
    large = links.where("large")
    if not large.isEmpty():
        flow = flow.unionByName(_flow_by_joins(large))
    flow = staged(flow.select("line", F.col("month").alias("practice_month"), "n", F.concat_ws(" ", "line", "month").alias("link")), "flow")

    paired = _numbered(lines, "line", flow).alias("l").join(_numbered(months, "practice_month", flow).alias("m"), ["link", "place"])
    distance = sum(F.abs(F.col(f"l.{a}") - F.col(f"m.{a}")) for a in _AMOUNTS)
    return paired.select("entry_id", "matchkey", "source_system", "practice", "period", distance.cast(TOTAL_TYPE).alias("distance"))
