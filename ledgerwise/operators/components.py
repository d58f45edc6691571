"""Connected components of a graph given as a table of links.

Two alternating steps pull every node to the smallest node it can see: first the
larger neighbours of each node, then the smaller ones. The links end as stars
around the smallest node of each component after a number of rounds that grows
with the logarithm of the longest chain, so long chains need no limit. Each step
is an aggregation with map-side minima and one join, so a node with very many
links does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import staged


def _pull_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _pull_smaller(links: DataFrame) -> DataFrame:
    # Every link points from the larger node a to the smaller node b.
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").union(lowest)


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` holds two columns of one orderable type (integers or strings).
    Links of a node to itself and links with a null end count for nothing.
    """
    first, second = links.columns
    one, other = F.col(first), F.col(second)
    links = staged(links.where(one != other)
                   .select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        links = staged(_pull_larger(links).distinct(), "links")
        links = staged(_pull_smaller(links).distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
