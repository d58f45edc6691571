"""Running totals and connected components against plain Python."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from ledgerwise.operators.components import connected_components
from ledgerwise.llm.numbering import running_total
from ledgerwise.session import staged


def test_running_totals_cross_slots(spark):
    rng = random.Random(3)
    rows = sorted((rng.choice("ab"), rng.randrange(5), i, rng.randrange(9)) for i in range(200))
    df = staged(spark.createDataFrame(rows, "g string, slot int, i int, v int"), "totals")
    got = {(r.g, r.i): r.before for r in running_total(df, ["g"], "slot", ["i"], F.col("v"), "before").collect()}
    for group in "ab":
        own = [r for r in rows if r[0] == group]
        assert [got[group, r[2]] for r in own] == [0, *accumulate(r[3] for r in own)][:-1]


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(7, 7), (None, 5), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(101)} | {i: 200 for i in range(200, 260)}
    assert len(found) == 161
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
