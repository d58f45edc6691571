"""How the header row of a practice's exports changed from one delivery to the next."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.text import normalize_header

_CHANGES = "array<struct<change: string, header: string, prev_header: string>>"


def _neighbours(headers: Sequence[str]) -> dict[str, tuple]:
    around = [None, *headers, None]
    return {h: (around[i], around[i + 2]) for i, h in enumerate(headers)}


def _moved(before: Sequence[str], after: Sequence[str]) -> list[str]:
    """The fewest shared headers without which the others keep their order; those that stay lie as far left as possible."""
    place = {h: i for i, h in enumerate(before)}
    shared = [h for h in after if h in place]
    longest = [1] * len(shared)  # run of headers in order that starts here
    for i in reversed(range(len(shared))):
        longest[i] += max((longest[j] for j in range(i + 1, len(shared)) if place[shared[j]] > place[shared[i]]), default=0)
    left, last, moved = max(longest, default=0), -1, []
    for header, run in zip(shared, longest):
        if run == left and place[header] > last:
            left, last = left - 1, place[header]
        else:
            moved.append(header)
    return moved


def header_changes(before: Sequence[str], after: Sequence[str]) -> list[tuple[str, str | None, str | None]]:
    """``(change, header, previous header)`` between two lists of different headers.

    A header between the same neighbours as one that went is that one renamed.
    """
    old, new = _neighbours(before), _neighbours(after)
    gone = {around: h for h, around in old.items() if h not in new}
    renamed = {h: gone[around] for h, around in new.items() if h not in old and around in gone}
    return ([("renamed", h, was) for h, was in renamed.items()]
            + [("dropped", None, h) for h in before if h not in new and h not in renamed.values()]
            + [("added", h, None) for h in after if h not in old and h not in renamed]
            + [("moved", h, h) for h in _moved(before, after)])


def layout_changes(selected: DataFrame) -> DataFrame:
    """One row per header added, dropped, renamed or moved since the delivery before.

    Readable deliveries in ``selected`` follow each other per system, practice and
    extension. Headers are compared normalized, the leftmost of equal ones counting.
    """
    order = Window.partitionBy("source_system", "practice", "extension").orderBy("modified_at", "file_id")
    files = selected.where("headers is not null").select(
        "source_system", "practice", "extension", "modified_at", "file_id", F.array_distinct(F.transform("headers", normalize_header)).alias("after"))
    pairs = files.select("file_id", "after", F.lag("file_id").over(order).alias("prev_file_id"), F.lag("after").over(order).alias("before"))

    @F.pandas_udf(_CHANGES)
    def changes(before: pd.Series, after: pd.Series) -> pd.Series:
        names = ("change", "header", "prev_header")
        return pd.Series([[dict(zip(names, c)) for c in header_changes(list(b), list(a))] for b, a in zip(before, after)])

    return (pairs.where("prev_file_id is not null and before <> after")
            .select("file_id", "prev_file_id", F.explode(changes("before", "after")).alias("_")).select("file_id", "prev_file_id", "_.*"))
