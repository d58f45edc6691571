"""Hard negatives by coordinate pruning over length buckets.

Vectors are dealt to buckets of similar length. A bucket keeps, for every
coordinate, its vectors in the order of that coordinate. An anchor that needs a
certain score can only reach it with vectors of almost its direction, so each of
its largest coordinates allows a range of values. The vectors in all these ranges
are the candidates, and their scores are computed exactly.

What score an anchor needs is learned from samples of growing size: each pass
sees sixteen times more vectors than the one before and reports only those that
beat the best of that one, so a pass reports a few dozen rows per anchor however
many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.vector_search import is_finite
from ledgerwise.session import staged

BUCKET_VECTORS = 2048
ANCHORS_AT_ONCE = 256
FOCUS = 4

# Tasks that share the buckets of one search.
MOST_TASKS = 2000

# Vectors in the first sample, and how much larger each next one is.
FIRST_SAMPLE = 16_384
GROWTH = 16

_BUCKET = "longest double, ids binary, labels binary, dims int, kind string, data binary, sorted binary"
_FOUND = "anchor_id long, slot int, vec_id long, score double"
# What an anchor looks for: scores between two bounds (in hundredths), better than the worst it has found.
_WANTS = "array<struct<slot: int, low: double, high: double, worst: double, worst_id: bigint>>"


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors))))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the vectors, and the vectors at length 1 (zero vectors stay)."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    return lengths, vectors / np.where(lengths > 0, lengths, 1)[:, None]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows of ``(vec_id, label, vector)``, which come by length, into buckets."""
    held: list[tuple] = []

    def bucket() -> pa.RecordBatch:
        part = held[:BUCKET_VECTORS]
        del held[:BUCKET_VECTORS]
        data = _matrix([v for _, _, v in part])
        lengths, unit = _unit(data)
        order = np.argsort(unit, axis=0, kind="stable").T.astype(np.uint16)
        small = data.size and np.abs(data).max() < 1 << 15 and (data == np.floor(data)).all()
        data = data.astype(np.int16 if small else np.float64)
        ids, labels = (np.array([p[k] for p in part], dtype=np.int64) for k in (0, 1))
        row = {"longest": lengths.max(), "ids": ids.tobytes(), "labels": labels.tobytes(), "dims": data.shape[1],
               "kind": data.dtype.str, "data": data.tobytes(), "sorted": order.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("longest", pa.float64()), ("ids", pa.binary()), ("labels", pa.binary()), ("dims", pa.int32()),
            ("kind", pa.string()), ("data", pa.binary()), ("sorted", pa.binary())]))

    for batch in batches:
        ends = np.cumsum(np.asarray(batch.column(2).value_lengths()))
        vectors = np.split(np.asarray(batch.column(2).flatten()), ends[:-1]) if len(ends) else []
        held.extend(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), vectors))
        while len(held) >= BUCKET_VECTORS:
            yield bucket()
    if held:
        yield bucket()


def feasible(anchor: np.ndarray, least_cosine: float, unit: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Indexes of the unit vectors that may reach a cosine with a unit ``anchor``, by its largest coordinates.

    ``order`` holds, per coordinate, the indexes of the vectors in the order of that coordinate.
    """
    if least_cosine > 1 + 1e-9:
        return np.zeros(0, dtype=np.int64)
    focus = np.argsort(-np.abs(anchor))[:FOCUS]
    angle, reach = np.arccos(np.clip(anchor[focus], -1, 1)), np.arccos(min(least_cosine, 1))
    low = np.cos(np.minimum(angle + reach, np.pi)) - 1e-7
    high = np.cos(np.maximum(angle - reach, 0)) + 1e-7
    lists = []
    for f, a, b in zip(focus, low, high):
        begin = np.searchsorted(unit[:, f], a, "left", sorter=order[f])
        lists.append((np.searchsorted(unit[:, f], b, "right", sorter=order[f]), begin, f, a, b))
    end, begin, f, _, _ = min(lists, key=lambda x: x[0] - x[1])
    found = order[f][begin:end]
    for _, _, other, a, b in lists:
        if other != f:
            found = found[(unit[found, other] >= a) & (unit[found, other] <= b)]
    return found


def _searcher(k: int, same_label: bool) -> Callable:
    def best(anchor: dict, ids: np.ndarray, labels: np.ndarray, data: np.ndarray, longest: float,
             unit: np.ndarray, order: np.ndarray) -> Iterator[tuple]:
        vector = np.zeros(data.shape[1])
        own = np.asarray(anchor["vector"], dtype=np.float64)
        vector[:min(len(own), len(vector))] = own[:len(vector)]
        length = float(np.sqrt(vector @ vector))
        least = min(max(w["low"] / 100, w["worst"]) for w in anchor["wants"])
        if least > 0:
            if not length * longest:
                return
            near = feasible(vector / length, least / (length * longest) - 1e-9, unit, order)
        else:
            near = np.arange(len(ids))
        near = near[((labels[near] == anchor["label"]) == same_label) & (ids[near] != anchor["anchor_id"])]
        scores = (data @ vector)[near]  # cheaper than gathering the rows first
        for want in anchor["wants"]:
            fits = (100 * scores >= want["low"]) & (100 * scores <= want["high"]) & (
                (scores > want["worst"]) | ((scores == want["worst"]) & (ids[near] <= want["worst_id"])))
            there, reached = ids[near[fits]], scores[fits]
            for i in np.lexsort((there, -reached))[:k]:
                yield anchor["anchor_id"], want["slot"], int(there[i]), float(reached[i])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["bucket"] != at:  # rows of one bucket follow each other
                    at = row["bucket"]
                    ids, labels = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "labels"))
                    data = np.frombuffer(row["data"], dtype=row["kind"]).reshape(len(ids), row["dims"]).astype(np.float64)
                    order = np.frombuffer(row["sorted"], dtype=np.uint16).reshape(row["dims"], len(ids))
                    unit = np.asfortranarray(_unit(data)[1])  # searched by coordinate
                found = [f for anchor in row["anchors"] for f in best(anchor, ids, labels, data, row["longest"], unit, order)]
                columns = list(zip(*found)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                    names=["anchor_id", "slot", "vec_id", "score"])

    return search


def _buckets(vectors: DataFrame, n: int) -> DataFrame:
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # The hash keeps very many vectors of one length from gathering in one task.
    dealt = vectors.withColumn("_length", length).repartitionByRange("_length", F.xxhash64("vec_id")).sortWithinPartitions("_length")
    # Neighbouring partitions are joined until they fill whole buckets.
    full = dealt.select("vec_id", "label", "vector").coalesce(max(1, n // BUCKET_VECTORS))
    packed = full.mapInArrow(_pack, _BUCKET)
    return staged(packed.withColumn("bucket", F.monotonically_increasing_id()), "length-buckets")


def _samples(vectors: DataFrame) -> list[DataFrame]:
    """Buckets of growing samples; the last one holds all vectors."""
    share, n = 1, vectors.count()
    samples = [_buckets(vectors, n)]
    while n / share > FIRST_SAMPLE:
        share *= GROWTH
        samples.insert(0, _buckets(vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0), n // share))
    return samples


def _search(anchors: DataFrame, samples: list[DataFrame], k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, slot, vec_id, score, rank)``: the ``k`` best vectors for each of the anchors' wants."""
    n_groups = F.lit(max(1, -(-anchors.count() // ANCHORS_AT_ONCE)))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = None
    for buckets in samples:
        known = anchors
        if found is not None:
            worst = found.where(F.col("rank") == k).groupBy("anchor_id").agg(
                F.map_from_entries(F.collect_list(F.struct("slot", F.struct("score", "vec_id")))).alias("worst"))
            bound = lambda w: F.try_element_at("worst", w["slot"])
            known = anchors.join(worst, "anchor_id", "left").withColumn("wants", F.transform("wants", lambda w: F.struct(
                w["slot"].alias("slot"), w["low"].alias("low"), w["high"].alias("high"),
                F.coalesce(bound(w)["score"], w["worst"]).alias("worst"),
                F.coalesce(bound(w)["vec_id"], w["worst_id"]).alias("worst_id")))).drop("worst")
        groups = known.groupBy(F.pmod(F.xxhash64("anchor_id"), n_groups).alias("group")).agg(
            F.collect_list(F.struct("anchor_id", "label", "vector", "wants")).alias("anchors"))
        # Each group of anchors goes to every bucket. Both sides are dealt out by bucket: the groups, once
        # per bucket, are many times larger than Spark expects, and a broadcast would gather them in the driver.
        every = buckets.select("bucket").agg(F.collect_list("bucket")).scalar()
        n_tasks = max(1, min(buckets.count(), MOST_TASKS))
        there = groups.withColumn("bucket", F.explode(every)).repartition(n_tasks, "bucket")
        meets = there.hint("merge").join(buckets.repartition(n_tasks, "bucket"), "bucket")
        reported = meets.select("anchors", *buckets.columns).mapInArrow(_searcher(k, same_label), _FOUND)
        found = staged(reported.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-vectors")
    return found


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector`` (array of doubles);
    ``is_anchor`` is a SQL condition on ``vec_id``. Scores are inner products. An
    anchor's positives are its ``positives`` best other vectors of its label. For
    each of them the ``negatives`` best vectors of other labels are given whose
    score lies between ``low_percent`` and ``high_percent`` of the positive's. Ties
    go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite element,
    take no part. A shorter vector counts as padded with zeros. Of rows that repeat
    an id, the one with the greatest label and vector counts. Anchors without
    positives or fitting negatives give no rows. Other columns are not read.
    Scores are exact as long as they are integers below 2**46.
    """
    sound = vectors.where("vec_id is not null and label is not null and vector is not null").where(is_finite("vector"))
    sound = staged(sound.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                   .agg(F.max(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))).alias("_"))
                   .select("vec_id", "_.*"), "vectors")
    samples = _samples(sound)
    anchors = sound.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    infinite = F.lit(float("inf"))
    any_score = F.array(F.struct(F.lit(0), -infinite, infinite, -infinite, F.lit(0))).cast(_WANTS)
    best = _search(anchors.withColumn("wants", any_score), samples, positives, True).select(
        "anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    wants = best.groupBy("anchor_id").agg(F.collect_list(F.struct(
        "slot", low_percent * score, high_percent * score, -infinite, F.lit(0))).cast(_WANTS).alias("wants"))
    worst = _search(staged(anchors.join(wants, "anchor_id"), "anchors"), samples, negatives, False)
    return worst.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
