"""Exact top-k search by inner product: columnar branch-and-bound.

Vectors lie in blocks, dimension by dimension. A block of queries meets a block of
candidates; scores grow one group of dimensions at a time. What the other
dimensions can still add is bounded by the lengths of both remainders, so
candidates that cannot reach a query's k-th best score so far are dropped, and
the survivors are compacted before the next group.

Queries first meet a small sample of the candidates, then larger ones. A pass
reports only what beats the k-th best of the one before, so it reports a few dozen
rows per query however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.session import staged

QUERIES_PER_BLOCK = 256
CANDIDATES_PER_BLOCK = 2048
DIMENSIONS_AT_ONCE = 16

# Vectors in the first sample, and how much larger each next one is.
FIRST_SAMPLE = 16_384
GROWTH = 16

_FIELDS = ("ids", "least", "least_ids", "dims", "kind", "data")
_BLOCK = "ids binary, least binary, least_ids binary, dims int, kind string, data binary"


def _block(rows: list[tuple]) -> pa.RecordBatch:
    """One block of ``(id, vector, least score, its id)``, a row per dimension."""
    columns = np.zeros((max(len(v) for _, v, _, _ in rows), len(rows)))
    for i, (_, vector, _, _) in enumerate(rows):
        columns[:len(vector), i] = vector
    small = columns.size and np.abs(columns).max() < 1 << 15 and (columns == np.floor(columns)).all()
    columns = columns.astype(np.int16 if small else np.float64)
    ids, least, least_ids = (np.array([r[k] for r in rows], dtype=t) for k, t in ((0, np.int64), (2, np.float64), (3, np.int64)))
    values = (ids.tobytes(), least.tobytes(), least_ids.tobytes(), len(columns), columns.dtype.str, columns.tobytes())
    kinds = (pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.string(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=_FIELDS)


def _packer(per_block: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            ends = np.cumsum(np.asarray(batch.column(1).value_lengths()))
            vectors = np.split(np.asarray(batch.column(1).flatten()), ends[:-1]) if len(ends) else []
            held.extend(zip(batch.column(0).to_pylist(), vectors, batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            while len(held) >= per_block:
                yield _block(held[:per_block])
                del held[:per_block]
        if held:
            yield _block(held)

    return pack


def _remaining(columns: np.ndarray, step: int) -> list[np.ndarray]:
    """Lengths of what each vector has left after each group of dimensions."""
    squares = columns ** 2
    return [np.sqrt(squares[low:].sum(axis=0)) for low in range(step, len(columns) + step, step)]


def best_scores(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int,
                known: np.ndarray, known_ids: np.ndarray, step: int = DIMENSIONS_AT_ONCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query index, candidate index, score)`` of every pair that may be among a query's ``k`` best.

    ``queries`` and ``candidates`` hold one dimension per row. A vector is no
    candidate for the query of its own id. ``known`` is a score that each query
    reaches ``k`` times, the last time with the id in ``known_ids``.
    """
    n_queries, n = queries.shape[1], candidates.shape[1]
    own = query_ids[:, None] == ids[None, :]
    first = min(n, 8 * k)
    tried = np.where(own[:, :first], -np.inf, queries.T @ candidates[:, :first])
    least = np.partition(tried, first - k, axis=1)[:, first - k] if first >= k else np.full(n_queries, -np.inf)
    least = np.maximum(least, known)
    left_q, left_c = _remaining(queries, step), _remaining(candidates, step)
    scores, q, c = np.where(own, -np.inf, 0.0), None, None
    for i, low in enumerate(range(0, len(queries), step)):
        block_q, block_c = queries[low:low + step], candidates[low:low + step]
        if q is None:
            scores += block_q.T @ block_c
            reach = scores + left_q[i][:, None] * left_c[i][None, :] * (1 + 1e-9) + 1e-6
            alive = reach >= least[:, None]
            if low + step >= len(queries) or alive.mean() < 0.1:
                q, c = np.nonzero(alive)
                scores = scores[q, c]
        else:
            scores = scores + np.einsum("ij,ij->j", block_q[:, q], block_c[:, c])
            alive = scores + left_q[i][q] * left_c[i][c] * (1 + 1e-9) + 1e-6 >= least[q]
            q, c, scores = q[alive], c[alive], scores[alive]
    if q is None:  # no dimensions: all scores are 0
        q, c = np.nonzero(~own)
        scores = np.zeros(len(q))
    real = np.isfinite(scores) & ((scores > known[q]) | ((scores == known[q]) & (ids[c] <= known_ids[q])))
    q, c, scores = q[real], c[real], scores[real]
    order = np.lexsort((ids[c], -scores, q))
    q, c, scores = q[order], c[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], c[rank < k], scores[rank < k]


def _searcher(k: int) -> Callable:
    def unpack(row: dict, side: str, dims: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row[f"{side}_ids"], dtype=np.int64)
        data = np.frombuffer(row[f"{side}_data"], dtype=row[f"{side}_kind"]).reshape(-1, len(ids)).astype(np.float64)
        return ids, np.vstack([data, np.zeros((dims - len(data), len(ids)))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                dims = max(row["q_dims"], row["c_dims"])
                (query_ids, queries), (ids, candidates) = unpack(row, "q", dims), unpack(row, "c", dims)
                known, known_ids = np.frombuffer(row["q_least"]), np.frombuffer(row["q_least_ids"], dtype=np.int64)
                q, c, scores = best_scores(queries, query_ids, candidates, ids, k, known, known_ids)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[c]), pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])

    return search


def is_finite(vector: str) -> Column:
    """Whether a column of vectors holds no null, NaN or infinite element; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, ties to smaller ids.

    ``vectors`` holds ``vec_id`` and ``vector`` (array of doubles); ``is_query`` is a SQL
    condition on ``vec_id``. Every other vector is a candidate. Null ids, and vectors
    that are null or hold null or non-finite elements, take no part; a shorter
    vector counts as padded with zeros. Scores are exact as long as they are
    integers below 2**53. Of rows that repeat an id, the one with the greatest vector counts.
    """
    sound = vectors.where("vec_id is not null and vector is not null").where(is_finite("vector"))
    sound = staged(sound.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                   .agg(F.max(F.col("vector").cast("array<double>")).alias("vector")), "vectors")
    n, shares = sound.count(), [1]
    while n / shares[0] > FIRST_SAMPLE:
        shares.insert(0, shares[0] * GROWTH)
    queries = sound.where(is_query)
    n_queries, found = queries.count(), None
    for share in shares:
        part = sound.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0)
        candidates = staged(_packed(part, n // share, CANDIDATES_PER_BLOCK).withColumn("block", F.monotonically_increasing_id()), "candidates")
        found = staged(_best_of(_packed(queries, n_queries, QUERIES_PER_BLOCK, found, k), candidates, k), "best-vectors")
    return found


def _packed(vectors: DataFrame, n: int, per_block: int, found: DataFrame | None = None, k: int = 0) -> DataFrame:
    """Blocks of about ``n`` vectors; ``found`` tells the ``k``-th best score that queries are known to reach."""
    least, least_id = F.lit(float("-inf")).alias("least"), F.lit(0).cast("long").alias("least_id")
    if found is not None:
        worst = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score", F.col("vec_id").alias("worst_id"))
        vectors = vectors.join(worst, "vec_id", "left")
        least, least_id = F.coalesce("score", least), F.coalesce("worst_id", least_id)
    spread = vectors.select("vec_id", "vector", least, least_id).repartition("vec_id")
    return spread.coalesce(max(1, n // per_block)).mapInArrow(_packer(per_block), _BLOCK)


def _best_of(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    # Each block of queries goes to every block of candidates, wherever that one lies.
    meets = candidates.select("block").agg(F.collect_list("block")).scalar()
    pairs = (queries.withColumn("block", F.explode(meets))
             .select("block", *[F.col(c).alias(f"q_{c}") for c in _FIELDS])
             .join(candidates.select("block", *[F.col(c).alias(f"c_{c}") for c in ("ids", "dims", "kind", "data")]), "block"))
    found = pairs.mapInArrow(_searcher(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
