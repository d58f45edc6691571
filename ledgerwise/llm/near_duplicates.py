"""Near-duplicate join: shared bands of minimum hashes, then exact comparison.

Every text is a set of five-word shingles. Each tree gives it a prefix, a short
row of minimum hashes; texts that share one are candidates. All prefixes have one
length, the longest at which pairs at the threshold meet in some tree with the
target probability. Candidates form families; inside a family every pair is
compared exactly, in blocks that yield counts and a spanning forest instead of
pairs, so a family of thousands costs no quadratic output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.keyfilter import flag_possible
from ledgerwise.llm.words import blocks, hash_words, mix, run_hashes, window_hashes
from ledgerwise.operators.components import connected_components
from ledgerwise.session import staged

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
DEPTH = 12
TARGET_RECALL = 0.998

# Texts of a family compared in one block; two blocks meet in one task.
BLOCK_TEXTS = 64


def prefix_length(threshold: float, trees: int, depth: int, target: float) -> int:
    """The longest prefix at which a pair at the threshold shares one in some tree often enough."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < target:
        length -= 1
    return length


def _shingles(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, where each text's begin, and a hash of its words.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    words = hash_words(texts)
    first, counts = words.first[:-1], np.diff(words.first)
    windows = window_hashes(words.hashes, size)
    whole = run_hashes(words.hashes, first, words.first[1:])
    number = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    start = np.concatenate(([0], np.cumsum(number)))
    source = np.repeat(first - start[:-1], number) + np.arange(start[-1])
    short = np.repeat((counts > 0) & (counts < size), number)
    out = np.empty(start[-1], dtype=np.uint64)
    out[~short] = windows[source[~short]]
    out[short] = whole[(counts > 0) & (counts < size)]
    return out, start, whole


def _signer(size: int, trees: int, length: int) -> Callable:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, trees * length, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, trees * length, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0))
            for part in blocks(sizes):
                rows = batch.slice(part.start, part.stop - part.start)
                shingles, start, whole = _shingles(rows.column(1).to_pylist(), size)
                some = np.diff(start) > 0
                begins = start[:-1][some]
                if not len(begins):
                    continue
                folded = (shingles >> np.uint64(32)).astype(np.uint32)
                keys = np.empty((len(begins), trees), dtype=np.uint64)
                for tree in range(trees):
                    key = np.full(len(begins), tree + 1, dtype=np.uint64)
                    for k in range(tree * length, (tree + 1) * length):
                        low = np.minimum.reduceat(folded * factors[k] + shifts[k], begins)
                        key = mix(key + low)
                    keys[:, tree] = key
                flat = pa.array(keys.view(np.int64).ravel())
                offsets = pa.array(np.arange(len(begins) + 1, dtype=np.int32) * trees)
                ids = rows.column(0).filter(pa.array(some))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(whole[some].view(np.int64)), pa.array(np.diff(start)[some]),
                     pa.ListArray.from_arrays(offsets, flat)], names=["doc_id", "content", "n_shingles", "prefixes"])

    return sign


def _links_in_block(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the texts are similar: a matrix, true only between ``left`` and ``right`` texts."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    renumber = np.cumsum(count > 1) - 1
    owner, column = owner[shared], renumber[column[shared]]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        part = np.zeros((n, 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    similar &= (left[:, None] & right[None, :]) | (right[:, None] & left[None, :])
    np.fill_diagonal(similar, False)
    return similar


def _roots(similar: np.ndarray) -> np.ndarray:
    """For each text, the first text that links lead to."""
    root = np.arange(len(similar))
    while True:
        seen = np.where(similar, root[None, :], len(root)).min(axis=1, initial=len(root))
        lower = np.minimum(root, seen)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _comparer(size: int, threshold: float) -> Callable:
    def compare(group: list[tuple]) -> tuple[list, list, list]:
        ids = [g[1] for g in group]
        own = np.array([g[2] for g in group])
        copies = np.array([g[3] for g in group], dtype=np.int64)
        i, j = group[0][0][1:]
        similar = _links_in_block([g[4] for g in group], own == i, own == j, threshold)
        root = _roots(similar)
        return ids, [ids[r] for r in root], (similar @ copies).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        done: tuple[list, list, list] = ([], [], [])

        def close() -> None:
            for out, new in zip(done, compare(group)):
                out.extend(new)

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in done],
                                              names=["doc_id", "linked_to", "n_links"])

        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0))
            for part in blocks(sizes):
                rows = batch.slice(part.start, part.stop - part.start).to_pydict()
                shingles, start, _ = _shingles(rows["text"], size)
                for k, key in enumerate(zip(rows["family"], rows["i"], rows["j"])):
                    if group and group[0][0] != key:
                        close()
                        group = []
                    if group and group[-1][1] == rows["doc_id"][k]:
                        continue  # a row that repeats an id
                    group.append((key, rows["doc_id"][k], rows["own"][k], rows["copies"][k],
                                  np.unique(shingles[start[k]:start[k + 1]])))
            if len(done[0]) > 10_000:
                yield result()
                done = ([], [], [])
        if group:
            close()
        yield result()

    return run


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS,
                    trees: int = TREES, depth: int = DEPTH, target_recall: float = TARGET_RECALL) -> DataFrame:
    """One row per document id: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of at least ``threshold``; ``class_id`` is the smallest id that
    such links lead to. Copies (equal words in equal order) count each, and are
    compared once. Texts that are null or have no word are similar to nothing.
    Rows that repeat an id count as one document, the one with the smallest text.
    Rows with a null id are left out. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where(F.col("doc_id").isNotNull())
    length = prefix_length(threshold, trees, depth, target_recall)
    signed = staged(texts.mapInArrow(
        _signer(shingle_words, trees, length),
        "doc_id long, content long, n_shingles long, prefixes array<long>"), "signatures")
    first_of = signed.groupBy("content", "n_shingles").agg(
        F.min(F.struct("doc_id", "prefixes")).alias("first"), F.count_distinct("doc_id").alias("copies"))
    first_of = staged(first_of.select("content", "n_shingles", F.col("first.doc_id").alias("doc_id"), "copies",
                                      F.col("first.prefixes").alias("prefixes")), "distinct-texts")

    under = first_of.select("doc_id", F.explode("prefixes").alias("prefix"))
    shared = (under.groupBy("prefix").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id"))
    candidates = under.join(shared, "prefix").select("doc_id", "first_id")
    families = connected_components(candidates).withColumnsRenamed({"node": "doc_id", "component": "family"})
    families = staged(families.join(first_of.select("doc_id", "copies"), "doc_id"), "families")

    cut = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("n_blocks"))
    members = families.join(cut, "family").withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
    touched = flag_possible(texts, "doc_id", families.select("doc_id"), "_in_family").where("_in_family")
    touched = touched.select("doc_id", "text").join(members, "doc_id")
    pairs = (touched.withColumn("_other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
             .select("family", F.least("own", "_other").alias("i"), F.greatest("own", "_other").alias("j"),
                     "own", "doc_id", "copies", "text")
             .repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "doc_id", "text"))
    links = staged(pairs.mapInArrow(_comparer(shingle_words, threshold),
                                    "doc_id long, linked_to long, n_links long"), "similar-texts")
    classes = connected_components(links.select("doc_id", "linked_to"))
    counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))

    by_text = (first_of.select("content", "n_shingles", "copies", F.col("doc_id").alias("first_id"))
               .join(counts.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
               .join(classes.withColumnsRenamed({"node": "first_id", "component": "class_id"}), "first_id", "left")
               .select("content", "n_shingles", F.coalesce("class_id", "first_id").alias("class_id"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = (signed.select("doc_id", "content", "n_shingles").join(by_text, ["content", "n_shingles"])
             .select("doc_id", "class_id", "n_links"))
    return (texts.select("doc_id").join(found, "doc_id", "left")
            .groupBy("doc_id").agg(F.min(F.struct(F.coalesce("class_id", "doc_id").alias("class_id"),
                                                  F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))).alias("_"))
            .select("doc_id", "_.class_id", "_.n_links"))


def keep_one_of_each_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents without those that a smaller id of their class stands for.

    Rows with a null id, which have no class, stay.
    """
    dropped = classes.where("class_id < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
