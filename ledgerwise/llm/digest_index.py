"""Exact dedup: a cuckoo-filter index of the digests of live documents.

Digests are dealt to shards. In a shard a cuckoo filter tells which digests may be
live; each of its slots leads to a stored key, so a hit is verified against the
whole digest before it counts. Digests can be added and taken out again. When no
slot can be freed for a new digest, the filter doubles and is refilled from the
stored keys. Equal digests are first combined where they are read, by the same
index, so a text with very many copies reaches its shard as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.words import mix
from ledgerwise.session import staged

DIGEST_BYTES = 32
SLOTS = 4
FULL = 0.9  # share of used slots from which the filter doubles

# Digests that one task holds: in a shard, and while combining rows before they are dealt out.
SHARD_DIGESTS = 1_000_000
COMBINED_DIGESTS = 200_000

_KEYS = "digest binary, last_id long, n long"


class CuckooIndex:
    """Digests with their number of live documents and largest id, behind a cuckoo filter."""

    def __init__(self, buckets: int = 1024):
        self.n_entries = 0
        self.digests = np.zeros((buckets, DIGEST_BYTES // 8), dtype=np.uint64)
        self.n, self.last_id = np.zeros(buckets, dtype=np.int64), np.zeros(buckets, dtype=np.int64)
        self._empty_filter(buckets)

    def _empty_filter(self, buckets: int) -> None:
        self.fingerprints = np.zeros((buckets, SLOTS), dtype=np.uint16)  # 0 is a free slot
        self.entries = np.zeros((buckets, SLOTS), dtype=np.int64)

    def _prints(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)

    def _other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.fingerprints) - 1)).astype(np.int64)

    def _buckets(self, digests: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = (digests[:, 0] & np.uint64(len(self.fingerprints) - 1)).astype(np.int64)
        return first, self._other(first, prints)

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry, bucket and slot of each digest; entry -1 if it is not live."""
        prints = self._prints(digests)
        found, bucket, slot = (np.full(len(digests), -1, dtype=np.int64) for _ in range(3))
        for place in self._buckets(digests, prints):
            row, column = np.nonzero(self.fingerprints[place] == prints[:, None])
            entry = self.entries[place[row], column]
            same = (self.digests[entry] == digests[row]).all(axis=1)
            found[row[same]], bucket[row[same]], slot[row[same]] = entry[same], place[row[same]], column[same]
        return found, bucket, slot

    def add(self, digests: np.ndarray, last_id: np.ndarray, n: np.ndarray) -> None:
        """Count ``n`` more documents for each of some different digests."""
        entry, _, _ = self.find(digests)
        old = entry >= 0
        self.n[entry[old]] += n[old]
        self.last_id[entry[old]] = np.maximum(self.last_id[entry[old]], last_id[old])
        new = np.arange(self.n_entries, self.n_entries + int((~old).sum()))
        self.n_entries += len(new)
        while len(self.n) < self.n_entries:
            self.digests = np.concatenate((self.digests, np.zeros_like(self.digests)))
            self.n, self.last_id = (np.concatenate((x, np.zeros_like(x))) for x in (self.n, self.last_id))
        self.digests[new], self.n[new], self.last_id[new] = digests[~old], n[~old], last_id[~old]
        self._place(new)

    def remove(self, digests: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Count ``n`` fewer documents for each of some different digests; the entries of those found."""
        entry, bucket, slot = self.find(digests)
        live = entry >= 0
        self.n[entry[live]] -= n[live]
        gone = live & (self.n[entry] <= 0)
        self.fingerprints[bucket[gone], slot[gone]] = 0
        return entry

    def _place(self, entries: np.ndarray) -> None:
        """Put entries into the filter; move others to their second bucket where both are full."""
        prints = self._prints(self.digests[entries])
        bucket, second = self._buckets(self.digests[entries], prints)
        crowded = np.count_nonzero(self.fingerprints) + len(entries) > FULL * self.fingerprints.size
        for turn in range(0 if crowded else 100):
            if not len(entries):
                return
            order = np.argsort(bucket, kind="stable")
            entries, prints, bucket, second = entries[order], prints[order], bucket[order], second[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.fingerprints[bucket] == 0
            slot = np.argmax(np.cumsum(free, axis=1) == (rank + 1)[:, None], axis=1)
            fits = rank < free.sum(axis=1)
            self.fingerprints[bucket[fits], slot[fits]] = prints[fits]
            self.entries[bucket[fits], slot[fits]] = entries[fits]
            entries, prints, bucket, second, rank = (x[~fits] for x in (entries, prints, bucket, second, rank))
            if turn % 2:  # both buckets were tried: the first in line takes a slot and sends its holder on
                first = np.concatenate(([True], bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, dtype=bool)
                at, slot = bucket[first], (turn // 2 + entries[first]) % SLOTS
                holder = self.entries[at, slot], self.fingerprints[at, slot]
                self.fingerprints[at, slot], self.entries[at, slot] = prints[first], entries[first]
                entries[first], prints[first], second[first] = *holder, self._other(at, holder[1])
            bucket, second = second, bucket
        # Overflow: a filter of twice the size takes all live entries anew.
        self._empty_filter(2 * len(self.fingerprints))
        self._place(np.flatnonzero(self.n[:self.n_entries] > 0))

    def live(self) -> pa.RecordBatch:
        """All live digests with their largest id and number of documents."""
        at = np.flatnonzero(self.n[:self.n_entries] > 0)
        raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST_BYTES), len(at), [None, pa.py_buffer(self.digests[at].tobytes())])
        return pa.RecordBatch.from_arrays([raw.cast(pa.binary()), pa.array(self.last_id[at]), pa.array(self.n[at])],
                                          names=["digest", "last_id", "n"])


def _as_words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint64).reshape(-1, DIGEST_BYTES // 8)


def _merger(flush_at: int | None = None) -> Callable:
    """Combine rows of equal digests; rows with a negative ``n`` take documents out and come last.

    A digest that lost the document with its largest id gets ``_STALE`` for it.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            signs = np.sign(np.asarray(rows.column("n")))
            for sign in (1, -1):
                some = rows.filter(pa.array(signs == sign))
                if not some.num_rows:
                    continue
                some = some.group_by("digest").aggregate([("last_id", "max"), ("n", "sum")])
                digests, last_id, n = _as_words(some["digest"].combine_chunks()), np.asarray(some["last_id_max"]), np.asarray(some["n_sum"])
                if sign > 0:
                    index.add(digests, last_id, n)
                else:
                    entry = index.remove(digests, -n)
                    lost = (entry >= 0) & (index.last_id[entry] <= last_id)
                    index.last_id[entry[lost]] = _STALE
            if flush_at and index.n_entries >= flush_at:
                yield index.live()
                index = CuckooIndex()
        yield index.live()

    return merge


# Stands for the largest id of a digest while it must be looked up again.
_STALE = -(1 << 63)


@dataclass(frozen=True)
class DigestIndex:
    """Live documents ``(doc_id, digest)`` and live digests ``(digest, last_id, n)``, both written tables."""

    documents: DataFrame
    digests: DataFrame

    def groups(self) -> DataFrame:
        """``(doc_id, keep_id, group_size, kept, text_sha256)`` per live document."""
        return self.documents.join(self.digests, "digest").select(
            "doc_id", F.col("last_id").alias("keep_id"), F.col("n").alias("group_size"),
            (F.col("doc_id") == F.col("last_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _with_changes(changes: DataFrame, digests: DataFrame | None) -> DataFrame:
    rows = changes if digests is None else changes.unionByName(digests)
    spark = changes.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // SHARD_DIGESTS))
    dealt = rows.repartition(shards, "digest").sortWithinPartitions(F.col("n") < 0)
    return dealt.mapInArrow(_merger(), _KEYS)


def add_documents(docs: DataFrame, index: DigestIndex | None = None) -> DigestIndex:
    """The index with the documents of ``docs(doc_id, text)`` as well; a new one if none is given.

    Texts are equal when they are the same characters; null counts as empty. Rows
    that repeat an id and its text count as one document, an id with two texts as
    two. Rows with a null id are left out. Ids must not be in the index yet.
    Other columns are not read. Without rows the index is empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    added = staged(docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest")).distinct(), "digests")
    rows = added.select("digest", F.col("doc_id").alias("last_id"), F.lit(1).cast("long").alias("n"))
    combined = staged(rows.mapInArrow(_merger(COMBINED_DIGESTS), _KEYS), "combined-digests")
    live = staged(_with_changes(combined, index.digests if index else None), "live-digests")
    return DigestIndex(staged(index.documents.unionByName(added), "live-documents") if index else added, live)


def remove_documents(ids: DataFrame, index: DigestIndex) -> DigestIndex:
    """The index without the documents whose ids are in ``ids(doc_id)``; unknown and null ids change nothing."""
    ids = ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    left = staged(index.documents.join(ids, "doc_id", "left_anti"), "live-documents")
    gone = (index.documents.join(ids, "doc_id", "left_semi").groupBy("digest")
            .agg(F.max("doc_id").alias("last_id"), (-F.count("*")).alias("n")))
    live = staged(_with_changes(staged(gone, "removed-digests"), index.digests), "live-digests")
    again = left.join(live.where(F.col("last_id") == _STALE), "digest", "left_semi").groupBy("digest").agg(F.max("doc_id").alias("now_last"))
    live = live.join(again, "digest", "left").select("digest", F.coalesce("now_last", "last_id").alias("last_id"), "n")
    return DigestIndex(left, staged(live, "live-digests"))
