"""Harmonic packing of tokenized documents into fixed-length sequences.

A piece of length l belongs to class k when k pieces of its length fit a sequence
but k + 1 do not. Sequences of class k hold exactly k pieces, so workers fill them
independently once pieces are numbered within their class. Because documents may
be cut, the odd end of a document is first cut into lengths that fill their
class's sequences almost without gaps.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.words import blocks
from ledgerwise.llm.numbering import hash_slot, running_total
from ledgerwise.session import staged

CAPACITY = 1024
MAX_GAP = 0.03
END_OF_TEXT = 0

# How byte-level BPE vocabularies of this kind cut texts before merging, and their one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKEN = "<|endoftext|>"


def cut_lengths(length: int, capacity: int = CAPACITY, max_gap: float = MAX_GAP) -> list[int]:
    """Lengths of the pieces of a document's last, partial sequence."""
    pieces = []
    while length:
        fit = capacity // length
        if capacity - fit * length <= max_gap * capacity:
            return [*pieces, length]
        pieces.append(capacity // (fit + 1))
        length -= pieces[-1]
    return pieces


@lru_cache(maxsize=2)
def _encoder(vocabulary: str):
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={SPECIAL_TOKEN: len(ranks)})


@lru_cache(maxsize=2)
def _patient_encoder(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{os.path.splitext(vocabulary)[0]}.json")


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text. Some texts, such as a million spaces in a row, are too much for the fast encoder."""
    try:
        return _encoder(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_encoder(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def _cutter(vocabulary: str, capacity: int, max_gap: float) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = [cut_lengths(n, capacity, max_gap) for n in range(capacity)]
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0))
            for part in blocks(sizes):
                rows = batch.slice(part.start, part.stop - part.start).to_pydict()
                out: tuple[list, ...] = ([], [], [], [], [])
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    ids = np.append(token_ids(text or "", vocabulary), END_OF_TEXT).astype("<u4")
                    full, rest = divmod(len(ids), capacity)
                    start = 0
                    for length in [capacity] * full + lengths[rest]:
                        for to, value in zip(out, (doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids))):
                            to.append(value)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in out], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def _fit_rest(capacity: int) -> Callable:
    """Best-fit for the pieces that fill no sequence of their class: fewer than the classes hold places."""

    def fit(pieces):
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        room, bins = [], []
        for length in pieces["length"]:
            best = min((r, i) for i, r in enumerate([*room, capacity]) if r >= length)[1]
            if best == len(room):
                room.append(capacity)
            room[best] -= length
            bins.append(best)
        return pieces.assign(bin=bins)

    return fit


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, max_gap: float = MAX_GAP) -> DataFrame:
    """One row per piece of the documents in ``docs(doc_id, text)``.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` (gapless from 0) and ``offset`` in the sequence.
    ``vocabulary`` is a file of byte-level BPE ranks that executors can read, with the
    same vocabulary as a ``.json`` tokenizer file beside it. Each
    document ends with id 0, so null and empty texts are one token. Repeated rows
    are packed each; null ids stay null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(_cutter(vocabulary, capacity, max_gap),
                              "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    # The row's number keeps documents that come several times from meeting in one sequence.
    order = F.xxhash64("doc_id", "start", "ids_crc32", F.monotonically_increasing_id())
    pieces = staged(pieces.withColumns({"fits": F.floor(F.lit(capacity) / F.col("length")).cast("int"), "order": order})
                    .withColumn("slot", hash_slot(F.col("order"))), "pieces")
    by_class = Window.orderBy("fits").rowsBetween(Window.unboundedPreceding, -1)
    classes = (pieces.groupBy("fits").agg(F.floor(F.count("*") / F.col("fits")).alias("full"))
               .withColumn("first_sequence", F.coalesce(F.sum("full").over(by_class), F.lit(0))))
    classes = staged(classes, "classes")
    numbered = running_total(pieces, ["fits"], "slot", ["order"], F.lit(1), "number").join(classes, "fits")
    numbered = staged(numbered.withColumn("bin", F.floor(F.col("number") / F.col("fits")))
                      .drop("slot", "number"), "numbered")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    full = numbered.where("bin < full").select(*columns, (F.col("first_sequence") + F.col("bin")).alias("sequence_id"))
    rest = (numbered.where("bin >= full").select(*columns, F.lit(0).alias("all")).groupBy("all")
            .applyInPandas(lambda p: _fit_rest(capacity)(p.drop(columns="all")),
                           "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, bin long"))
    done = classes.agg(F.coalesce(F.sum("full"), F.lit(0)).alias("done"))
    rest = rest.select(*columns, (F.col("bin") + done.scalar()).alias("sequence_id"))
    in_sequence = (Window.partitionBy("sequence_id").orderBy("doc_id", "start", "ids_crc32")
                   .rowsBetween(Window.unboundedPreceding, -1))
    return full.union(rest).select(*columns, F.col("sequence_id").cast("long").alias("sequence_id"),
                                   F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"))


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
