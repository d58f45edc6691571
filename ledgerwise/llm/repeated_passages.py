"""Line dedup: delete passages that stand earlier in the corpus.

Printed line ends differ between copies of a passage, so a line here is what
fits a page ``LINE_WORDS`` words wide, starting at any word. Each text's line
hashes are winnowed: the minimum of every window of lines is kept, so every
passage of ``min_words`` words has a kept line, the same one in all its places.

A kept line is told apart by its surroundings, as far as a passage around it can
reach. Where the same surroundings stand earlier, all of them go. Of different
surroundings of one line only the first places are left to compare, passage by
passage: each passage's hash is joined with its first place. So a word goes only
if a whole passage around it stands in one earlier place, and no place is
compared with all the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.keyfilter import flag_possible
from ledgerwise.llm.words import blocks, hash_words, run_hashes, window_hashes
from ledgerwise.session import staged

LINE_WORDS = 26
MIN_RUN_WORDS = 50

_RANGES = "array<struct<from_word: int, to_word: int>>"


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by its first value."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def kept_lines(hashes: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed lines of texts whose words are ``hashes[first[i]:first[i + 1]]``: word indexes and line hashes."""
    lines, window = window_hashes(hashes, LINE_WORDS), min_words - LINE_WORDS + 1
    if len(lines) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    lowest = _slide(lines, window, np.minimum)
    # Windows that run over the end of a text pick nothing.
    whole = np.zeros(len(lowest) + 1, dtype=np.int8)
    last = first[1:] - min_words + 1
    some = last > first[:-1]
    np.add.at(whole, first[:-1][some], 1)
    np.add.at(whole, last[some], -1)
    lowest = np.where(np.cumsum(whole[:-1]) > 0, lowest, 0)
    pad = np.zeros(window - 1, dtype=np.uint64)
    picked = _slide(np.concatenate((pad, lowest, pad)), window, np.maximum)
    at = np.flatnonzero(picked == lines)
    return at, lines[at]


def _text_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0))


def _winnower(min_words: int) -> Callable:
    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(_text_sizes(batch)):
                rows = batch.slice(part.start, part.stop - part.start)
                words = hash_words(rows.column("text").to_pylist())
                at, lines = kept_lines(words.hashes, words.first, min_words)
                owner = np.searchsorted(words.first, at, side="right") - 1
                begin = np.maximum(at + LINE_WORDS - min_words, words.first[owner])
                end = np.minimum(at + min_words, words.first[owner + 1])
                around = run_hashes(words.hashes, begin, end) + (at - begin).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.view(np.int64)), pa.array(around.view(np.int64)), rows.column("doc_id").take(pa.array(owner)),
                     pa.array((at - words.first[owner]).astype(np.int32))], names=["line", "around", "doc_id", "word"])

    return winnow


def _passages(min_words: int) -> Callable:
    """Hashes of all passages of ``min_words`` words that hold an asked-for line."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(_text_sizes(batch)):
                rows = batch.slice(part.start, part.stop - part.start)
                words = hash_words(rows.column("text").to_pylist())
                asked = rows.column("asked")
                owner = np.repeat(np.arange(rows.num_rows), np.asarray(pc.list_value_length(asked)))
                at = np.asarray(asked.flatten()) + words.first[owner]
                begin = np.maximum(at + LINE_WORDS - min_words, words.first[owner])
                end = np.minimum(at, words.first[owner + 1] - min_words) + 1
                inside = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                some = end > begin
                np.add.at(inside, begin[some], 1)
                np.add.at(inside, end[some], -1)
                start = np.flatnonzero(np.cumsum(inside) > 0)
                owner = np.searchsorted(words.first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run_hashes(words.hashes, start, start + min_words).view(np.int64)),
                     rows.column("doc_id").take(pa.array(owner)), pa.array((start - words.first[owner]).astype(np.int32))],
                    names=["passage", "doc_id", "word"])

    return hashed


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(_text_sizes(batch)):
            rows = batch.slice(part.start, part.stop - part.start)
            words = hash_words(rows.column("text").to_pylist())
            texts, cuts = [], []
            for k, ranges in enumerate(rows.column("ranges").to_pylist()):
                low, high = words.first[k], words.first[k + 1]
                # Surroundings may reach over the ends of a text.
                runs = [(max(r["from_word"], 0), min(r["to_word"], int(high - low))) for r in ranges or []]
                runs = sorted(r for r in runs if r[0] < r[1])
                at = int(words.text_start[k])
                stop = int(words.text_start[k + 1]) - 1 if k + 1 < len(words.text_start) else len(words.data) - 1
                pieces = []
                for begin, end in runs:
                    pieces.append(words.data[at:words.start[low + begin]])
                    at = int(words.start[low + end]) if low + end < high else stop
                pieces.append(words.data[at:stop])
                texts.append(b"".join(pieces))
                cuts.append([{"from_word": b, "to_word": e} for b, e in runs])
            text = pa.array(texts, pa.binary()).cast(pa.string())
            known = pc.is_valid(rows.column("text"))
            text = pc.if_else(known, text, pa.scalar(None, pa.string()))
            kind = pa.list_(pa.struct([("from_word", pa.int32()), ("to_word", pa.int32())]))
            yield pa.RecordBatch.from_arrays([rows.column("row"), text, pa.array(cuts, kind)], names=["row", "text", "cuts"])


def _later_places(places: DataFrame, keys: list[str], firsts: DataFrame) -> DataFrame:
    """``places`` whose keys have an earlier place; ``firsts`` has been read back.

    So both sides of the join are shuffled for it, and a key with very many places is split.
    """
    return places.join(firsts.where("first < last").select(*keys, "first"), keys).where("struct(doc_id, word) > first")


def _from_word(begin: int, min_words: int) -> Column:
    """Where a later place is cut from, ``begin`` words after its ``word``: not before its first place's first passage ends."""
    own_first = F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.word") + min_words)
    return F.greatest("word", own_first) + begin


def _repeated_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, ranges)``: the word ranges of each text that stand earlier, apart from each other."""
    place = F.struct("doc_id", "word")
    first_and_last = F.min(place).alias("first"), F.max(place).alias("last")
    lines = staged(texts.mapInArrow(_winnower(min_words), "line long, around long, doc_id long, word int"), "kept-lines")
    repeated = (lines.groupBy("line").agg(*first_and_last, (F.min("around") < F.max("around")).alias("varied"))
                .where("first < last").select("line", "varied"))
    places = staged(lines.join(staged(repeated, "repeated-lines"), "line"), "places")
    firsts = staged(places.groupBy("line", "around").agg(*first_and_last, F.first("varied").alias("varied")), "first-places")
    whole = _later_places(places, ["line", "around"], firsts).select(
        "doc_id", _from_word(LINE_WORDS - min_words, min_words).alias("from_word"), (F.col("word") + min_words).alias("to_word"))

    asked = staged(firsts.where("varied").groupBy(F.col("first.doc_id").alias("doc_id"))
                   .agg(F.collect_set("first.word").alias("asked")), "asked-lines")
    sources = flag_possible(texts, "doc_id", asked.select("doc_id"), "_asked").where("_asked").drop("_asked")
    passages = staged(sources.join(asked, "doc_id").mapInArrow(_passages(min_words), "passage long, doc_id long, word int"), "passages")
    first_passages = staged(passages.groupBy("passage").agg(*first_and_last).where("first < last"), "first-passages")
    parts = _later_places(passages, ["passage"], first_passages).select(
        "doc_id", _from_word(0, min_words).alias("from_word"), (F.col("word") + min_words).alias("to_word"))

    by_place = Window.partitionBy("doc_id").orderBy("from_word", "to_word")
    before = F.max("to_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("from_word") > before, F.lit(True)).cast("int")
    return (whole.unionByName(parts).withColumn("apart", apart)
            .withColumn("run", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("from_word", "to_word")).alias("ranges")))


def delete_repeated_passages(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with later repeats cut from ``text``, and ``cuts``: the word ranges that went.

    A passage of at least ``min_words`` words (50 or more) that stands earlier as a
    whole, in a smaller ``doc_id`` or further up in the same text, is cut; its first
    place stays, also where a later one overlaps it. Words are compared exactly, white space between them is not. A text
    that is one whole repeat becomes empty. Null texts, texts without such a
    passage and rows with a null id pass unchanged, with no cuts. Rows that
    repeat an id count as one document. All other columns are kept; ``docs`` may
    not have a column ``cuts``.
    """
    if min_words < MIN_RUN_WORDS:
        raise ValueError(f"passages have {MIN_RUN_WORDS} words or more")
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = staged(_repeated_ranges(texts, min_words).withColumnRenamed("doc_id", "_edited"), "edited-texts")

    flagged = flag_possible(docs, "doc_id", known.select("_edited"), "_flag")
    same = flagged.where("not _flag").drop("_flag").withColumn("cuts", F.expr(f"cast(array() as {_RANGES})"))
    others = [c for c in docs.columns if c != "text"]
    moved = flagged.where("_flag").join(known, F.col("doc_id") == F.col("_edited"), "left").select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text", "ranges")
    row = moved.schema["row"].dataType.simpleString()
    cut = moved.mapInArrow(_cut, f"row {row}, text string, cuts {_RANGES}")
    return same.unionByName(cut.select(*[F.col(f"row.`{c}`") for c in others], "text", "cuts")).select(*docs.columns, "cuts")
