"""Quality by perplexity: an interpolated modified Kneser-Ney model over characters.

A character is one symbol, or two from code point 1984 on (scripts after Thaana, Chinese,
Japanese and Korean among them), so that no two characters are the same to the model.

The model is trained on trusted texts. Counts of character n-grams are summed
shard by shard; joins of grams with their contexts and with the next shorter
grams give discounted, interpolated probabilities. The model keeps every gram.
It is broadcast, and every document is scored where it lies, as the grams of all
documents are several times their texts. A model too large to be held at once is
cut into slices by the two characters before the last one: a gram and all that it
backs off to share them. Each slice scores its own grams of every document, and
the log probabilities are summed. Documents above a quantile of the trusted
perplexities of their language are not kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.keyfilter import flag_possible
from ledgerwise.llm.words import blocks
from ledgerwise.session import staged

ORDER = 5
QUANTILE = 0.995
MIN_TRUSTED = 50

# Grams and contexts of the model that are broadcast at once, about 100 MB.
ENTRIES_AT_ONCE = 8_000_000

# One trusted text in so many is kept from training, to set the limits.
HELD_OUT = 5

_BITS = 12
_CLASSES = 1 << _BITS
_PAIR = (1 << 2 * _BITS) - 1
_DIRECT = 1984  # lower code points are symbols of their own; the others are a leading and a trailing one
_HALF = (_CLASSES - _DIRECT) // 2  # its square exceeds the number of those others
_EDGE = "\x02"
_FLUSH = 4_000_000


def _symbols(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of code points, in order, and how many each one has."""
    wide = codes >= _DIRECT
    width = 1 + wide.astype(np.int64)
    at = np.cumsum(width) - width
    symbols = np.empty(int(width.sum()), dtype=np.int64)
    lead, trail = np.divmod(codes[wide].astype(np.int64) - _DIRECT, _HALF)
    symbols[at] = codes
    symbols[at[wide]] = _DIRECT + lead
    symbols[at[wide] + 1] = _DIRECT + _HALF + trail
    return symbols, width


def _grams(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol, packed, and the text it belongs to."""
    edge = _EDGE * (order - 1)
    cleaned = [(t or "").replace(_EDGE, " ").lower() for t in texts]
    joined = edge + edge.join([*cleaned, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols, width = _symbols(codes)
    packed = symbols
    for k in range(1, order):
        packed = (packed[:-1] << _BITS) | symbols[k:]
    real = np.flatnonzero(symbols[order - 1:] != ord(_EDGE))
    lengths = np.fromiter(map(len, cleaned), dtype=np.int64, count=len(cleaned))
    return packed[real], np.repeat(np.repeat(np.arange(len(texts)), lengths), width[codes != ord(_EDGE)])


def _counter(order: int) -> Callable:
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
        return grams, counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(0)), 0))
            for part in blocks(sizes):
                grams, _ = _grams(batch.column(0).slice(part.start, part.stop - part.start).to_pylist(), order)
                parts.append(np.unique(grams, return_counts=True))
                held += len(parts[-1][0])
                if held > _FLUSH:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > _FLUSH // 2:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, parts[0])), names=["gram", "n"])
                        parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(parts))), names=["gram", "n"])

    return count


def _discounts(grams: DataFrame) -> tuple[float, float, float]:
    """What grams seen once, twice and more often give to unseen ones."""
    n1, n2, n3, n4 = grams.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [k - (k + 1) * share * more / fewer if fewer else k * 0.5 for k, fewer, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, start=1))


def train(texts: DataFrame, order: int = ORDER) -> list[tuple[DataFrame, DataFrame]]:
    """For each order, from 1 up: ``(gram, log_p)`` and ``(context, log_weight)`` tables.

    ``texts`` has one column of text. ``log_weight`` is what an unseen gram of a
    context multiplies the shorter gram's probability with.
    """
    counted = texts.mapInArrow(_counter(order), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    by_order = [staged(counted, "grams")]
    for length in range(order - 1, 0, -1):
        # Shorter grams count the different characters that stand before them.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << _BITS * length) - 1))
        by_order.insert(0, staged(by_order[0].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")), "grams"))
    model, lower = [], None
    for length, grams in enumerate(by_order, start=1):
        d1, d2, d3 = _discounts(grams)
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        keyed = grams.withColumn("context", F.shiftright("gram", _BITS))
        contexts = staged(keyed.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("weight")),
                          "contexts")
        joined = keyed.join(contexts, "context")
        if lower is None:
            shorter_p: Column = F.lit(1 / _CLASSES)
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << _BITS * (length - 1)) - 1))
            joined = joined.withColumn("suffix", suffix).join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("q")), "suffix")
            shorter_p = F.col("q")
        p = (F.col("n") - discount) / F.col("total") + F.col("weight") * shorter_p
        lower = staged(joined.select("gram", p.alias("p")), "probabilities")
        model.append((lower.select("gram", F.log("p").cast("float").alias("log_p")),
                      contexts.select("context", F.log("weight").cast("float").alias("log_weight"))))
    return model


def _sorted_arrays(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    held = table.toArrow()
    keys, values = held.column(0).to_numpy(), held.column(1).to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the keys, and which keys the table holds."""
    if not len(table[0]):
        return np.zeros(len(keys), dtype=np.float32), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[1][at], table[0][at] == keys


def log_probabilities(model: list[tuple], grams: np.ndarray) -> np.ndarray:
    """The log probability of each packed gram's last character after the others."""
    distinct, place = np.unique(grams, return_inverse=True)
    out = np.zeros(len(distinct))
    open_ = np.arange(len(distinct))
    for length in range(len(model), 0, -1):
        keys = distinct[open_] & ((1 << _BITS * length) - 1)
        values, known = _look_up(model[length - 1][0], keys)
        out[open_[known]] += values[known]
        open_, keys = open_[~known], keys[~known]
        weights, seen = _look_up(model[length - 1][1], keys >> _BITS)
        out[open_] += np.where(seen, weights, 0)
    out[open_] -= math.log(_CLASSES)
    return out[place]


def _slice(model: list[tuple[DataFrame, DataFrame]], number: int, slices: int) -> list[tuple]:
    """The part of the model that scores grams of one slice. Grams of one or two characters are in all slices."""
    held = []
    for length, (grams, contexts) in enumerate(model, start=1):
        if length > 2 and slices > 1:
            grams = grams.where(F.shiftright("gram", _BITS).bitwiseAND(F.lit(_PAIR)) % slices == number)
            contexts = contexts.where(F.col("context").bitwiseAND(F.lit(_PAIR)) % slices == number)
        held.append((_sorted_arrays(grams), _sorted_arrays(contexts)))
    return held


def _scorer(shared: Broadcast, number: int, slices: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(3)), 0))
            for part in blocks(sizes):
                rows = batch.slice(part.start, part.stop - part.start)
                grams, owner = _grams(rows.column(3).to_pylist(), len(shared.value))
                count = np.bincount(owner, minlength=rows.num_rows)
                if slices > 1:
                    own = (grams >> _BITS & _PAIR) % slices == number
                    grams, owner = grams[own], owner[own]
                total = np.bincount(owner, log_probabilities(shared.value, grams), rows.num_rows)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), rows.column(2), pa.array(total), pa.array(count)],
                                                 names=["doc_id", "text_hash", "lang", "log_p", "n"])

    return score


def perplexities(docs: DataFrame, model: list[tuple[DataFrame, DataFrame]], entries_at_once: int = ENTRIES_AT_ONCE) -> DataFrame:
    """``(doc_id, lang, perplexity)`` per row of ``docs(doc_id, lang, text)``; null for texts without characters.

    The perplexity is that of a symbol.
    The documents are read once for each ``entries_at_once`` grams and contexts of the model.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    # An odd number, so that both characters of a pair count.
    slices = -(-sum(table.count() for tables in model for table in tables) // entries_at_once) | 1
    parts = []
    for number in range(slices):
        shared = docs.sparkSession.sparkContext.broadcast(_slice(model, number, slices))
        part = texts.mapInArrow(_scorer(shared, number, slices), "doc_id long, text_hash long, lang string, log_p double, n long")
        if slices > 1:
            part = staged(part, "log-probabilities")
            shared.destroy()
        parts.append(part)
    scored = parts[0]
    if slices > 1:
        # Rows that repeat an id and its text have equal parts.
        rows = (F.count("*") / slices).cast("int")
        scored = (reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_hash", "lang")
                  .agg((F.sum("log_p") / rows).alias("log_p"), F.first("n").alias("n"), rows.alias("rows"))
                  .withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))))
    return scored.select("doc_id", "lang", F.when(F.col("n") > 0, F.exp(-F.col("log_p") / F.col("n"))).alias("perplexity"))


def judge_by_perplexity(docs: DataFrame, labels: DataFrame, order: int = ORDER, quantile: float = QUANTILE,
                        min_trusted: int = MIN_TRUSTED) -> DataFrame:
    """``(doc_id, lang, perplexity, max_perplexity, kept)`` per row of ``docs(doc_id, text, lang)``.

    Trusted texts are those with ``quality`` 1 and ``toxic`` 0 in ``labels``. Four in five
    train the model; the others, which it hasn't seen, set the limits: a quantile of
    their perplexities in each language. A language (null is one) with few of them
    uses the quantile of all languages. Texts without characters have no perplexity and are not kept. Without
    trusted texts there is no limit, and every text with characters is kept.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    texts = flag_possible(docs.select("doc_id", "text"), "doc_id", trusted, "_trusted").where("_trusted")
    model = train(texts.where(~held_out).join(trusted, "doc_id", "left_semi").select("text"), order)
    scored = staged(perplexities(docs, model), "perplexities")
    good = scored.where(held_out).join(trusted, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    overall = good.agg(limit).scalar()
    by_language = (good.groupBy(F.col("lang").alias("_lang")).agg(limit.alias("own"), F.count("perplexity").alias("n"))
                   .where(F.col("n") >= min_trusted).select("_lang", "own"))
    return (scored.join(staged(by_language, "limits"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("max_perplexity", F.coalesce("own", overall, F.lit(float("inf"))))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("max_perplexity"), F.lit(False)))
            .select("doc_id", "lang", "perplexity", "max_perplexity", "kept"))
