"""Grouping spelling variants with an index of variable-length grams.

A gram is a piece of a word. A dictionary holds the grams that many words share. A
word is cut into the longest grams that start at each letter, without those
inside another. For each place that an edit may have, a bound tells which grams it
can't change. Two words one edit apart share all of these, so the lists of words
are merged by whole sets of grams, and only words that share one are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import staged

SHORTEST_GRAM, LONGEST_GRAM = 2, 3

# At most this many grams of each length are frequent; so large is the dictionary that is broadcast.
FREQUENT_GRAMS = 100_000
FREQUENT_AT_LEAST = 100

_EDGES = "\x02", "\x03"


def cut_grams(text: str, frequent: set[str], inner: set[str]) -> list[tuple[int, int, int, int]]:
    """Per gram of a text: where it begins and ends, and the first and last letter whose edit can change it.

    ``frequent`` holds the frequent grams longer than the shortest, ``inner`` what they end with.
    """
    grams, covered = [], 0
    for at in range(len(text) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end - at < LONGEST_GRAM and end < len(text) and text[at:end + 1] in frequent:
            end += 1
        if end <= covered:
            continue
        covered = end
        # Another letter before the gram may make a longer one that covers it, another letter behind it may join it.
        first = at
        while first > 0 and text[first:end] in inner:
            first -= 1
        grams.append((at, end, first, end if end - at < LONGEST_GRAM else end - 1))
    return grams


def unchanged_grams(word: str, frequent: set[str], inner: set[str]) -> set[str]:
    """What an edit leaves of a word, for each place it may have: the text up to and from the grams it can't change.

    Two words one edit apart have an element in common.
    """
    text = word.join(_EDGES)
    grams, kept = cut_grams(text, frequent, inner), set()
    for at in range(1, len(text)):
        left = max((end for _, end, _, last in grams if last < at), default=0)
        # A letter is inserted before ``at``, or the one there is replaced or deleted.
        for behind in (at, at + 1) if at < len(text) - 1 else (at,):
            right = min((begin for begin, _, first, _ in grams if first >= behind), default=len(text))
            if not left and right == len(text):  # no gram is safe: all other letters are
                kept.add(f"{text[:at]}\n{text[behind:]}")
            else:
                kept.add(f"{text[:left]}\n{text[right:]}")
    return kept


def _cutter(dictionary) -> Callable:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in batches:
            rows = [(kept, word, n) for word, n in zip(words["word"], words["n"]) for kept in unchanged_grams(word, *dictionary.value)]
            yield pd.DataFrame(rows, columns=["kept", "word", "n"])

    return cut


def _frequent_grams(words: DataFrame) -> set[str]:
    text = F.concat(F.lit(_EDGES[0]), "word", F.lit(_EDGES[1]))
    pieces = [F.transform(F.sequence(F.lit(1), F.length("text") - (size - 1)), lambda i, size=size: F.substring("text", i, F.lit(size)))
              for size in range(SHORTEST_GRAM + 1, LONGEST_GRAM + 1)]
    counts = staged(words.select(text.alias("text")).select(F.explode(F.concat(*pieces)).alias("gram"))
                    .groupBy("gram").agg(F.count("*").alias("n")), "grams")
    limit = F.greatest(counts.agg(F.sum("n") / FREQUENT_GRAMS).scalar(), F.lit(FREQUENT_AT_LEAST))
    return {r.gram for r in counts.where(F.col("n") >= limit).collect()}


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``, both ways round, for words ``(word, n)`` that differ by one edit.

    An edit inserts, deletes or replaces one code point. Words are different and have two code points or more.
    """
    frequent = _frequent_grams(words)
    inner = {gram[k:] for gram in frequent for k in range(1, len(gram) - SHORTEST_GRAM + 1)}
    dictionary = words.sparkSession.sparkContext.broadcast((frequent, inner))
    listed = words.select("word", "n").mapInPandas(_cutter(dictionary), "kept string, word string, n long")
    listed = staged(listed.select(F.xxhash64("kept").alias("kept"), "word", "n"), "gram-lists")
    first, second = (listed.toDF("kept", word, f"{word}_n") for word in ("a", "b"))
    pairs = first.join(second, (first["kept"] == second["kept"]) & (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    pairs = staged(pairs.select("a", "a_n", "b", "b_n").distinct(), "near-words")
    names = ["word", "n", "near", "near_n"]
    return pairs.toDF(*names).union(pairs.select("b", "b_n", "a", "a_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps from word to ``form`` end. Each round doubles how far a word has come."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        reached = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return reached


def word_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters of ``min_length`` or more in ``docs(doc_id, text)``.

    A to Z are lower-cased, other letters stay as they are. Null texts have no words.
    """
    pattern = rf"[A-Za-zÀ-ÿ]{{{min_length},}}"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per different word of ``words(word)``, one row per occurrence.

    Words of ``min_length`` code points (2 or more) that occur ``min_count`` times count.
    ``n`` is how often a word occurs, ``n_near`` how many words are one edit away. Of
    these the commonest (ties: the smallest) is its ``form`` if it occurs at least
    ``ratio`` times as often, else null. ``root`` is where the forms lead to, the word
    itself if it has none. Null words count for nothing; without words there are no
    rows. Other columns are not read.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("words need two code points or more, and forms must be commoner than their variants")
    counted = staged(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = staged(near.select("word", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(
        F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("_")).select("word", "n_near", "_.*"), "forms")
    return (counted.join(near, "word", "left").join(_follow(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
