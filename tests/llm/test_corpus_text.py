"""Text operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import language_model, near_duplicates, quality_rules, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, cuts_before int"


def made_up(rng: random.Random, n: int) -> str:
    """Invented words, with single spaces and some line ends."""
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]
    return "".join(w + rng.choice("     \n") for w in words).strip()


def odd_texts() -> list:
    return [None, "", " \n\t ", "one", "é ü x", "a a a a a a a a a", "x\n\nx\n x\nx", "du " * 3000, "#*$ %&|<> ok"]


def counted(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_certified_cutoffs(spark):
    rng = random.Random(1)
    texts = odd_texts() + [made_up(rng, 40) for _ in range(600)]
    part = made_up(rng, 12)
    texts += [f"{part} {made_up(rng, 30)}\n{part}" for _ in range(5)] + [made_up(rng, 30) + " ###" * 30 for _ in range(100)]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int("###" not in (t or "")), 0) for i, t in enumerate(texts)] + [(9999, None, 0)],
                                   "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_rules.judge(docs, labels, max_rejected=0.25).collect()}
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counted(text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
    assert not any(found[i].kept for i, t in enumerate(texts) if t and "###" in t)
    assert all(found[i].kept for i in range(len(odd_texts()), 600))
    few = quality_rules.judge(docs, labels.where("doc_id < 30")).where("not base_failed and not kept")
    assert few.count() == 0  # too few labels to certify anything
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("n, p", [(30, 0.05), (400, 0.01), (1000, 0.2)])
def test_binomial_tail_is_exact(spark, n, p):
    rows = spark.range(0, n + 1, 7).select("id", quality_rules.binomial_tail(F.col("id"), F.lit(n), p).alias("tail"))
    for row in rows.collect():
        exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(row.id + 1)) if row.id < n * p else 1
        assert row.tail == pytest.approx(exact, rel=1e-6)


def _similar_pairs(texts: dict) -> set:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return {(a, b) for a in sets for b in sets
            if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = odd_texts()
    for family in range(12):
        base = made_up(rng, 120).split()
        for copy in range(rng.randint(1, 8) if family else 150):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(120)] = "changed"
            texts.append(" ".join(words))
    texts += ["one", "two words", "two  words", texts[20]]
    docs = spark.createDataFrame([(3 * i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    docs = docs.union(docs.where("doc_id = 60"))  # a repeated row
    ids = {3 * i: t for i, t in enumerate(texts)}
    pairs = _similar_pairs(ids)
    root = {i: i for i in ids}
    for _ in ids:
        changed = [(a, b) for a, b in pairs if root[a] != root[b]]
        for a, b in changed:
            root[a] = root[b] = min(root[a], root[b])
        if not changed:
            break
    links = Counter(x for pair in pairs for x in pair)
    found = near_duplicates.near_duplicates(docs)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == {i: (root[i], links[i]) for i in ids}
    kept = near_duplicates.keep_one_of_each_class(docs, found)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_go_and_first_places_stay(spark):
    rng = random.Random(4)
    passage, short = made_up(rng, 55).replace("\n", " "), made_up(rng, 45).replace("\n", " ")
    fresh = [made_up(rng, rng.randint(30, 90)) for _ in range(40)]
    texts = [f"{t} {passage if i % 3 == 0 else short} {fresh[-i - 1]}" for i, t in enumerate(fresh[:20])]
    whole = made_up(rng, 80)
    texts += [whole, whole, *[t for t in odd_texts() if not t or "du" not in t]]
    docs = spark.createDataFrame([(i, t, "en", None, i) for i, t in enumerate(texts)] + [(None, whole, "en", None, 0)], DOCS)
    found = {r.doc_id: r for r in repeated_passages.delete_repeated_passages(docs).collect()}
    assert len(found) == len(texts) + 1 and found[None].text == whole
    for i, text in enumerate(texts):
        expected = text
        if i < 20 and i % 3 == 0 and i:
            expected = f"{fresh[i]} {fresh[-i - 1]}"
        elif i == 21:
            expected = ""
        assert (found[i].text, bool(found[i].cuts)) == (expected, expected != text), i
        assert found[i].cuts_before == i


def test_every_passage_is_compared_with_all_earlier_places(spark):
    rng = random.Random(6)
    stock = made_up(rng, 400).split()
    texts = []
    for _ in range(60):  # quotes of all lengths, so that lines first stand in shorter or edited quotes
        words = []
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(340)
            words += stock[at:at + rng.randint(27, 110)] + made_up(rng, rng.choice([0, 0, 3, 40])).split()
        texts.append(words)
    # Texts that repeat a few words over and over, so that later places overlap the first one.
    texts += [made_up(rng, 20).split() + made_up(rng, period).split() * (400 // period) + made_up(rng, 9).split() for period in (1, 7, 30, 49, 60, 90)]
    texts += [texts[-4], texts[-3][30:200]]
    docs = spark.createDataFrame([(i, " ".join(t), "en", None, 0) for i, t in enumerate(texts)], DOCS)
    for size in (50, 64):
        first, expected = {}, {}
        for i, words in enumerate(texts):
            gone = set()
            for at in range(len(words) - size + 1):
                passage = tuple(words[at:at + size])
                doc, before = first.setdefault(passage, (i, at))
                if (doc, before) != (i, at):
                    gone.update(range(max(at, before + size) if doc == i else at, at + size))
            expected[i] = [w for at, w in enumerate(words) if at not in gone]
        found = repeated_passages.delete_repeated_passages(docs, size).collect()
        assert {r.doc_id: r.text.split() for r in found} == expected


def test_perplexity_tells_junk_from_trusted_texts(spark):
    rng = random.Random(5)
    clean = [made_up(rng, 60) for _ in range(400)]
    junk = ["".join(chr(rng.randint(33, 900)) for _ in range(200)) for _ in range(20)]
    texts = clean + junk + [None, "", "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", 0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    again = docs.where("doc_id < 3").selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text", "lang", "source", "cuts_before")
    rows = language_model.judge_by_perplexity(docs.unionByName(again), labels).collect()
    assert len(rows) == len(texts) + 3
    found = {r.doc_id: r for r in rows}
    assert sum(found[i].kept for i in range(300, 400)) >= 93  # texts that the model has not seen
    assert not any(found[i].kept for i in range(400, 422))
    assert found[420].perplexity is None and found[421].perplexity is None


def test_large_models_score_in_slices_and_lose_nothing(spark):
    rng = random.Random(7)
    texts = [made_up(rng, 60) for _ in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", "zq", texts[3]])] + [(3, texts[3])], "doc_id long, text string")
    docs = docs.selectExpr("*", "if(doc_id % 2 = 0, 'en', null) lang")
    model = language_model.train(docs.where("doc_id < 30").select("text"))
    distinct = {("\x02" * 4 + t.lower())[i:i + 5] for t in [*texts[:30], texts[3]] for i in range(len(t))}
    assert model[-1][0].count() == len(distinct)
    whole = sorted(language_model.perplexities(docs, model).collect(), key=str)
    sliced = sorted(language_model.perplexities(docs, model, sum(t.count() for m in model for t in m) // 4).collect(), key=str)
    assert [r.doc_id for r in sliced] == [r.doc_id for r in whole] and len(whole) == 45
    assert [r.perplexity for r in sliced] == [r.perplexity and pytest.approx(r.perplexity) for r in whole]


def test_probabilities_after_a_context_add_up(spark):
    texts = spark.createDataFrame([("abracadabra abba",), ("cab bad dab",), (None,)], "text string")
    model = [(language_model._sorted_arrays(p), language_model._sorted_arrays(w)) for p, w in language_model.train(texts, 3)]
    for context in ("ab", "zz", "b "):
        start = (ord(context[0]) << 24) | (ord(context[1]) << 12)
        grams = language_model.np.arange(4096, dtype="int64") + start
        total = language_model.np.exp(language_model.log_probabilities(model, grams)).sum()
        assert total == pytest.approx(1, abs=1e-4)


def test_every_character_has_symbols_of_its_own():
    np = language_model.np
    codes = np.arange(0x110000, dtype=np.uint32)
    symbols, width = language_model._symbols(codes)
    ends = np.cumsum(width)
    pairs = np.where(width == 2, symbols[ends - 2], 0) * 4096 + symbols[ends - 1]
    assert len(symbols) == width.sum() and symbols.min() == 0 and symbols.max() < 4096
    assert len(np.unique(pairs)) == len(codes)
    grams, owner = language_model._grams(["中a", None, "Ab", "", "文"], 5)
    assert owner.tolist() == [0, 0, 0, 2, 2, 4, 4] and len(set(grams.tolist())) == 7
