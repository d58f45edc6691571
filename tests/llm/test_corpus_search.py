"""Exact duplicates, hard negatives and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerwise.llm import digest_index, hard_negatives, spelling_variants


def expected_groups(docs: dict[int, str]) -> dict:
    by_text = defaultdict(list)
    for doc_id, text in docs.items():
        by_text[text or ""].append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in by_text.items() for i in ids}


def found_groups(index: digest_index.DigestIndex) -> dict:
    rows = index.groups().collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows}


def test_index_follows_added_and_removed_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "é", "é", "x" * 300_000] + [f"text {i}" for i in range(40)]
    schema = "doc_id long, text string, n long"
    live = {i: rng.choice(texts) for i in range(300)}
    rows = [(i, t, 0) for i, t in live.items()]
    index = digest_index.add_documents(spark.createDataFrame(rows + rows[:20] + [(None, "x", 0)], schema))
    assert found_groups(index) == expected_groups(live)
    gone = rng.sample(sorted(live), 200)
    index = digest_index.remove_documents(spark.createDataFrame([(i,) for i in [*gone, gone[0], 99_999, None]], "doc_id long"), index)
    live = {i: t for i, t in live.items() if i not in gone}
    assert found_groups(index) == expected_groups(live)
    more = {i: rng.choice(texts) for i in range(300, 360)}
    index = digest_index.add_documents(spark.createDataFrame([(i, t, 0) for i, t in more.items()], schema), index)
    assert found_groups(index) == expected_groups(live | more)
    assert digest_index.add_documents(spark.createDataFrame([], schema)).groups().count() == 0


def test_cuckoo_filter_grows_and_forgets():
    rng = np.random.default_rng(5)
    digests = rng.integers(0, 1 << 63, (30_000, 4), dtype=np.uint64)
    index = digest_index.CuckooIndex(16)
    for part in np.split(digests, 10):
        index.add(part, np.arange(len(part)), np.ones(len(part), dtype=np.int64))
    assert (index.find(digests)[0] >= 0).all()
    assert (index.find(rng.integers(0, 1 << 63, (30_000, 4), dtype=np.uint64))[0] < 0).all()
    index.remove(digests[::2], np.ones(15_000, dtype=np.int64))
    found = index.find(digests)[0]
    assert (found[::2] < 0).all() and (found[1::2] >= 0).all()
    assert index.live().num_rows == np.count_nonzero(index.fingerprints) == 15_000


def expected_negatives(rows: list[tuple], is_anchor) -> set:
    out = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for less, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -less <= 100 * -r[0] <= 95 * -less][:3]
            out |= {(anchor, positive, rank, i, -less, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("sample", [hard_negatives.FIRST_SAMPLE, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, sample):
    monkeypatch.setattr(hard_negatives, "FIRST_SAMPLE", sample)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 60, (4, 8))
    rows = [(i, int(rng.integers(4)), np.floor(centres[rng.integers(4)] * rng.uniform(0.2, 2) + rng.normal(0, 25, 8)).tolist())
            for i in range(700)]
    rows += [(i, i % 2, rows[10][2]) for i in range(700, 900)] + [(900, 1, [0.0] * 8), (901, 1, [50.0, 3.0]), (902, 77, [9.0] * 8)]
    odd = [(903, None, [1.0] * 8), (None, 1, [1.0] * 8), (904, 1, None), (910, 1, [float("nan")] * 8), (920, 1, [float("inf")] * 8),
           (930, 1, [None] * 8), rows[0]]
    schema = "vec_id long, label int, vector array<double>"
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + odd, schema), "vec_id % 10 = 0")
    expected = expected_negatives(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 500
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), "vec_id % 10 = 0").count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("min_length, frequent", [(2, 1), (7, 2), (7, 1000)])
def test_variants_match_brute_force(spark, monkeypatch, min_length, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT_AT_LEAST", frequent)
    rng = random.Random(11)
    words = ["é" * 9] * 500 + ["é" * 8 + "a"] * 40 + ["é" * 7 + "ba"] * 2
    for _ in range(60):
        # Made-up words of few letters, so that many share grams, with misspellings.
        word, n = "".join(rng.choice("abé") for _ in range(rng.randint(min_length - 1, min_length + 4))), rng.choice([1, 2, 30, 400])
        words += [word] * n
        for _ in range(12):
            at = rng.randint(0, len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abé") + word[at:], word[:at] + "b" + word[at + 1:]])
            words += [word] * rng.randint(1, 4)
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= 2}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) if vs else None for w, vs in close.items()}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    found = spelling_variants.spelling_variants(spark.createDataFrame([(w, 0) for w in words + [None]], "word string, n long"), min_length)
    assert {tuple(r) for r in found.collect()} == {(w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}
    assert root("é" * 7 + "ba") == "é" * 9


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße ÉTÉ x1yzłabc"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants.word_runs(docs, 3).collect()] == [(1, "straße"), (1, "ÉtÉ"), (1, "abc")]
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(docs, min_length=1)


def test_anchors_go_to_buckets_without_a_broadcast(spark, monkeypatch):
    plans, write = [], hard_negatives.staged

    def seen(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString() if label == "best-vectors" else "")
        return write(df, label)

    monkeypatch.setattr(hard_negatives, "staged", seen)
    rows = [(i, i % 2, [float(i % 7), 1.0]) for i in range(60)]
    hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<double>"), "vec_id % 10 = 0")
    assert any("SortMergeJoin [bucket" in p for p in plans) and not any("BroadcastHashJoin [bucket" in p for p in plans)
