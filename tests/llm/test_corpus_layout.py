"""Packing, archives, mixing, sharding, vector search and tool calls: exact round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import hash_ring, mixing, packing, queries, tool_calls, vector_search, warc


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = [None, "", "é 漢字 🙂\n\n  x", "end<|endoftext|>of", "word " * 5000, "a" + " " * 1_000_000 + "b"] + [
        " ".join(rng.choice(["the", "Zürich", "12", "…", "don't"]) for _ in range(rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for row in packing.pack(docs, packing.default_vocabulary()).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        at = 0
        for row in sorted(pieces[i], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= packing.CAPACITY
    total = sum(r.length for rows in sequences.values() for r in rows)
    assert len(sequences) <= 1.02 * total / packing.CAPACITY + 1
    assert packing.pack(docs.limit(0), packing.default_vocabulary()).count() == 0


def test_archives_give_pages_back(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/", None), (9, "", ""),
             (4, "http://c.example/", "long\r\n\r\n🙂" * 20_000), (5, "http://d.example/\r\nX: 1", "WARC/1.1\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"{tmp_path}/warc")
    found = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert {i: r.type for i, r in found.items()} == {1: "revisit", 2: "response", 3: "revisit", 9: "response", 4: "response", 5: "response"}
    for page_id, _, html in pages:
        if found[page_id].type == "response":
            assert bytes(found[page_id].payload) == (html or "").encode()
    assert found[1].refers_to == found[2].record_id


def test_query_tells_how_each_page_is_stored(spark, tmp_path):
    # Made-up pages: one payload that most share, empty and null ones, a page in several segments.
    html = {i: "<p>shared</p>" if i % 3 else f"<p>{i}</p>" for i in range(60)} | {60: None, 61: "", 62: "é" * 30_000, 63: "é" * 30_000}
    spark.createDataFrame([(i, None, t) for i, t in html.items()], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    last = {t or "": i for i, t in html.items()}
    expected = set()
    for i, text in html.items():
        payload, response = (text or "").encode(), last[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add((i, len(payload), digest, *(("response", None) if response == i else ("revisit", response))))
    found = [tuple(r) for r in queries.archived_pages(spark, str(tmp_path)).collect()]
    assert len(found) == len(html) and set(found) == expected


def test_missing_segments_are_noticed():
    records = warc.page_records(7, None, b"x" * 1000, 7, "2024-01-01T00:00:00Z", segment_bytes=300)
    parts = list(warc.parse_records(b"".join(r + b"\r\n\r\n" for r in records)))
    assert warc.dechunked(warc.joined(parts[::-1]).partition(b"\r\n\r\n")[2]) == b"x" * 1000
    for gone in range(len(parts)):
        with pytest.raises(ValueError):
            warc.joined(parts[:gone] + parts[gone + 1:])


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "é", None]), "w " * rng.randint(0, 300)) for i in range(400)]
    rows += [(1000, "tiny", "one two"), (1001, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs, lambda rank: rank % 3 + 1, block_words=100)
    found = mix.collect()
    assert len(found) == len(rows)
    taken, info = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(d.words for d in r.draws)
        taken[r.source] += r.taken
        info[r.source] = (r.target, r.source_size)
    order = sorted(info, key=lambda s: (s is None, s or ""))
    expected = mixing.target_sizes([info[s][1] for s in order], [i % 3 + 1 for i in range(len(order))])
    assert [info[s][0] for s in order] == pytest.approx(expected)
    assert info["tiny"][0] == 6 and info["empty"][0] == 0
    assert sum(t for t, _ in info.values()) == pytest.approx(sum(n for _, n in info.values()))
    assert all(abs(taken[s] - info[s][0]) <= 1 for s in info)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs, lambda r: r % 3 + 1, block_words=100).collect()))
    drawn = mixing.drawn_documents(docs, mix)
    assert drawn.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in drawn.collect()) == sum(taken.values())


def test_splitting_tree_keeps_quotas():
    quotas = [7, 0, 120, 33, 1]
    split = mixing.split_quotas(quotas, 12, seed=3)
    assert split.sum(axis=0).tolist() == quotas and (split >= 0).all()
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 1


def test_shards_are_balanced_and_stable(spark):
    keys = spark.range(5000).selectExpr("id as k", "id * 2 as v")
    eight = hash_ring.assign_shards(keys, "k", 8).collect()
    slots = defaultdict(list)
    for r in eight:
        slots[r.shard].append(r.slot)
    assert len(eight) == 5000 and all(sorted(s) == list(range(625)) for s in slots.values())
    nine = {r.k: r.shard for r in hash_ring.assign_shards(keys, "k", 9).collect()}
    assert sum(nine[r.k] != r.shard for r in eight) < 5000 * 0.45  # plain remainders would move eight in nine
    odd = spark.createDataFrame([(None, 1)] * 500 + [(7, 1)] * 500 + [(8, None)], "k long, v int")
    sizes = [r["count"] for r in hash_ring.assign_shards(odd, "k", 8).groupBy("shard").count().collect()]
    assert sorted(sizes) == [125] * 7 + [126]
    assert hash_ring.assign_shards(odd.limit(0), "k", 8).count() == 0


@pytest.mark.parametrize("sample", [vector_search.FIRST_SAMPLE, 100])
def test_search_matches_brute_force(spark, monkeypatch, sample):
    monkeypatch.setattr(vector_search, "FIRST_SAMPLE", sample)
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-9, 9, 40 if i % 7 else 33)]) for i in range(700)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 40), (1020, [float("inf")] * 40), (1040, []), (None, [1.0])]
    df = spark.createDataFrame(vectors + odd + vectors[20:21] * 25, "vec_id long, vector array<double>")
    sound = {i: np.array(v + [0.0] * (40 - len(v))) for i, v in [*vectors, (1040, [])]}
    expected = set()
    for q in (i for i in sound if i % 20 == 0):
        best = sorted((-(sound[q] @ v), i) for i, v in sound.items() if i != q)[:20]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)}
    found = {tuple(r) for r in vector_search.top_k(df, "vec_id % 20 = 0", 20).collect()}
    assert found == expected
    few = vector_search.top_k(df.where("vec_id < 5"), "vec_id % 20 = 0", 20)
    assert few.count() == 4


def test_vectors_with_non_finite_elements_have_no_neighbours(spark, tmp_path):
    # Made-up vectors, some of them broken on purpose.
    rows = [(i, [i / 64, 1.0]) for i in range(30)]
    rows += [(40, [float("nan"), 1.0]), (60, [float("inf"), 1.0]), (61, [1.0, float("-inf")]), (62, [None, 1.0]), (80, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert {r.query_id for r in found} == {0, 20} and {r.vec_id for r in found} <= set(range(30))
    assert [r.vec_id for r in sorted(found) if r.query_id == 20] == [i for i in range(29, 8, -1) if i != 20]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain, a circle, a lost parent, and arguments with faults.
    calls = [(1, i, f"c{i}", f"c{i - 1}" if i else None, "find", '{"q": "x", "n": 1.5}') for i in range(40)]
    calls += [(2, 0, "x", "y", "find", '{"q": 1}'), (2, 1, "y", "x", "find", '{ "n":2, "q":"b","z":[1] }'), (2, 2, "z", "gone", "nope", "{}"),
              (2, 3, "w", None, "find", "not json"), (2, 3, "w", None, "find", "not json"), (3, 0, None, None, None, None)]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([("c0", "ok"), ("y", None), ("unknown", "x"), (None, "x")], "call_id string, content string")
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "number", None)],
                                    "tool string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert len(found) == 44 and [found[f"c{i}"].depth for i in range(40)] == list(range(40))
    assert found["x"].depth is None and found["z"].depth == 0
    assert found["x"].problems == ["wrong type: q"] and found["y"].problems == ["unknown: z"]
    assert found["z"].problems == ["unknown tool"] and found["w"].problems == ["arguments are no JSON object"]
    assert found["c0"].answered and found["y"].answered and not found["c1"].answered
    assert found["y"].message == '{"arguments":{"n":2,"q":"b","z":[1]},"call_id":"y","tool":"find"}'
    assert json.loads(found["w"].message)["arguments"] == {"text": "not json"}
