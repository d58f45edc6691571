"""The pipeline from raw documents to packed sequences, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    counts = [docs.count()]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.staged(stage(spark, kept, tiny_dir), "test")
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    pieces = corpus_pipeline.run(spark, tiny_dir)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} <= {r.doc_id for r in kept.select("doc_id").collect()}
