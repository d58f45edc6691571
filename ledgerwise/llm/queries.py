"""The corpus operators applied to whole tables, each as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import (digest_index, hash_ring, language_model, mixing, near_duplicates, packing, quality_rules,
                            repeated_passages, vector_search, warc)
from ledgerwise.session import shared_dir, staged

SHARDS = 8
NEIGHBOURS = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_weight(rank: int) -> int:
    """Sources weigh 1, 2 and 3 in turn."""
    return rank % 3 + 1


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules whose cutoffs labelled documents certify."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its perplexity under a model of the trusted ones."""
    return language_model.judge_by_perplexity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), packing.default_vocabulary())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page was stored."""
    path = f"{shared_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex[:12]}"
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    page = lambda column: F.split_part(column, F.lit(":"), F.lit(3)).cast("long")
    records = staged(warc.read_archives(spark, path).select(
        page(F.col("record_id")).alias("page_id"), page(F.col("refers_to")).alias("refers_to"), F.col("type").alias("record_type"),
        F.split_part("digest", F.lit(":"), F.lit(2)).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes")), "records")
    stored = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = (records.where("record_type = 'revisit'").drop("payload_bytes").join(stored.distinct(), "refers_to")
                .withColumnRenamed("stored_bytes", "payload_bytes"))
    return records.where("record_type = 'response'").select(*columns).union(revisits.select(*columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix with weights 1, 2, 3 takes of each document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), source_weight)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that stand earlier in the corpus."""
    return repeated_passages.delete_repeated_passages(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return hash_ring.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, over vectors rounded to 64ths."""
    # Rounding makes whole numbers of NaN and infinity, so such vectors go before it.
    vectors = _table(spark, tables_dir, "embeddings").where(vector_search.is_finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    return vector_search.top_k(vectors, "vec_id % 20 = 0", NEIGHBOURS).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and which of them stays."""
    return digest_index.add_documents(_table(spark, tables_dir, "documents")).groups()
