"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Its result is
written to the shared work folder and read back, so a lost executor never costs
more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import mixing, near_duplicates, packing, quality_rules, queries, repeated_passages
from ledgerwise.session import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the certified cutoffs."""
    verdicts = quality_rules.judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(verdicts.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def delete_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later repeats of passages; documents that were nothing else go."""
    left = repeated_passages.delete_repeated_passages(docs)
    return (left.where("size(cuts) = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each_class(docs, near_duplicates.near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    mix = staged(mixing.mix_sources(docs, queries.source_weight), "mix")
    return mixing.drawn_documents(docs, mix).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", delete_repeats),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
