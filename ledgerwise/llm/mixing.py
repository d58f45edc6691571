"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Every source's documents are put in a random order and laid end to end, once or
several times; the source gives its first words up to its target, cut into
blocks. A tree splits the block quotas of all sources among output shards: at
each fork the left half draws its exact share from each source, as if blocks
were drawn blindly. Each shard then takes its own run of each source's blocks and
shuffles them locally, so shards never meet and every quota is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.numbering import hash_slot, running_total
from ledgerwise.session import staged

MAX_REPEATS = 3
BLOCK_WORDS = 4096
SHARDS = 16
WORD_GAPS = r"[\x20\x09-\x0D]+"

# So many blocks at most are dealt to shards; beyond, blocks are larger. Numpy draws from fewer than a thousand million.
MAX_BLOCKS = 500_000_000

# Tasks that write one output shard.
SHARD_PARTS = 64


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target passes ``max_repeats`` times its size.

    What a full source can't take goes to the others by weight, until none is above.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows); rows differ by at most one in total."""
    quotas = np.asarray(quotas, dtype=np.int64)
    if shards == 1:
        return quotas[None, :]
    rng = np.random.default_rng((seed, shards, int(quotas.sum())))
    left = shards // 2
    share = int(quotas.sum()) * left // shards
    drawn, room = np.zeros_like(quotas), share
    rest = int(quotas.sum())
    for i, quota in enumerate(quotas.tolist()):
        rest -= quota
        drawn[i] = rng.hypergeometric(quota, rest, room) if room else 0
        room -= int(drawn[i])
    return np.concatenate((split_quotas(drawn, left, 2 * seed + 1), split_quotas(quotas - drawn, shards - left, 2 * seed + 2)))


def mix_sources(docs: DataFrame, weight_of: Callable[[int], float], seed: int = 1, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """What the mix takes of each document: one row per row of ``docs(doc_id, source, text)``.

    Columns: ``doc_id``, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``draws``: per
    time the document is drawn, its ``words`` (fewer than ``size`` only where the
    source's target is reached inside it), output ``shard`` and ``place`` to sort the
    shard by. ``weight_of`` gives the weight of a source by its rank in code point
    order, a null source last; one small row per source reaches the driver, as the
    weights are set per source. The same input gives the same mix.
    """
    spark = docs.sparkSession
    words = F.size(F.split(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), WORD_GAPS))
    size = F.when(F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) > 0, words).otherwise(0).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = (docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
             .withColumn("group", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
             .withColumn("order", order).withColumn("slot", hash_slot(F.col("order"))))
    sized = staged(sized, "sizes")

    found = sorted(((r["source"] is None, (r["source"] or "").encode("utf-32-be"), r["group"], r["words"])
                    for r in sized.groupBy("source", "group").agg(F.sum("size").alias("words")).collect()))
    sizes = [f[3] for f in found]
    targets = target_sizes(sizes, [weight_of(i) for i in range(len(found))], max_repeats)
    block_words = max(block_words, -(-round(sum(targets)) // MAX_BLOCKS))
    quotas = [-(-round(t) // block_words) for t in targets]
    by_shard = split_quotas(quotas, shards, seed)
    plan = [(f[2], size, target, round(target), [int(x) for x in accumulate(by_shard[:, i].tolist())])
            for i, (f, size, target) in enumerate(zip(found, sizes, targets))]
    plan = spark.createDataFrame(plan, "group string, source_size long, target double, quota long, ends array<long>")

    placed = running_total(sized, ["group"], "slot", ["order", "doc_id"], F.col("size"), "start").join(plan, "group")
    draws = F.expr(f"""
        filter(transform(sequence(0, {max_repeats - 1}), turn -> turn * source_size + start),
               at -> size > 0 and at < quota)""")
    draws = F.transform(draws, lambda at: F.struct(
        F.least(F.col("size"), F.col("quota") - at).alias("words"),
        F.size(F.filter("ends", lambda end: end <= F.floor(at / block_words))).alias("shard"),
        F.xxhash64(F.lit(seed), "group", at).alias("place")))
    return (placed.withColumn("draws", draws)
            .withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"]))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "draws"))


def drawn_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix draws them, with columns as before.

    A draw of fewer words than the document has ends behind its last word.
    Documents that the mix leaves out go. Rows of one output shard lie together, in
    the order of their places. Ids are taken to be unique.
    """
    own = f"{max(docs.columns, key=len)}_draw"  # longer than all names, so it clashes with none
    drawn = mix.where("taken > 0").select("doc_id", F.explode("draws").alias("draw"), "size").select(
        "doc_id", F.struct("draw.*", "size").alias(own))
    draw = F.col(f"`{own}`")
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), draw["words"].cast("int")), "")
    text = F.when(draw["words"] < draw["size"], part).otherwise(F.col("text"))
    mixed = docs.join(drawn, "doc_id").withColumn("text", text)
    return (mixed.repartition(draw["shard"], F.pmod(draw["place"], F.lit(SHARD_PARTS)))
            .sortWithinPartitions(draw["shard"], draw["place"]).select(*docs.columns))
