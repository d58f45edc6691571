"""Learned and scored views that help analysts: likely mismatch causes, header
mapping suggestions, variance anomalies and provider identities.

These have no single right answer; each is built for its purpose and checked
by held-out accuracy or against a brute-force computation in the tests.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.text import squash_key
from ledgerwise.functions.verdicts import MISMATCH
from ledgerwise.session import staged

# -- mismatch causes ------------------------------------------------------------

CAUSE_FEATURES = ["summary_rows", "ledger_lines", "blank_amounts", "near_miss", "has_report_row",
                  "log_max_perc", "infinite", "negative_total", "charges_over", "timing_offset"]


def key_features(report: DataFrame, ledger_entries: DataFrame, keyed: DataFrame,
                 cumulative: DataFrame) -> DataFrame:
    """Features per key (a ledger matchkey or a summary Concat_Key).

    ``cumulative`` is the output of ``cumulative_variance``; a month whose
    difference is mostly cancelled by the running total hints at timing.
    """
    ledger = (ledger_entries.where(F.col("matchkey").isNotNull())
              .groupBy(F.col("matchkey").alias("key"))
              .agg(F.count("*").alias("ledger_lines"),
                   F.max(F.col("engage_charges").isNull().cast("int") + F.col("engage_payments").isNull().cast("int")
                         + F.col("engage_adjustments").isNull().cast("int")).alias("blank_amounts")))
    summary = keyed.groupBy(F.col("Concat_Key").alias("key")).agg(F.count("*").alias("summary_rows"))
    squashed = keyed.select(squash_key(F.col("Concat_Key")).alias("_sq"), F.col("Concat_Key").alias("_ck"))
    near = (ledger_entries.where(F.col("matchkey").isNotNull())
            .select(F.col("matchkey").alias("key"), squash_key(F.col("matchkey")).alias("_sq"))
            .join(squashed, "_sq").where(F.col("key") != F.col("_ck"))
            .select("key").distinct().withColumn("near_miss", F.lit(1)))
    rows = (report.groupBy(F.col("Concat_Key").alias("key"))
            .agg(F.lit(1).alias("has_report_row"),
                 F.max(F.greatest("EngageDiffCharges_Perc", "EngageDiffPayments_Perc",
                                  "EngageDiffAdjustments_Perc")).alias("_max"),
                 F.max((F.least("MTDcharges", "MTDpayments", "EngageAdjustments") < 0).cast("int"))
                 .alias("negative_total"),
                 F.max((F.col("EngageDiffCharges") > 0).cast("int")).alias("charges_over")))
    timing = (cumulative.select(F.concat("practice", F.lit("_"), "period").alias("key"),
                                (F.abs("cum_diff") < F.abs("month_diff") * 0.5).cast("int").alias("timing_offset"))
              .groupBy("key").agg(F.max("timing_offset").alias("timing_offset")))
    keys = (ledger.select("key").unionByName(summary.select("key")).distinct())
    out = (keys.join(ledger, "key", "left").join(summary, "key", "left").join(near, "key", "left")
           .join(rows, "key", "left").join(timing, "key", "left"))
    finite = F.when(F.col("_max") == float("inf"), F.lit(1.0e6)).otherwise(F.col("_max"))
    return out.select(
        "key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("summary_rows", "ledger_lines", "blank_amounts", "near_miss", "has_report_row",
                    "negative_total", "charges_over", "timing_offset")],
        F.log1p(F.coalesce(F.abs(finite), F.lit(0.0))).alias("log_max_perc"),
        F.coalesce((F.col("_max") == float("inf")).cast("double"), F.lit(0.0)).alias("infinite"))


def cause_model(num_trees: int = 40, max_depth: int = 6, seed: int = 7) -> Pipeline:
    """Random forest over the key features, predicting the review cause."""
    indexer = StringIndexer(inputCol="cause", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[c for c in CAUSE_FEATURES], outputCol="features")
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[indexer, assembler, forest])


def labelled_keys(review_notes: DataFrame, features: DataFrame) -> DataFrame:
    """Latest review cause per reviewed key, with its features."""
    latest = (review_notes.groupBy(F.col("matchkey").alias("key"))
              .agg(F.max_by("cause", F.struct("reviewed_at", "review_id")).alias("cause")))
    return latest.join(features, "key")


def split_by_key(df: DataFrame, test_share: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split by a hash of the key."""
    bucket = F.abs(F.xxhash64("key")) % 1000
    return df.where(bucket >= int(test_share * 1000)), df.where(bucket < int(test_share * 1000))


def predict_causes(model, features: DataFrame, report: DataFrame, review_notes: DataFrame) -> DataFrame:
    """Likely cause of each unreviewed mismatch, with the model's confidence."""
    reviewed = review_notes.select(F.col("matchkey").alias("Concat_Key")).distinct()
    pending = (report.where(F.col("Match_Status") == MISMATCH)
               .join(reviewed, "Concat_Key", "left_anti")
               .select("source_system", "Concat_Key", "entry_id"))
    scored = model.transform(features.join(pending.select(F.col("Concat_Key").alias("key")).distinct(), "key"))
    labels = model.stages[0].labels
    to_cause = IndexToString(inputCol="prediction", outputCol="predicted_cause", labels=labels)
    best = F.array_max(F.col("probability_array"))
    named = (to_cause.transform(scored.withColumn("probability_array",
                                                  vector_to_array(F.col("probability"))))
             .select(F.col("key").alias("Concat_Key"), "predicted_cause", best.alias("confidence")))
    return pending.join(named, "Concat_Key")


# -- header mapping suggestions -------------------------------------------------

def _trigrams(col: str) -> F.Column:
    padded = F.concat(F.lit("  "), F.col(col), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2),
                                        lambda i: F.substring(padded, i, 3)))


def header_mapping_suggestions(normalized_headers: DataFrame, mapped: DataFrame, spec_rows: DataFrame,
                               min_score: float = 0.5) -> DataFrame:
    """For each unmapped header spelling, the spec target whose spellings it most resembles.

    Similarity is the Jaccard overlap of character trigrams. Candidates come
    from an inverted index on trigrams (headers sharing at least one trigram),
    so no header is compared with every spelling. ``normalized_headers`` has
    ``file_id, source_system, normalized``; ``mapped`` has ``file_id, header,
    target_column`` for matched positions; ``spec_rows`` is the spec's header rows.
    """
    known = (mapped.select("source_system", F.lower(F.regexp_replace("header", r"^\s+|\s+$", "")).alias("spelling"),
                           "target_column")
             .unionByName(spec_rows.select(F.col("system_code").alias("source_system"),
                                           F.col("normalized").alias("spelling"), "target_column"))
             .distinct())
    mapped_spellings = known.select("source_system", F.col("spelling").alias("normalized"))
    unmapped = (normalized_headers.join(mapped_spellings, ["source_system", "normalized"], "left_anti")
                .groupBy("source_system", "normalized").agg(F.countDistinct("file_id").alias("files")))
    u = unmapped.select("source_system", "normalized", "files", _trigrams("normalized").alias("grams"))
    k = known.select("source_system", "spelling", "target_column", _trigrams("spelling").alias("kgrams"))
    shared = (u.select("source_system", "normalized", F.explode("grams").alias("g"))
              .join(k.select("source_system", "spelling", "target_column", F.explode("kgrams").alias("g")),
                    ["source_system", "g"])
              .groupBy("source_system", "normalized", "spelling", "target_column").agg(F.count("*").alias("common")))
    scored = (shared.join(u, ["source_system", "normalized"]).join(k, ["source_system", "spelling", "target_column"])
              .withColumn("score", F.col("common") / (F.size("grams") + F.size("kgrams") - F.col("common"))))
    best = (scored.groupBy("source_system", "normalized", "files")
            .agg(F.max_by(F.struct("target_column", "spelling"), F.struct("score", "spelling")).alias("b"),
                 F.max("score").alias("score")))
    return (unmapped.join(best.drop("files"), ["source_system", "normalized"], "left")
            .select("source_system", F.col("normalized").alias("header"), "files",
                    F.when(F.col("score") >= min_score, F.col("b.target_column")).alias("suggested_target"),
                    F.when(F.col("score") >= min_score, F.col("b.spelling")).alias("similar_to"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


# -- variance anomalies ---------------------------------------------------------

def variance_anomaly_scores(report: DataFrame, z_limit: float = 3.5) -> DataFrame:
    """Robust z-scores of each practice-month's charges variance against its own
    months and against the system's other practices in the same month.

    Median and median absolute deviation are used, so one bad month does not
    hide another. Medians and deviations are approximate percentiles per
    practice and per system and month, aggregated with mergeable sketches.

    The variance is a percentage of the exported charges. Where these are zero, it
    is one of the ledger amount: -100 if that is positive, 100 if it is negative,
    and 0 if the ledger has no charges either.
    """
    of_charges = (F.col("EngageDiffCharges") / F.col("MTDcharges") * 100).cast("double")
    of_ledger = F.signum(F.col("EngageDiffCharges").cast("double")) * 100
    rows = (report.where(F.col("has_ledger_row") & F.col("EngageDiffCharges").isNotNull())
            .select("source_system", "practice", "period", "entry_id",
                    F.when(F.col("MTDcharges") != 0, of_charges).otherwise(of_ledger).alias("signed_perc")))
    own = (rows.groupBy("source_system", "practice")
           .agg(F.percentile_approx("signed_perc", 0.5, 10000).alias("own_median")))

    def spread(center: DataFrame, keys: list[str], median: str, prefix: str) -> DataFrame:
        dev = F.abs(F.col("signed_perc") - F.col(median))
        return (rows.join(center, keys).groupBy(*keys)
                .agg(F.percentile_approx(dev, 0.5, 10000).alias(f"{prefix}_mad"),
                     F.avg(dev).alias(f"{prefix}_meanad")))

    own_spread = spread(own, ["source_system", "practice"], "own_median", "own")
    peer = (rows.groupBy("source_system", "period")
            .agg(F.percentile_approx("signed_perc", 0.5, 10000).alias("peer_median")))
    peer_spread = spread(peer, ["source_system", "period"], "peer_median", "peer")

    def z(median: str, prefix: str):
        # 1.4826 x MAD estimates the standard deviation; when more than half the
        # values are equal (MAD 0), 1.2533 x the mean absolute deviation does.
        scale = (F.when(F.col(f"{prefix}_mad") > 0, F.col(f"{prefix}_mad") * 1.4826)
                 .when(F.col(f"{prefix}_meanad") > 0, F.col(f"{prefix}_meanad") * 1.2533))
        return (F.col("signed_perc") - F.col(median)) / scale

    scored = (rows.join(own, ["source_system", "practice"]).join(own_spread, ["source_system", "practice"])
              .join(peer, ["source_system", "period"]).join(peer_spread, ["source_system", "period"])
              .withColumn("own_z", z("own_median", "own"))
              .withColumn("peer_z", z("peer_median", "peer")))
    score = F.greatest(F.abs(F.coalesce("own_z", F.lit(0.0))), F.abs(F.coalesce("peer_z", F.lit(0.0))))
    return scored.select("source_system", "practice", "period", "entry_id", "signed_perc", "own_z", "peer_z",
                         score.alias("score"), (score > z_limit).alias("flagged"))


# -- provider identities --------------------------------------------------------

# Honorifics and credentials dropped when comparing provider names.
PROVIDER_TITLES = ("dr", "mr", "mrs", "ms", "md", "do", "np", "pa", "rn", "dds", "dmd", "phd",
                   "pa-c", "fnp", "aprn", "jr", "sr")

# Titles that are also family names: dropped only behind a comma.
NAME_LIKE_TITLES = ("do", "pa")

def provider_identity_udf():
    """Pandas UDF: order-, case-, title- and accent-free key of a provider name.

    Built by a factory so the function ships with the task by value and needs
    only the standard library on the executors.
    """
    always = frozenset(PROVIDER_TITLES) - frozenset(NAME_LIKE_TITLES)
    behind_comma = frozenset(PROVIDER_TITLES)
    dotted = re.compile(r"\b(?:[a-z]\.){2,}")
    words = re.compile(r"[^\w\-']+")

    def identity(name):
        if name is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
        plain = dotted.sub(lambda m: m[0].replace(".", ""), plain.lower())  # m.d. reads as md
        kept = []
        for part, titles in zip(plain.split(",", 1), (always, behind_comma)):
            tokens = (t.strip("-'") for t in words.split(part))
            kept += [t for t in tokens if t and t not in titles]
        kept.sort()
        return " ".join(kept) or None

    def keys(names: pd.Series) -> pd.Series:
        return names.map(identity)

    return F.pandas_udf(keys, T.StringType())


def provider_name_normalization(detail: DataFrame) -> DataFrame:
    """One row per (system, provider spelling): its identity and the identity's usual spelling."""
    return _identities(detail.groupBy("source_system", "DBPracticeName").agg(F.count("*").alias("rows")))


def _identities(counted: DataFrame) -> DataFrame:
    """:func:`provider_name_normalization` from numbers of ``rows`` per system, spelling and whatever else."""
    # The spellings are few against the rows, and are read twice below.
    spellings = staged(counted.where(F.col("DBPracticeName").isNotNull())
                       .groupBy("source_system", F.col("DBPracticeName").alias("spelling"))
                       .agg(F.sum("rows").alias("rows")), "spellings")
    keyed = spellings.withColumn("provider_key", provider_identity_udf()(F.col("spelling")))
    usual = (keyed.groupBy("source_system", "provider_key")
             .agg(F.max_by("spelling", F.struct("rows", F.col("spelling"))).alias("canonical_name"),
                  F.count("*").alias("spellings")))
    return keyed.join(usual, ["source_system", "provider_key"], "left").select(
        "source_system", "spelling", "provider_key", "canonical_name", "spellings", "rows")


def provider_totals_by_identity(detail: DataFrame) -> DataFrame:
    """Charges per system, practice, period and provider identity (spellings merged)."""
    # One pass over the rows; spellings and totals both follow from these counts.
    counted = staged(detail.groupBy("source_system", "practice", "period", "DBPracticeName")
                     .agg(F.count("*").alias("rows"), F.sum("MTDcharges").alias("MTDcharges")), "provider-months")
    identities = _identities(counted).select(
        "source_system", F.col("spelling").alias("DBPracticeName"), "provider_key", "canonical_name")
    rows = counted.where(F.col("period").isNotNull()).join(identities, ["source_system", "DBPracticeName"], "left")
    return (rows.groupBy("source_system", "practice", "period", "provider_key")
            .agg(F.first("canonical_name", ignorenulls=True).alias("canonical_name"),
                 F.sum("rows").alias("rows"),
                 F.countDistinct("DBPracticeName").alias("spellings"),
                 F.coalesce(F.sum("MTDcharges"), F.lit(0)).cast("decimal(38,4)").alias("MTDcharges")))
