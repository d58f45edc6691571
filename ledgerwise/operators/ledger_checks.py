"""Checks of the ledger against itself and against the standardized summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.text import squash_key

LEDGER_AMOUNTS = ("engage_charges", "engage_payments", "engage_adjustments")


def duplicate_ledger_keys(ledger_entries: DataFrame) -> DataFrame:
    """Non-null keys held by two or more ledger lines."""
    amounts = F.struct(*LEDGER_AMOUNTS)
    return (ledger_entries.where(F.col("matchkey").isNotNull())
            .groupBy("matchkey")
            .agg(F.count("*").alias("n_rows"),
                 F.sort_array(F.collect_list("entry_id")).alias("entry_ids"),
                 (F.count_distinct(amounts) == 1).alias("same_amounts"))
            .where(F.col("n_rows") >= 2))


def ledger_latest_lines(ledger_entries: DataFrame) -> DataFrame:
    """Per non-null key, the latest loaded line (ties: greatest entry_id)."""
    line = F.struct("entry_id", *LEDGER_AMOUNTS, "loaded_at")
    return (ledger_entries.where(F.col("matchkey").isNotNull())
            .groupBy("matchkey")
            .agg(F.max_by(line, F.struct("loaded_at", "entry_id")).alias("latest"),
                 F.count("*").alias("n_loads"))
            .select("matchkey", "latest.*", "n_loads"))


def summary_key_counts(keyed: DataFrame) -> DataFrame:
    """Number of summary rows per ``Concat_Key`` (across reconcilable systems)."""
    return keyed.groupBy("Concat_Key").agg(F.count("*").alias("summary_rows"))


def ledger_validation(ledger_entries: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per ledger line: key multiplicity, blank amounts and summary rows it matches."""
    key_counts = (ledger_entries.groupBy("matchkey").agg(F.count("*").alias("key_count"))
                  .withColumnRenamed("matchkey", "_key"))
    with_counts = ledger_entries.join(key_counts, ledger_entries["matchkey"].eqNullSafe(F.col("_key")))
    blanks = sum(F.col(a).isNull().cast("int") for a in LEDGER_AMOUNTS)
    matched = summary_key_counts(keyed)
    return (with_counts.join(matched, with_counts["matchkey"] == matched["Concat_Key"], "left")
            .select("entry_id", "matchkey", "key_count", blanks.cast("int").alias("blank_measures"),
                    F.coalesce("summary_rows", F.lit(0)).cast("long").alias("summary_rows")))


def ledger_only_keys(ledger_entries: DataFrame, keyed: DataFrame) -> DataFrame:
    """Ledger lines no summary key reaches (null keys never match)."""
    keys = keyed.select(F.col("Concat_Key").alias("matchkey")).distinct()
    return (ledger_entries.join(keys, "matchkey", "left_anti")
            .select("entry_id", "matchkey", *LEDGER_AMOUNTS))


def near_miss_keys(ledger_entries: DataFrame, keyed: DataFrame) -> DataFrame:
    """Ledger keys that equal a summary key only after case folding and removing white space."""
    summary_keys = keyed.select("source_system", "Concat_Key",
                                squash_key(F.col("Concat_Key")).alias("_squashed"))
    ledger = (ledger_entries.where(F.col("matchkey").isNotNull())
              .select("entry_id", "matchkey", squash_key(F.col("matchkey")).alias("_squashed")))
    return (summary_keys.join(ledger, "_squashed")
            .where(F.col("Concat_Key") != F.col("matchkey"))
            .select("source_system", "Concat_Key", "entry_id", "matchkey"))


def upsert_ledger_lines(stored: DataFrame | None, loaded: DataFrame) -> DataFrame:
    """All known ledger lines with a key: how many their key has (``n_loads``), and whether each is its ``latest``.

    ``stored`` is an earlier result, or None. Lines it holds are skipped, and only
    keys with new lines are worked out again.
    """
    columns = ["matchkey", "entry_id", *LEDGER_AMOUNTS, "loaded_at"]
    fresh = loaded.where(F.col("matchkey").isNotNull()).select(*columns).distinct()
    if stored is not None:
        fresh = fresh.join(stored.select("entry_id"), "entry_id", "left_anti")
        keys = fresh.select("matchkey").distinct()
        fresh = stored.join(keys, "matchkey", "left_semi").select(*columns).unionByName(fresh.select(*columns))
    per_key = fresh.groupBy("matchkey").agg(F.count("*").alias("n_loads"), F.max(F.struct("loaded_at", "entry_id")).alias("_last"))
    marked = fresh.join(per_key, "matchkey").select(*columns, "n_loads", (F.col("entry_id") == F.col("_last.entry_id")).alias("latest"))
    return marked if stored is None else stored.join(keys, "matchkey", "left_anti").select(*marked.columns).unionByName(marked)


def ledger_history(lines: DataFrame) -> DataFrame:
    """Each loaded ledger line with the line of the same key that it replaced.

    Lines of a key follow each other by ``(loaded_at, line_id)``. ``restated``
    tells whether an amount differs from the replaced line's (null for a first
    line); ``replaced_at`` is when the next line was loaded, null for the latest.
    Lines without a key are left out.
    """
    order = Window.partitionBy("matchkey").orderBy("loaded_at", "line_id")
    before = {f"prev_{a.removeprefix('engage_')}": F.lag(a).over(order) for a in LEDGER_AMOUNTS}
    same = F.lit(True)
    for amount in LEDGER_AMOUNTS:
        same = same & F.col(amount).eqNullSafe(F.col(f"prev_{amount.removeprefix('engage_')}"))
    return (lines.where(F.col("matchkey").isNotNull())
            .select("line_id", "matchkey", "loaded_at", F.row_number().over(order).cast("long").alias("load_no"),
                    *LEDGER_AMOUNTS, F.lag("line_id").over(order).alias("prev_line_id"),
                    *[c.alias(n) for n, c in before.items()], F.lead("loaded_at").over(order).alias("replaced_at"))
            .withColumn("restated", F.when(F.col("load_no") > 1, ~same))
            .select("line_id", "matchkey", "loaded_at", "load_no", *LEDGER_AMOUNTS, "prev_line_id", *before,
                    "restated", "replaced_at"))


def extend_ledger_history(stored: DataFrame | None, loaded: DataFrame) -> DataFrame:
    """Add loaded lines to a stored :func:`ledger_history`, closing the lines they replace.

    Lines already stored are skipped, and only keys with new lines are rebuilt,
    so loads may come in any order and more than once.
    """
    if stored is None:
        return ledger_history(loaded)
    fresh = loaded.where(F.col("matchkey").isNotNull()).join(stored.select("line_id"), "line_id", "left_anti")
    fresh = fresh.select("line_id", "matchkey", "loaded_at", *LEDGER_AMOUNTS)
    keys = fresh.select("matchkey").distinct()
    reopened = stored.join(keys, "matchkey", "left_semi").select(*fresh.columns)
    return stored.join(keys, "matchkey", "left_anti").select(*stored.columns).unionByName(ledger_history(reopened.unionByName(fresh)))
