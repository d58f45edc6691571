"""Clusters of practice-name spellings, and ledger keys repaired through them.

Names are compared in a normal form: Unicode NFC, lower case, white space runs
made one space, trimmed. Two names link when their forms are equal or one edit
(insert, delete or replace a character) apart; clusters are the connected
components of these links.

Candidate links are generated exactly, without comparing all pairs:

* *replace*: two different forms of equal length that differ only at position
  ``i`` share the key ``(form without character i, i)``. Every group of forms
  sharing a key is pairwise one edit apart, so each member is linked to the
  group's smallest form (a star, linear in the group size).
* *insert/delete*: form ``a`` with character ``i`` removed equals form ``b``;
  found by joining the deletion keys with the forms themselves.

A chain of links of any length is one cluster.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.periods import MONTH_NAMES
from ledgerwise.operators.components import connected_components
from ledgerwise.session import staged

# A ledger key ends in a month label: ``_YYYY-MM`` or ``_MonthName_YYYY``.
_MONTH_ALTERNATIVES = "|".join(n.capitalize() for n in MONTH_NAMES)
KEY_PATTERN = rf"^(.*)_([0-9]{{4}}-[0-9]{{2}}|(?:{_MONTH_ALTERNATIVES})_[0-9]{{4}})$"


def name_form_udf():
    """Pandas UDF: comparable form of a name (NFC, lower case, single spaces, trimmed).

    Built by a factory so the function ships with the task by value and needs
    only the standard library on the executors.
    """
    spaces = re.compile(r"\s+")

    def forms(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else
                         spaces.sub(" ", unicodedata.normalize("NFC", s).lower()).strip())

    return F.pandas_udf(forms, T.StringType())


def key_practice(matchkey: Column) -> Column:
    """The practice part of a ledger key, or null when the key has no month label."""
    return F.when(matchkey.rlike(KEY_PATTERN), F.regexp_extract(matchkey, KEY_PATTERN, 1))


def key_label(matchkey: Column) -> Column:
    """The month label part of a ledger key, or null."""
    return F.when(matchkey.rlike(KEY_PATTERN), F.regexp_extract(matchkey, KEY_PATTERN, 2))


def _deletions(forms: DataFrame) -> DataFrame:
    """Each form with each single character removed: (form, pos, key)."""
    pos = F.explode(F.sequence(F.lit(1), F.length("form")))
    return (forms.where(F.length("form") > 0)
            .select("form", pos.alias("pos"))
            .select("form", "pos",
                    F.concat(F.expr("substring(form, 1, pos - 1)"),
                             F.expr("substring(form, pos + 1)")).alias("key")))


def one_edit_links(forms: DataFrame) -> DataFrame:
    """Undirected links (a, b) between distinct forms one edit apart."""
    deletions = _deletions(forms)
    star_min = deletions.groupBy("key", "pos").agg(F.min("form").alias("hub"))
    replace = (deletions.join(star_min, ["key", "pos"])
               .where(F.col("form") != F.col("hub"))
               .select(F.col("form").alias("a"), F.col("hub").alias("b")))
    insert_delete = (deletions.join(forms.select(F.col("form").alias("key")), "key")
                     .select(F.col("form").alias("a"), F.col("key").alias("b")))
    return replace.unionByName(insert_delete).distinct()


def practice_name_clusters(practice_names: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """One row per distinct name with the smallest name of its cluster.

    ``practice_names`` has a ``practice`` column (folder names); ledger keys
    contribute the practice part before their month label.
    """
    from_ledger = (ledger_entries.select(key_practice(F.col("matchkey")).alias("name"))
                   .where(F.col("name").isNotNull()))
    names = staged(practice_names.select(F.col("practice").alias("name"))
                   .unionByName(from_ledger).distinct()
                   .withColumn("form", name_form_udf()(F.col("name"))), "names")
    linked = connected_components(one_edit_links(names.select("form").distinct()))
    with_label = (names.join(linked.withColumnRenamed("node", "form"), "form", "left")
                  .withColumn("label", F.coalesce("component", "form")))
    smallest = with_label.groupBy("label").agg(F.min("name").alias("cluster"))
    return with_label.join(smallest, "label").select("name", "cluster")


def ledger_key_repair(ledger_entries: DataFrame, keyed: DataFrame, clusters: DataFrame) -> DataFrame:
    """Candidate repaired keys for ledger lines that match no summary key."""
    unmatched = (ledger_entries.join(keyed.select(F.col("Concat_Key").alias("matchkey")).distinct(),
                                     "matchkey", "left_anti")
                 .select("entry_id", "matchkey", key_practice(F.col("matchkey")).alias("name"),
                         key_label(F.col("matchkey")).alias("label"))
                 .where(F.col("name").isNotNull()))
    ledger_side = unmatched.join(clusters, "name")
    summary_side = (keyed.select("source_system", "practice", F.col("period").alias("label"),
                                 F.col("Concat_Key").alias("repaired_key"))
                    .join(clusters.withColumnRenamed("name", "practice"), "practice"))
    return (ledger_side.join(summary_side, ["cluster", "label"])
            .select("entry_id", "matchkey", "source_system", "repaired_key").distinct())
