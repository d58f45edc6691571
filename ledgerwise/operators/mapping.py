"""Matching file headers to the spec.

A file header feeds a spec row of its system when both normalize alike
(surrounding white space removed, lower case). Each file carries its whole
header row, and each system's spec is a short list, so matching happens inside
the file row: the spec rows of the file's system are attached by a join with
the (configuration-sized) spec table, and ``array_position`` finds the leftmost
matching header of each spec row. No header is exploded, shuffled or joined
back, so the per-file work stays narrow however many files there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import normalize_header
from ledgerwise.spec import MEASURE_TARGETS, PERIOD_TARGETS, PROVIDER_TARGET, Spec

LAYOUT_TARGETS = list(MEASURE_TARGETS) + list(PERIOD_TARGETS) + [PROVIDER_TARGET]


def spec_rows_by_system(spec: Spec) -> DataFrame:
    """One row per system with its header rows in spec order (configuration-sized)."""
    row = F.struct("map_order", "normalized", "source_header", "target_column", "not_empty")
    return (spec.header_rows()
            .groupBy(F.col("system_code").alias("source_system"))
            .agg(F.sort_array(F.collect_list(row)).alias("spec_rows")))


def with_spec_matches(current: DataFrame, spec: Spec) -> DataFrame:
    """Readable current files with ``normalized_headers`` and ``spec_matches``.

    ``spec_matches`` lists the system's spec rows in spec order, each with
    ``col_no``: the leftmost header position that matches it, 0 when none does.
    """
    rows = spec_rows_by_system(spec)
    files = (current.where(F.col("readable"))
             .join(F.broadcast(rows), "source_system", "left")
             .withColumn("spec_rows", F.coalesce("spec_rows", F.array()))
             .withColumn("normalized_headers", F.transform("headers", normalize_header)))
    return files.withColumn("spec_matches", F.transform(
        "spec_rows",
        lambda s: F.struct(s["map_order"].alias("map_order"), s["source_header"].alias("source_header"),
                           s["target_column"].alias("target_column"), s["not_empty"].alias("not_empty"),
                           F.array_position(F.col("normalized_headers"), s["normalized"]).cast("int")
                           .alias("col_no"))))


def _found(m: Column) -> Column:
    return m["col_no"] > 0


def _feeds(target: str):
    """Predicate over spec matches: found in the file and feeding ``target``."""
    return lambda m: _found(m) & (m["target_column"] == F.lit(target))


def normalize_headers(current: DataFrame) -> DataFrame:
    """Each header position of each current readable file, as written and normalized."""
    return (current.where(F.col("readable"))
            .select("file_id", F.posexplode("headers").alias("pos", "header"))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("col_no"), "header",
                    normalize_header(F.col("header")).alias("normalized")))


def header_collisions(current: DataFrame) -> DataFrame:
    """Header positions whose normalized form repeats an earlier one of the same file."""
    files = (current.where(F.col("readable"))
             .withColumn("normalized_headers", F.transform("headers", normalize_header)))
    return (files.select("file_id", "normalized_headers", F.posexplode("headers").alias("pos", "header"))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("col_no"), "header",
                    F.array_position("normalized_headers", normalize_header(F.col("header")))
                    .cast("int").alias("first_col_no"))
            .where(F.col("first_col_no") < F.col("col_no")))


def map_columns(current: DataFrame, spec: Spec) -> DataFrame:
    """One row per header position that feeds a spec row, with that row's target."""
    matched = with_spec_matches(current, spec)
    return (matched.select("file_id", "headers", F.explode(F.filter("spec_matches", _found)).alias("m"))
            .select("file_id", F.col("m.col_no").alias("col_no"),
                    F.element_at("headers", F.col("m.col_no")).alias("header"),
                    F.col("m.target_column").alias("target_column"),
                    F.col("m.map_order").alias("map_order")))


def audit_headers(current: DataFrame, spec: Spec) -> DataFrame:
    """Per current readable file: headers as written and spec headers it lacks."""
    matched = with_spec_matches(current, spec)
    missing = F.transform(F.filter("spec_matches", lambda m: ~_found(m)), lambda m: m["source_header"])
    return matched.select("file_id", "file_path", F.col("headers").alias("detected_headers"),
                          missing.alias("missing_headers"))


def file_layouts(current: DataFrame, spec: Spec) -> DataFrame:
    """One row per current readable file: where each standard target's cell sits.

    Columns: the file's own columns; ``pos_<target>`` for each measure, period
    and provider target (null when no header feeds it); the system's period
    facts; and the not-empty checks (``ne_missing`` when some not-empty header
    is absent from the file, else ``ne_positions`` to test per row).
    When two spec rows of a system feed one target, the first in spec order wins.
    """
    matched = with_spec_matches(current, spec)
    positions = {
        f"pos_{t}": F.try_element_at(
            F.filter("spec_matches", _feeds(t)),
            F.lit(1)).getField("col_no")
        for t in LAYOUT_TARGETS
    }
    not_empty = F.filter("spec_matches", lambda m: m["not_empty"])
    systems = spec.systems().select(F.col("system_code").alias("source_system"),
                                    "period_column", "spark_pattern", "named_targets",
                                    "has_aggregates", "reconcilable")
    layout = (matched.withColumns(positions)
              .withColumn("ne_missing", F.exists(not_empty, lambda m: ~_found(m)))
              .withColumn("ne_positions", F.transform(not_empty, lambda m: m["col_no"]))
              .join(systems, "source_system"))
    period_pos = (F.when(F.col("period_column") == PERIOD_TARGETS[0], F.col(f"pos_{PERIOD_TARGETS[0]}"))
                  .when(F.col("period_column") == PERIOD_TARGETS[1], F.col(f"pos_{PERIOD_TARGETS[1]}")))
    return (layout
            .withColumn("pos_period", period_pos)
            .withColumn("period_is_month", F.coalesce(F.col("period_column") == F.lit(PERIOD_TARGETS[1]),
                                                      F.lit(False))))
