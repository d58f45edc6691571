"""Standardized detail rows: one typed row per source row of a current file.

The plan is one join of the sheet-1 rows with the per-file layouts (broadcast
while that table is measured to be small), a projection that picks and parses only the
mapped cells, and a de-duplication on ``(file_id, row_no)``. Parsing happens
before the de-duplication shuffle, so the shuffle carries typed, narrow rows
instead of whole cell lists with long notes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import TOTAL_TYPE, amount_from_text
from ledgerwise.functions.periods import clean_period_text, date_of_period, period_label
from ledgerwise.functions.text import is_blank, strip_ws
from ledgerwise.spec import MEASURE_COLUMNS, MEASURE_TARGETS, PROVIDER_TARGET

DETAIL_COLUMNS = (["file_id", "row_no", "source_system", "practice", "period"]
                  + [MEASURE_COLUMNS[t] for t in MEASURE_TARGETS] + [PROVIDER_TARGET])

# What all rows of a file share.
FILE_FACTS = ["source_system", "practice", "file_path", "spark_pattern", "period_is_month"]

# Cells that a job may need as they were written.
TEXTS = ("raw_period", PROVIDER_TARGET)


def _cell(pos_col: str) -> Column:
    return F.try_element_at(F.col("cells"), F.col(pos_col))


def passes_not_empty(cells: Column | None = None) -> Column:
    """Row check for the spec's not-empty headers (absent header: row dropped)."""
    cells = F.col("cells") if cells is None else cells
    return ~F.col("ne_missing") & F.forall(
        "ne_positions", lambda p: ~is_blank(F.try_element_at(cells, p)))


def layout_rows(layouts: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Sheet-1 rows of current readable files joined with their layout.

    ``layouts`` should be a written table: Spark then knows its size and
    broadcasts it only while it is small.
    """
    rows = export_rows.where(F.col("sheet_no") == 1).select("file_id", "row_no", "cells")
    return rows.join(layouts.where(F.col("readable")), "file_id")


def other_cells() -> Column:
    """Cells under headers that no spec row of the system names, as ``(header, cell)`` pairs.

    Over rows joined with their layout. Headers are normalized; the leftmost of equal ones counts.
    """
    headers = F.col("normalized_headers")
    unnamed = lambda i: ((F.array_position(headers, F.element_at(headers, i)) == i)
                         & ~F.exists("spec_rows", lambda s: s["normalized"] == F.element_at(headers, i)))
    positions = F.filter(F.sequence(F.lit(1), F.size(headers)), unnamed)
    pairs = F.transform(positions, lambda i: F.struct(F.element_at(headers, i).alias("header"), F.try_element_at(F.col("cells"), i).alias("cell")))
    return F.when(F.size(headers) > 0, pairs).otherwise(F.array().cast("array<struct<header: string, cell: string>>"))


def standardize_source_rows(layouts: DataFrame, export_rows: DataFrame, texts: Sequence[str] = TEXTS, **others: Column) -> DataFrame:
    """Typed rows of all current files, whole-row repeats once, with quality flags.

    ``texts`` names the cells wanted as written, of :data:`TEXTS`; ``others`` names
    further columns over a row joined with its layout.

    Besides :data:`DETAIL_COLUMNS` the result carries ``kept`` (the row passes
    the spec's not-empty conditions), ``bad_amounts`` (non-blank measure cells
    that do not parse), ``file_path``, ``period_date`` (the parsed date, for
    calendar order), ``file_no`` (the file's place by path within its practice),
    ``raw_period`` and ``period_is_month``. One pass over the
    rows serves the detail table, the summary and the file audit.

    Copies of a row are equal cell for cell. They are found by their place and a
    digest of the mapped cells, in a hash aggregate with map-side combining. Cells
    are parsed before it, so it holds and shuffles numbers instead of texts, and
    of these only the ones a job uses. Texts are part of the key, so a job that
    needs none should ask for none. What all rows of a file share, such as its
    path, is joined again afterwards. The cleaned texts get their own projection,
    so each is evaluated once per row.
    """
    joined = layout_rows(layouts, export_rows)
    measure_cols = [MEASURE_COLUMNS[t] for t in MEASURE_TARGETS]
    place = F.xxhash64("file_path").alias("_place")
    raw = joined.select(
        "file_id", "row_no", place, "period_is_month", passes_not_empty().alias("kept"), _cell("pos_period").alias("raw_period"),
        *[_cell(f"pos_{t}").alias(f"_raw_{MEASURE_COLUMNS[t]}") for t in MEASURE_TARGETS],
        _cell(f"pos_{PROVIDER_TARGET}").alias(PROVIDER_TARGET), *[c.alias(name) for name, c in others.items()])
    cells = [*TEXTS, *[f"_raw_{c}" for c in measure_cols]]
    key = ["file_id", "row_no", "_place", "kept", *texts, *others]
    cleaned = raw.select(
        *key, F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in cells]).alias("_record"),
        clean_period_text(F.col("raw_period"), F.col("period_is_month")).alias("_ptext"),
        *[strip_ws(F.col(f"_raw_{c}")).alias(f"_txt_{c}") for c in measure_cols])
    typed = cleaned.select(
        *key, "_record", date_of_period(F.col("_ptext")).alias("period_date"),
        *[amount_from_text(F.col(f"_txt_{c}")).alias(c) for c in measure_cols],
        *[(F.col(f"_txt_{c}") != "").alias(f"_filled_{c}") for c in measure_cols])
    bad = sum([F.coalesce(F.col(f"_filled_{c}") & F.col(c).isNull(), F.lit(False)).cast("int") for c in measure_cols], F.lit(0))
    once = typed.select(*key, "_record", "period_date", *measure_cols, bad.alias("bad_amounts")).groupBy(*key, "_record").agg(
        *[F.max(c).alias(c) for c in ["period_date", *measure_cols, "bad_amounts"]])
    files = (layouts.where("readable").select("file_id", place, *FILE_FACTS).distinct()
             .withColumn("file_no", F.dense_rank().over(Window.partitionBy("source_system", "practice").orderBy("file_path"))))
    return once.join(files, ["file_id", "_place"]).select(
        "file_id", "row_no", "source_system", "practice", "file_path", "file_no", *[t for t in texts if t == "raw_period"], "period_is_month",
        "kept", "period_date", period_label(F.col("period_date"), F.col("spark_pattern")).alias("period"),
        *[F.col(c).cast(TOTAL_TYPE).alias(c) for c in measure_cols], *[t for t in texts if t != "raw_period"], "bad_amounts", *others)


def standardize_detail(layouts: DataFrame, export_rows: DataFrame,
                       apply_not_empty: bool = True) -> DataFrame:
    """Standardized detail rows (see :func:`standardize_source_rows`).

    With ``apply_not_empty`` (the default) rows failing the spec's not-empty
    conditions are left out.
    """
    rows = standardize_source_rows(layouts, export_rows)
    return rows.where(F.col("kept")) if apply_not_empty else rows


def file_quality(source_rows: DataFrame) -> DataFrame:
    """Per file: distinct rows read, rows without a period label, unreadable amount cells."""
    return (source_rows.groupBy("file_id")
            .agg(F.count("*").alias("rows_read"),
                 F.count(F.when(F.col("period").isNull(), 1)).alias("bad_periods"),
                 F.sum("bad_amounts").cast("long").alias("bad_amounts")))


def detail_report(detail: DataFrame) -> DataFrame:
    """The detail rows with the standardized columns only."""
    return detail.select(*DETAIL_COLUMNS)


def filter_not_empty_counts(layouts: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Per system: current source rows, and rows the not-empty conditions drop."""
    rows = (layout_rows(layouts, export_rows)
            .select("source_system", "file_id", "row_no", (~passes_not_empty()).alias("dropped"))
            .dropDuplicates(["file_id", "row_no"]))
    return (rows.groupBy("source_system")
            .agg(F.count("*").alias("rows_in"),
                 F.count(F.when(F.col("dropped"), 1)).alias("rows_dropped")))
