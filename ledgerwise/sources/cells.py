"""Decoded rows of current files as header-to-text maps.

``export_rows`` holds each data row of a decoded file as a list of cell texts,
aligned by position with the file's header row. Here each row of the first
sheet becomes a map from normalized header to cell text, so files whose
columns come in different orders line up by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import normalize_header

WORKBOOK_EXTENSIONS = ("xlsx",)
DELIMITED_EXTENSIONS = ("csv", "tsv")


def first_occurrences(current: DataFrame) -> DataFrame:
    """Per readable file: normalized headers and the positions that are used.

    When two headers normalize alike, the leftmost is used.
    """
    norm = F.transform("headers", normalize_header)
    used = F.filter(F.sequence(F.lit(1), F.size("headers")),
                    lambda i: F.array_position(F.col("normalized_headers"), F.element_at("normalized_headers", i)) == i)
    return (current.where(F.col("readable") & (F.size("headers") > 0))
            .withColumn("normalized_headers", norm)
            .withColumn("used_positions", used))


def row_cells(current: DataFrame, export_rows: DataFrame, extensions: tuple[str, ...] | None = None) -> DataFrame:
    """Header-to-text maps for sheet-1 rows of current files, of these extensions if given.

    Rows of other files are left out before whole-row repeats are removed.
    """
    if extensions is not None:
        current = current.where(F.col("extension").isin(*extensions))
    files = first_occurrences(current).select("file_id", "normalized_headers", "used_positions")
    keys = F.transform("used_positions", lambda i: F.element_at("normalized_headers", i))
    values = F.transform("used_positions", lambda i: F.try_element_at(F.col("cells"), i))
    rows = (export_rows.where(F.col("sheet_no") == 1).select("file_id", "row_no", "cells")
            .join(files.select("file_id"), "file_id", "left_semi").dropDuplicates(["file_id", "row_no"]))
    return rows.join(files, "file_id").select("file_id", "row_no", F.map_from_arrays(keys, values).alias("cells"))


def first_sheet_cells(current: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Rows of current workbooks (``.xlsx``) as header-to-text maps."""
    return row_cells(current, export_rows, WORKBOOK_EXTENSIONS)


def read_delimited_rows(current: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Rows of current CSV and TSV exports as header-to-text maps."""
    return row_cells(current, export_rows, DELIMITED_EXTENSIONS)
