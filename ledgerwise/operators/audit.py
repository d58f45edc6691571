"""Audits: what was read, what was set aside, and which cells could not be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.periods import clean_period_text, form_of_period, period_pieces


def file_audit(current: DataFrame, header_audit: DataFrame, quality: DataFrame) -> DataFrame:
    """One row per current eligible file: read or quarantined, rows, missing headers, bad cells."""
    missing = header_audit.select("file_id", "missing_headers")
    zero = F.lit(0).cast("long")
    return (current.join(missing, "file_id", "left").join(quality, "file_id", "left")
            .select("file_id", "file_path", "source_system", "practice",
                    F.when(F.col("readable"), F.lit("read")).otherwise(F.lit("quarantined")).alias("status"),
                    F.coalesce("rows_read", zero).alias("rows_read"),
                    F.when(F.col("readable"), F.col("missing_headers")).alias("missing_headers"),
                    F.coalesce("bad_periods", zero).alias("bad_periods"),
                    F.coalesce("bad_amounts", zero).alias("bad_amounts")))


def data_quality_by_system(systems: DataFrame, audit: DataFrame, current: DataFrame) -> DataFrame:
    """Per configured system: files read and quarantined, rows, unusable cells, replaced deliveries."""
    per_system = (audit.groupBy("source_system")
                  .agg(F.count(F.when(F.col("status") == "read", 1)).alias("files_read"),
                       F.count(F.when(F.col("status") == "quarantined", 1)).alias("files_quarantined"),
                       F.sum("rows_read").alias("rows_read"),
                       F.sum("bad_periods").alias("rows_no_period"),
                       F.sum("bad_amounts").alias("bad_amounts")))
    replaced = current.groupBy("source_system").agg(F.sum("replaced").alias("replaced_deliveries"))
    zero = F.lit(0).cast("long")
    cols = ["files_read", "files_quarantined", "rows_read", "rows_no_period", "bad_amounts",
            "replaced_deliveries"]
    return (systems.select(F.col("system_code").alias("source_system"))
            .join(per_system, "source_system", "left")
            .join(replaced, "source_system", "left")
            .select("source_system", *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in cols]))


def period_format_inventory(rows_with_layouts: DataFrame) -> DataFrame:
    """Per system, how many current source rows write their period in each shape."""
    rows = rows_with_layouts
    raw = rows.select("file_id", "row_no", "source_system",
                      F.try_element_at(F.col("cells"), F.col("pos_period")).alias("_raw"), "period_is_month")
    text = raw.select("*", clean_period_text(F.col("_raw"), F.col("period_is_month")).alias("_text"))
    pieces = text.select("*", period_pieces(F.col("_text")).alias("_pieces"))
    return (pieces.select("file_id", "row_no", "source_system",
                          form_of_period(F.col("_raw"), F.col("_text"), F.col("_pieces")).alias("form"))
            .distinct()
            .groupBy("source_system", "form")
            .agg(F.count("*").alias("rows")))
