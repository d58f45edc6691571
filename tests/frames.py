"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

BILLING_TABLES = ("source_systems", "header_maps", "export_files", "export_rows",
                  "ledger_entries", "ledger_loads", "review_notes", "lineitem", "supplier")


def duck_query(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL over views named after the Parquet tables of a folder."""
    con = duckdb.connect()
    for name in BILLING_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row: tuple):
    # Floats are left out of the sort key so rounding noise cannot reorder rows.
    return repr(tuple(None if isinstance(x, float) else x for x in row)), repr(
        tuple(round(x, 4) if isinstance(x, float) and math.isfinite(x) else x for x in row))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=_sort_key)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Both results hold the same rows (order ignored, floats compared with tolerance)."""
    columns = columns or spark_df.columns
    left = spark_rows(spark_df, columns)
    right = rows_of(duck_pdf, columns)
    same = len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))
    if not same:
        only_left = [r for r in left if not any(_close(r, x) for x in right)][:5]
        only_right = [r for r in right if not any(_close(r, x) for x in left)][:5]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; spark only: {only_left}; "
                             f"sql only: {only_right}")
