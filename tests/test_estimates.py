"""Estimates stay within their stated error against exact counts."""

from __future__ import annotations

import numpy as np

from frames import duck_query
from ledgerwise.plans import billing_sql as S
from ledgerwise.plans import jobs


def test_distinct_practices(spark, small_dir):
    exact = duck_query(small_dir, S.EXACT_DISTINCT_PRACTICES_SQL).set_index(["source_system", "period"])
    approx = {(r["source_system"], r["period"]): r["practices"]
              for r in jobs.approx_distinct_practices(spark, small_dir).collect()}
    assert set(approx) == set(exact.index)
    for key, n in exact["practices"].items():
        assert approx[key] == n if n < 100 else abs(approx[key] - n) <= 0.05 * n


def test_variance_quantiles(spark, small_dir):
    report = duck_query(small_dir, S.TOLERANCE_RECONCILIATION_SQL)
    got = {r["source_system"]: r for r in jobs.approx_variance_quantiles(spark, small_dir).collect()}
    for system, rows in report.groupby("source_system"):
        values = np.sort(np.abs(rows["EngageDiffCharges_Perc"].dropna().to_numpy()))
        values = values[np.isfinite(values)]
        if len(values) == 0:
            continue
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            low = np.quantile(values, max(q - 0.01, 0), method="inverted_cdf")
            high = np.quantile(values, min(q + 0.01, 1), method="inverted_cdf")
            assert low <= got[system][name] <= high


def test_heavy_practices(spark, small_dir):
    shares = duck_query(small_dir, S.EXACT_PRACTICE_ROWS_SQL).set_index("practice")
    total = shares["n"].sum()
    listed = {r["practice"]: r["approx_rows"] for r in jobs.approx_heavy_practices(spark, small_dir).collect()}
    for practice, row in shares.iterrows():
        if row["share"] >= 0.05:
            assert practice in listed
        if row["share"] < 0.04:
            assert practice not in listed
        if practice in listed:
            assert abs(listed[practice] - row["n"]) <= 0.01 * total
