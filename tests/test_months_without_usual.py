"""Practices too new to have a usual number of rows, whatever way Spark joins them."""

from __future__ import annotations

import datetime

import pytest

from ledgerwise.operators.completeness import partial_exports


@pytest.mark.parametrize("broadcast", ["-1", "10485760"])
def test_a_practice_with_one_month_has_no_usual(spark, broadcast):
    day = datetime.date(2024, 1, 5)
    sizes = {("Old", f"2024-{m:02d}"): 20 for m in range(1, 8)} | {("Old", "2024-08"): 4, ("New", "2024-08"): 1}
    rows = [(True, "sys_a", practice, period, n, f"{practice}/{period}", day)
            for n, ((practice, period), size) in enumerate(sizes.items()) for _ in range(size)]
    source = spark.createDataFrame(rows, "kept boolean, source_system string, practice string, period string, file_id long, "
                                         "file_path string, period_date date")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = partial_exports(source).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [(r["practice"], r["period"], r["usual_rows"]) for r in found] == [("Old", "2024-08", 20.0)]
