"""Written outputs: round trips, replacement rules and workbook delivery."""

from __future__ import annotations

import re
import tempfile
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise.sinks.outputs import OutputArea, read_staged, stage_summaries
from ledgerwise.sinks.workbooks import export_workbooks


def test_new_versions_replace_earlier_ones(spark):
    root = tempfile.mkdtemp(prefix="area-")
    df = spark.createDataFrame([("0071", "NA", float("inf"))], "practice string, note string, p double")
    area = OutputArea(spark, root)
    area.write(df, "t")
    back = area.read("t").first()
    assert (back["practice"], back["note"], back["p"]) == ("0071", "NA", float("inf"))
    area.write(df.union(df), "t")
    assert area.read("t").count() == 2
    later = OutputArea(spark, root)
    assert later.read("t").count() == 2 and later.read("other") is None
    later.write(df, "t")
    assert later.read("t").count() == OutputArea(spark, root).read("t").count() == 1


def test_restaging_replaces_one_system(spark):
    area = OutputArea(spark, tempfile.mkdtemp(prefix="stage-"))
    systems = spark.createDataFrame([("sys_a", "a_summary"), ("sys_b", "b_summary")],
                                    "system_code string, staging_name string")
    rows = spark.createDataFrame([("sys_a", "P", 1), ("sys_b", "Q", 2)], "source_system string, practice string, n int")
    stage_summaries(area, rows, systems)
    area = OutputArea(spark, area.root)  # a later run
    stage_summaries(area, spark.createDataFrame([("sys_b", "R", 3)], rows.schema), systems)
    stage_summaries(area, rows.limit(0), systems)
    assert [r["practice"] for r in read_staged(area, "a_summary").collect()] == ["P"]
    assert [r["practice"] for r in read_staged(area, "b_summary").collect()] == ["R"]
    assert read_staged(area, "c_summary") is None


def test_workbooks_split_sheets(spark):
    out = tempfile.mkdtemp(prefix="wb-")
    # Made-up report rows, with an infinite percentage and a null.
    rows = [("sys_a", f"P{i}", "2024-03", Decimal(i), float("inf") if i == 2 else 1.5, None) for i in range(5)]
    rows.append(("sys_b", "Q & Co", "2024-03", Decimal(7), 0.0, True))
    report = spark.createDataFrame(rows, "source_system string, practice string, period string, "
                                         "MTDcharges decimal(38,4), perc double, flag boolean")
    manifest = sorted((r["source_system"], r["sheet_no"], r["data_rows"])
                      for r in export_workbooks(report, ["practice"], out, sheet_rows=2).collect())
    assert manifest == [("sys_a", 1, 2), ("sys_a", 2, 2), ("sys_a", 3, 1), ("sys_b", 1, 1)]
    with zipfile.ZipFile(f"{out}/sys_a.xlsx") as z:
        sheets = [n for n in z.namelist() if n.startswith("xl/worksheets/")]
        assert len(sheets) == 3
        first = z.read("xl/worksheets/sheet1.xml").decode()
        second = z.read("xl/worksheets/sheet2.xml").decode()
    assert len(re.findall("<row ", first)) == 3 and "P0" in first and "P1" in first
    assert "<t>inf</t>" in second
    with zipfile.ZipFile(f"{out}/sys_b.xlsx") as z:
        assert "Q &amp; Co" in z.read("xl/worksheets/sheet1.xml").decode()
