"""The combined output in which systems without aggregates keep their rows; outputs that outlive their session."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck_query, spark_rows
from ledgerwise.operators.standardize import DETAIL_COLUMNS
from ledgerwise.operators.summarize import SUMMARY_COLUMNS
from ledgerwise.plans import delivery
from ledgerwise.plans.billing_sql import STANDARDIZED_DETAIL_ROWS_SQL, STANDARDIZED_SUMMARY_SQL

WITH_AGGREGATES = "source_system IN (SELECT system_code FROM header_maps WHERE aggregate IS NOT NULL)"

OTHER_CELLS_SQL = """
WITH named AS (SELECT system_code, list(lower(regexp_replace(source_header, '^\\s+|\\s+$', '', 'g'))) AS headers FROM header_maps GROUP BY ALL),
cells AS (
  SELECT DISTINCT r.file_id, r.row_no, i AS col_no, lower(regexp_replace(f.headers[i], '^\\s+|\\s+$', '', 'g')) AS header, r.cells[i] AS cell, n.headers
  FROM export_rows r JOIN export_files f USING (file_id)
  JOIN named n ON n.system_code = split_part(f.file_path, '/', 5), range(1, len(f.headers) + 1) t(i) WHERE r.sheet_no = 1)
SELECT file_id, row_no, header, arg_min(struct_pack(c := cell), col_no).c AS cell FROM cells WHERE NOT list_contains(headers, header) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_single_rows_keep_their_other_cells(spark, request, folder):
    tables = request.getfixturevalue(folder)
    combined = delivery.combine_with_pass_through(spark, tables)
    assert_same_rows(combined.where("file_id is null").select(*SUMMARY_COLUMNS),
                     duck_query(tables, f"SELECT * FROM ({STANDARDIZED_SUMMARY_SQL}) WHERE {WITH_AGGREGATES}"))
    singles = combined.where("file_id is not null")
    assert_same_rows(singles.select(*DETAIL_COLUMNS), duck_query(tables, f"SELECT * FROM ({STANDARDIZED_DETAIL_ROWS_SQL}) WHERE NOT {WITH_AGGREGATES}"))
    expected = duck_query(tables, OTHER_CELLS_SQL).astype(object)
    expected = expected.where(expected.notna(), None)
    kept = {(r.file_id, r.row_no) for r in singles.select("file_id", "row_no").collect()}
    found = spark_rows(singles.select("file_id", "row_no", F.explode("other_cells").alias("header", "cell")))
    assert sorted(found, key=repr) == sorted((r for r in expected.itertuples(index=False, name=None) if r[:2] in kept), key=repr)
    assert found


def test_a_later_session_finds_and_replaces_outputs(tmp_path):
    script = (
        "import sys; from ledgerwise.session import build_session, output_dir; from ledgerwise.sinks.outputs import OutputArea\n"
        "spark = build_session('local[1]', extra_conf={'spark.checkpoint.dir': sys.argv[1]})\n"
        "area = OutputArea(spark, output_dir(spark, '/some/tables')); before = area.read('t')\n"
        "print('rows before:', None if before is None else before.count()); area.write(spark.range(int(sys.argv[2])), 't')\n"
        "print('rows after:', OutputArea(spark, area.root).read('t').count())")
    said = [subprocess.run([sys.executable, "-c", script, str(tmp_path), n], cwd=Path(__file__).parents[1], capture_output=True,
                           text=True, check=True, timeout=300).stdout.split("\n")[:2] for n in ("3", "5")]
    assert said == [["rows before: None", "rows after: 3"], ["rows before: 3", "rows after: 5"]]
