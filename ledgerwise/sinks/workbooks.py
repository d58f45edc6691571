"""Spreadsheet delivery: one ``.xlsx`` workbook per system.

Rows are numbered per system (distributed, see ``with_ordinal``) and cut into
sheets of at most ``SHEET_DATA_ROWS`` data rows, the format's limit under a
header row. Each sheet is written by its own task, so no task holds more than
one sheet; a second, per-system task packs the sheets into the workbook.
Both steps write under a temporary name and rename, so a retried task never
leaves a partial or duplicate file. Infinity is written as the text ``inf``.

Writing uses plain file I/O on the executors, so the output folder must be a
file system path every executor sees (a ``file:`` URI or a shared mount).
"""

from __future__ import annotations

import math
import os
import sys
import uuid
import zipfile
from datetime import date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.ordering import with_ordinal

# The writers run on executors; ship this module's code with the tasks so the
# executors need only the standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Data rows per sheet: the format allows 1,048,576 rows, one of them the header.
SHEET_DATA_ROWS = 1_048_575

SHEET_MANIFEST = "source_system string, sheet_no int, data_rows long, sheet_path string"
WORKBOOK_MANIFEST = "source_system string, sheet_no int, data_rows long, workbook_path string"

_CONTENT_TYPES = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                  '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                  '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                  '<Default Extension="xml" ContentType="application/xml"/>'
                  '<Override PartName="/xl/workbook.xml" '
                  'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                  '{sheets}</Types>')
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" '
               'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
              '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
              '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
              'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
             'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
             '<sheets>{sheets}</sheets></workbook>')
_WORKBOOK_RELS = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                  '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                  '{rels}</Relationships>')
_SHEET_REL = ('<Relationship Id="rId{n}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
              'relationships/worksheet" Target="worksheets/sheet{n}.xml"/>')
_SHEET_HEAD = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
               '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
_SHEET_TAIL = "</sheetData></worksheet>"


def local_path(uri: str) -> str:
    """A ``file:`` URI or plain path as a path for Python file I/O."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        raise ValueError(f"workbooks are written with file I/O; {uri} is not a mounted path")
    return uri


def _column_letter(i: int) -> str:
    letters = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        letters = chr(65 + r) + letters
    return letters


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, float) and math.isinf(value):
        return f'<c r="{ref}" t="inlineStr"><is><t>{"inf" if value > 0 else "-inf"}</t></is></c>'
    if isinstance(value, (int, float, Decimal)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, (datetime, date, pd.Timestamp)):
        value = value.isoformat()
    text = escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet_writer(out_dir: str, columns: list[str]):
    letters = [_column_letter(i) for i in range(len(columns))]

    def write(key, rows):
        system, sheet_no = key[0], int(key[1])
        rows = rows.sort_values("_pos")
        folder = os.path.join(out_dir, "sheets", system)
        os.makedirs(folder, exist_ok=True)
        final = os.path.join(folder, f"sheet{sheet_no}.xml")
        temp = f"{final}.{uuid.uuid4().hex}.tmp"
        with open(temp, "w", encoding="utf-8") as f:
            f.write(_SHEET_HEAD)
            header = "".join(_cell(f"{letters[i]}1", c) for i, c in enumerate(columns))
            f.write(f'<row r="1">{header}</row>')
            for n, record in enumerate(rows[columns].itertuples(index=False, name=None), start=2):
                cells = "".join(_cell(f"{letters[i]}{n}", v) for i, v in enumerate(record))
                f.write(f'<row r="{n}">{cells}</row>')
            f.write(_SHEET_TAIL)
        os.replace(temp, final)
        return pd.DataFrame([{"source_system": system, "sheet_no": sheet_no,
                              "data_rows": len(rows), "sheet_path": final}])

    return write


def _workbook_packer(out_dir: str):
    def pack(key, sheets):
        system = key[0]
        sheets = sheets.sort_values("sheet_no")
        numbers = list(range(1, len(sheets) + 1))
        final = os.path.join(out_dir, f"{system}.xlsx")
        temp = f"{final}.{uuid.uuid4().hex}.tmp"
        with zipfile.ZipFile(temp, "w", compression=zipfile.ZIP_DEFLATED) as z:
            z.writestr("[Content_Types].xml",
                       _CONTENT_TYPES.format(sheets="".join(_SHEET_TYPE.format(n=n) for n in numbers)))
            z.writestr("_rels/.rels", _ROOT_RELS)
            z.writestr("xl/workbook.xml", _WORKBOOK.format(sheets="".join(
                f'<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>' for n in numbers)))
            z.writestr("xl/_rels/workbook.xml.rels",
                       _WORKBOOK_RELS.format(rels="".join(_SHEET_REL.format(n=n) for n in numbers)))
            for n, path in zip(numbers, sheets["sheet_path"]):
                z.write(path, f"xl/worksheets/sheet{n}.xml")
        os.replace(temp, final)
        return pd.DataFrame({"source_system": system, "sheet_no": sheets["sheet_no"].astype("int32"),
                             "data_rows": sheets["data_rows"].astype("int64"), "workbook_path": final})

    return pack


def export_workbooks(report: DataFrame, order: list[str], out_uri: str,
                     sheet_rows: int = SHEET_DATA_ROWS) -> DataFrame:
    """Write one workbook per ``source_system``; return the (system, sheet) manifest.

    ``order`` sorts rows within a system; the report's own columns are written
    in their order, with a header row and no index column.
    """
    out_dir = local_path(out_uri)
    columns = report.columns
    numbered = with_ordinal(report, [F.col("source_system")] + [F.col(c).asc_nulls_first() for c in order],
                            "_pos")
    firsts = numbered.groupBy("source_system").agg(F.min("_pos").alias("_first"))
    sheeted = (numbered.join(F.broadcast(firsts), "source_system")
               .withColumn("_sheet", (F.floor((F.col("_pos") - F.col("_first")) / sheet_rows) + 1).cast("int")))
    sheets = (sheeted.groupBy("source_system", "_sheet")
              .applyInPandas(_sheet_writer(out_dir, columns), SHEET_MANIFEST))
    return sheets.groupBy("source_system").applyInPandas(_workbook_packer(out_dir), WORKBOOK_MANIFEST)
