"""Read `.xlsx` workbooks into the cell-grid form the workbook jobs use.

Files are loaded with Spark's binary file source and parsed in parallel,
one file per task row, by `mapInPandas`; each sheet row becomes
(file_name, sheet, sheet_index, row_no, cells).  A workbook is a zip of XML
parts, so the standard library reads it: the workbook part lists the sheets
in order, shared strings hold the text cells, and every sheet part holds
rows of cells addressed like `C4`.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
CELL_SCHEMA = "file_name string, sheet_index int, sheet string, row_no int, col_no int, text string, number double, damage string"
CELL_NAMES = ["file_name", "sheet_index", "sheet", "row_no", "col_no", "text", "number", "damage"]
CELL_TYPES = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.string()]
GRID_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())), T.StructField("damage", T.StringType()),
])


def _position(ref: str) -> tuple[int, int]:
    """Row and column, from 0, of a reference such as C5."""
    letters, digits = re.fullmatch(r"([A-Z]+)([0-9]+)", ref).groups()
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return int(digits) - 1, index - 1


def _text(node) -> str:
    """Plain text or joined formatted runs; pronunciation hints are left out."""
    return "".join(t.text or "" for t in node.findall("{*}t") + node.findall("{*}r/{*}t"))


def sheet_rows(content: bytes) -> Iterator[tuple[int, str, int, dict[int, tuple[bool, str | None]]]]:
    """Sheet position, sheet name, row number and {column: (is a number, stored text)} of every row.

    A row or cell without a reference follows the one before it.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("{*}si")]
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    for index, sheet in enumerate(ElementTree.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet")):
        target = targets[sheet.get(RELATION)].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        row_no = -1
        for row in ElementTree.fromstring(book.read(part)).iterfind("{*}sheetData/{*}row"):
            row_no = int(row.get("r")) - 1 if row.get("r") else row_no + 1
            cells, col = {}, -1
            for cell in row.findall("{*}c"):
                col = _position(cell.get("r"))[1] if cell.get("r") else col + 1
                kind, value = cell.get("t", "n"), cell.findtext("{*}v")
                if kind == "inlineStr":
                    inline = cell.find("{*}is")
                    value = _text(inline) if inline is not None else None
                elif kind == "s" and value is not None:
                    value = shared[int(value)]
                elif kind == "b" and value is not None:
                    value = "TRUE" if value.strip() == "1" else "FALSE"
                cells[col] = (kind == "n", value)
            yield index, sheet.get("name"), row_no, cells


def workbook_rows(name: str, content: bytes) -> list[tuple]:
    """Grid rows of every sheet of one workbook file, or one row that says why it cannot be read."""
    try:
        return _grid(name, content)
    except Exception as error:  # as in `_cells`
        return [(name, None, None, None, None, f"{type(error).__name__}: {error}")]


def _grid(name: str, content: bytes) -> list[tuple]:
    return [(name, sheet, index, row_no, [cells.get(i, (False, None))[1] for i in range(max(cells, default=-1) + 1)], None)
            for index, sheet, row_no, cells in sheet_rows(content)]


def _cells(name: str, content: bytes) -> list[tuple]:
    """Typed cells of one workbook, or one row that says why it cannot be read."""
    try:
        return [(name, index, sheet, row_no, col, None if is_number else value, float(value) if is_number else None, None)
                for index, sheet, row_no, cells in sheet_rows(content) for col, (is_number, value) in cells.items() if value]
    except Exception as error:  # damaged bytes can make the archive and XML readers raise almost anything
        return [(name, None, None, None, None, None, None, f"{type(error).__name__}: {error}")]


def typed_cells(files: DataFrame) -> DataFrame:
    """One row per stored cell of the workbooks in `files` (file_name, content), by position.

    Number cells fill `number`, all others `text`; booleans read TRUE or FALSE and
    formulas give their stored result.  A damaged file gives a single row that
    holds only its name and `damage`, the reason.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = _cells(name.as_py(), content.as_py())
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*rows), CELL_TYPES)], CELL_NAMES)

    return files.select("file_name", "content").mapInArrow(parse, CELL_SCHEMA)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(workbook_rows(path, bytes(content)))
        yield pd.DataFrame(rows, columns=[f.name for f in GRID_SCHEMA.fields])


def read_workbooks(spark: SparkSession, paths: str, sheet: str | int | None = None) -> DataFrame:
    """Cell grids of the workbooks under `paths`; optionally one sheet by name or index.

    A damaged file gives a single row with its name and `damage`, the reason,
    whatever sheet is asked for; `damage` is null in all other rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    grid = files.select("path", "content").mapInPandas(_parse, GRID_SCHEMA)
    if isinstance(sheet, int):
        grid = grid.where((F.col("sheet_index") == sheet) | F.col("damage").isNotNull())
    elif isinstance(sheet, str):
        grid = grid.where((F.col("sheet") == sheet) | F.col("damage").isNotNull())
    return grid
