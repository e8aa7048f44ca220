"""File readers: workbooks, CRLF text exports, CSV round trips."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from pulpline.plans.control_system import DCS_SIGNALS, read_dcs_csv
from pulpline.plans.exports import export_points, export_cells
from pulpline.sources.files import read_epoch_matrix, read_text_lines, scan_directory
from pulpline.sources.workbooks import read_workbooks

WORKBOOK = "xl/workbook.xml"


def _write_xlsx(path: str) -> None:
    """A minimal two-sheet workbook made up for the test."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        WORKBOOK: f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                  '<sheet name="cover" sheetId="1" r:id="rId1"/><sheet name="data" sheetId="2" r:id="rId2"/>'
                  '</sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>report</t></si><si><t>Active Power</t></si>'
                                '<si><t>Shutdown</t></si></sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData>'
                                    '<row r="1"><c r="A1" t="s"><v>0</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main}"><sheetData>'
                                    '<row r="1"><c r="B1" t="s"><v>1</v></c></row>'
                                    '<row r="2"><c r="A2"><v>43101.5</v></c><c r="C2" t="s"><v>2</v></c></row>'
                                    '<row r="3"><c r="A3" t="inlineStr"><is><t>x</t></is></c></row>'
                                    '</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)


def test_read_workbooks(spark, tmp_path):
    folder = tmp_path / "upp"
    folder.mkdir()
    _write_xlsx(str(folder / "meter_1.xlsx"))
    grid = {(r["sheet"], r["row_no"]): (r["sheet_index"], r["cells"])
            for r in read_workbooks(spark, str(folder)).collect()}
    assert grid[("cover", 0)] == (0, ["report"])
    assert grid[("data", 0)] == (1, [None, "Active Power"])
    assert grid[("data", 1)] == (1, ["43101.5", None, "Shutdown"])
    assert grid[("data", 2)] == (1, ["x"])
    assert read_workbooks(spark, str(folder), sheet=1).count() == 3
    assert [r["stem"] for r in scan_directory(spark, str(folder), ".xlsx").collect()] == ["meter_1"]


def test_text_export_with_crlf(spark, tmp_path):
    path = tmp_path / "panel.txt"
    # A made-up export: header, a good line, a bad cell, a line whose time does not parse.
    path.write_bytes(b"time\tA Voltage\tA Current\r\n2018-11-01 09:00\t230.5\tShutdown\r\n"
                     b"2018-11-01 09:01\t1..5\t3\r\nnot a time\t1\t2\r\n")
    lines = read_text_lines(spark, str(path))
    assert lines.count() == 4
    points = {(r["tag"], str(r["time"])): r["value"] for r in export_points(export_cells(lines)).collect()}
    assert points == {("A Voltage", "2018-11-01 00:00:00"): 230.5, ("A Voltage", "2018-11-01 00:01:00"): 1.5,
                      ("A Current", "2018-11-01 00:01:00"): 3.0}


def test_epoch_matrix_csv(spark, tmp_path):
    path = tmp_path / "matrix_000.csv"
    path.write_text("1462028400," + ",".join(str(k) for k in range(10)) + "\n")
    row = read_epoch_matrix(spark, str(path)).first()
    assert row["epoch_s"] == 1462028400 and row["d9"] == 9.0 and row["file_name"] == "matrix_000.csv"


def test_dcs_csv_round_trip(spark, tmp_path, sf001):
    src = spark.read.parquet(os.path.join(sf001, "dcs_wide.parquet"))
    text_time = F.date_format(F.timestamp_micros(F.call_function("div", F.col("ts_ns"), F.lit(1000))),
                              "yyyy-MM-dd HH:mm:ss")
    out = str(tmp_path / "csv")
    src.select("site", text_time.alias("time"), "arrival_ns", *DCS_SIGNALS).write.option("header", True).csv(out)
    back = read_dcs_csv(spark, out)
    assert back.count() == src.count()
    assert back.where(F.col("disp_vib") == float("inf")).count() == 0
