"""Jobs over spreadsheet exports stored as cell grids.

* `workbook_file_index` — workbook files in name order with their stem
  (the measurement name), sheet and row counts.
* `historian_sheet_load` — 15-second historian exports to long points, one
  measurement per file, without banner, footer and status cells.
* `refiner_routing_load` — historian export columns routed to refiners with
  common field names.
* `upp_workbook_load` — power-meter workbooks with serial-day times.
* `lab_log_load` — laboratory logs of the wire section, sheets without a header.
* `workbook_cell_read` — typed cells of `.xlsx` workbooks stored as bytes.

Workbook files can also be read straight from `.xlsx` files with
`pulpline.sources.workbooks.read_workbooks`, which yields the same grid.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.functions.timefn import parse_time, serial_to_time
from pulpline.operators.grid import data_cells, file_stem, first_folder, header_names, last_rows, rejected, valid
from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.sequence import assign_positions
from pulpline.session import run_folder
from pulpline.sources.sinks import materialize, stored_measurement, write_measurement
from pulpline.sources.tables import read_table
from pulpline.sources.workbooks import typed_cells

SHEET = ["file_name", "sheet_index"]
HISTORIAN_HEADER_ROW, HISTORIAN_FIRST_COL = 3, 2
UPP_HEADER_ROW, UPP_FIRST_COL = 2, 1

LAB_FIRST_ROW = 4
# Columns of the laboratory log sheets after the time, in sheet order.
LAB_FIELDS = ["in_conce_S", "in_conce_M", "in_conce_R", "in_charge_S", "in_charge_M", "Drive RL", "out_conce_R",
              "steam_sampling", "speed"]

_VALID_SQL = r"""regexp_replace(trim(c, ' ' || chr(9) || chr(13)), '\.\.', '.')"""
_IS_NUM = r"""regexp_matches({x}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')"""

WORKBOOK_FILE_INDEX_SQL = """
SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS ordinal,
       regexp_replace(file_name, '/[^/]*$', '') AS folder,
       regexp_replace(regexp_extract(file_name, '[^/]*$'), '\\.xlsx$', '') AS stem,
       CAST(count(DISTINCT sheet_index) AS INTEGER) AS sheets, count(*) AS rows
FROM workbook_rows WHERE ends_with(file_name, '.xlsx') GROUP BY file_name
"""

HISTORIAN_CELLS_SQL = f"""
sheets AS (
  SELECT * FROM workbook_rows WHERE regexp_matches(file_name, '(^|/)export/') AND sheet = 'Sheet1'
),
last AS (SELECT file_name, max(row_no) AS last_row FROM sheets GROUP BY file_name),
head AS (
  SELECT file_name, i - 1 AS col, trim(cells[i]) AS tag
  FROM (SELECT file_name, cells, generate_subscripts(cells, 1) AS i FROM sheets WHERE row_no = 3)
  WHERE i - 1 >= 3
),
data AS (
  SELECT s.file_name, s.row_no, try_strptime(s.cells[3], '%Y-%m-%d %H:%M:%S') AS time, i - 1 AS col, s.cells[i] AS c
  FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM sheets) s
  JOIN last l ON l.file_name = s.file_name
  WHERE s.row_no >= 4 AND s.row_no < l.last_row AND i - 1 >= 3
),
vals AS (
  SELECT d.file_name, regexp_replace(regexp_extract(d.file_name, '[^/]*$'), '\\.[^.]*$', '') AS measurement,
         h.tag, d.time, d.row_no, {_VALID_SQL.replace('c,', 'd.c,')} AS txt
  FROM data d JOIN head h ON h.file_name = d.file_name AND h.col = d.col
  WHERE d.time IS NOT NULL
)
"""

HISTORIAN_SHEET_LOAD_SQL = "WITH " + HISTORIAN_CELLS_SQL + f"""
SELECT measurement, tag, time, arg_max(CAST(txt AS DOUBLE), (file_name, row_no)) AS value
FROM vals WHERE {_IS_NUM.format(x='txt')}
GROUP BY measurement, tag, time
"""

REFINER_ROUTING_LOAD_SQL = "WITH " + HISTORIAN_CELLS_SQL + f"""
SELECT split_part(v.file_name, '/', 1) AS area, r.asset, r.field, v.time,
       arg_max(CAST(v.txt AS DOUBLE), (v.file_name, v.row_no)) AS value
FROM vals v JOIN refiner_routes r ON r.raw_tag = v.tag
WHERE {_IS_NUM.format(x='v.txt')}
GROUP BY ALL
"""

UPP_WORKBOOK_LOAD_SQL = f"""
WITH sheets AS (
  SELECT * FROM workbook_rows WHERE regexp_matches(file_name, '(^|/)upp/') AND sheet_index = 1
),
head AS (
  SELECT file_name, i - 1 AS col, trim(cells[i]) AS field
  FROM (SELECT file_name, cells, generate_subscripts(cells, 1) AS i FROM sheets WHERE row_no = 2)
  WHERE i - 1 >= 1
),
data AS (
  SELECT file_name, row_no, trim(cells[1]) AS serial, i - 1 AS col, cells[i] AS c
  FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM sheets WHERE row_no >= 3)
  WHERE i - 1 >= 1
),
vals AS (
  SELECT d.file_name, h.field, d.row_no,
         TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(d.serial AS DOUBLE) * 86400) AS BIGINT)) AS time,
         {_VALID_SQL.replace('c,', 'd.c,')} AS txt
  FROM data d JOIN head h ON h.file_name = d.file_name AND h.col = d.col
  WHERE {_IS_NUM.format(x='d.serial')}
)
SELECT file_name, field, time, arg_max(CAST(txt AS DOUBLE), row_no) AS value
FROM vals WHERE {_IS_NUM.format(x='txt')}
GROUP BY file_name, field, time
"""


LAB_LOG_LOAD_SQL = f"""
WITH complete AS (
  SELECT file_name, row_no, cells, try_strptime(cells[1], '%Y-%m-%d %H:%M') AS time
  FROM workbook_rows
  WHERE regexp_matches(file_name, '(^|/)lab/') AND sheet = 'lab_daily' AND row_no >= {LAB_FIRST_ROW}
    AND {" AND ".join(f"cells[{i}] IS NOT NULL" for i in range(1, len(LAB_FIELDS) + 2))}
),
vals AS (
  SELECT split_part(d.file_name, '/', 1) AS area, {LAB_FIELDS}[i] AS field, time, file_name, row_no,
         {_VALID_SQL.replace('c,', 'cells[i + 1],')} AS txt
  FROM (SELECT *, unnest(range(1, {len(LAB_FIELDS) + 1})) AS i FROM complete WHERE time IS NOT NULL) d
)
SELECT area, field, time, arg_max(CAST(txt AS DOUBLE), (file_name, row_no)) AS value
FROM vals WHERE {_IS_NUM.format(x='txt')}
GROUP BY area, field, time
"""


def file_index(rows: DataFrame, suffix: str = ".xlsx", prefix_block: int = 8) -> DataFrame:
    """One row per workbook file: ordinal in byte order, folder, stem, counts.

    Ordinals come from blockwise positions over a fixed-length name prefix,
    which orders the same way as the full names, so no single task sorts
    every file name.
    """
    files = (rows.where(F.col("file_name").endswith(suffix))
             .groupBy("file_name")
             .agg(F.count_distinct("sheet_index").cast("int").alias("sheets"), F.count("*").alias("rows")))
    block = F.substring(F.col("file_name"), 1, prefix_block)
    ranked = assign_positions(files, [], ["file_name"], block, out="position")
    stem = F.regexp_replace(F.substring_index(F.col("file_name"), "/", -1), re.escape(suffix) + "$", "")
    folder = F.when(F.col("file_name").contains("/"),
                    F.regexp_replace(F.col("file_name"), "/[^/]*$", "")).otherwise(F.lit(""))
    return ranked.select("file_name", (F.col("position") + 1).cast("int").alias("ordinal"),
                         folder.alias("folder"), stem.alias("stem"), "sheets", "rows")


def workbook_file_index(spark: SparkSession, folder: str, suffix: str = ".xlsx") -> DataFrame:
    return file_index(read_table(spark, folder, "workbook_rows"), suffix)


def historian_cells(rows: DataFrame) -> DataFrame:
    """Cells of 15-second historian exports with their tag and parsed time.

    Columns: file_name, row_no, col, tag, time, cell, status_code, num.
    """
    sheets = rows.where(F.col("file_name").rlike("(^|/)export/") & (F.col("sheet") == "Sheet1"))
    head = header_names(sheets, SHEET, HISTORIAN_HEADER_ROW, HISTORIAN_FIRST_COL)
    time_of_row = parse_time(F.get(F.col("cells"), HISTORIAN_FIRST_COL), "yyyy-MM-dd HH:mm:ss")
    data = sheets.where(F.col("row_no") > HISTORIAN_HEADER_ROW).withColumn("time", time_of_row)
    data = data.join(last_rows(sheets, SHEET), SHEET, "inner").where(F.col("row_no") < F.col("_last_row"))
    cells = data_cells(data.where(F.col("time").isNotNull()), SHEET, HISTORIAN_FIRST_COL + 1, extra=["time"])
    return (cells.join(head.withColumnRenamed("header", "tag"), SHEET + ["col"], "inner")
            .select("file_name", "row_no", "col", "tag", "time", "cell", "status_code", "num"))


def historian_points(cells: DataFrame) -> DataFrame:
    """One value per (measurement, tag, time); a repeated time keeps the later row."""
    good = valid(cells).withColumn("measurement", file_stem(F.col("file_name")))
    latest = F.max_by("num", F.struct("file_name", "row_no"))
    return good.groupBy("measurement", "tag", "time").agg(latest.alias("value"))


def historian_sheet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Long points per measurement; rejected cells quarantined with position."""
    cells = historian_cells(read_table(spark, folder, "workbook_rows"))
    out = run_folder(spark, "historian_sheet_load")
    (rejected(cells).select("file_name", "row_no", "col", "tag", "cell")
     .write.parquet(os.path.join(out, "rejected_cells")))
    points = materialize(historian_points(cells), os.path.join(out, "points"))
    write_measurement(points, out, "historian", time_col="time", partition_cols=["measurement"])
    return points


def routed_points(cells: DataFrame, routes: DataFrame) -> DataFrame:
    """Cells whose tag has a route, per (area, asset, field, time).

    The file latest in byte order wins, then the later row.
    """
    table = sized_broadcast(routes.select(F.col("raw_tag").alias("tag"), "asset", "field"))
    good = valid(cells).join(table, ["tag"], "inner").withColumn("area", first_folder(F.col("file_name")))
    latest = F.max_by("num", F.struct("file_name", "row_no"))
    return good.groupBy("area", "asset", "field", "time").agg(latest.alias("value"))


def refiner_routing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Routed points, written as one measurement per refiner."""
    cells = historian_cells(read_table(spark, folder, "workbook_rows"))
    points = routed_points(cells, read_table(spark, folder, "refiner_routes"))
    out = run_folder(spark, "refiner_routing_load")
    return stored_measurement(points, out, "refiners", partition_cols=["asset"])


def upp_points(rows: DataFrame) -> DataFrame:
    sheets = rows.where(F.col("file_name").rlike("(^|/)upp/") & (F.col("sheet_index") == 1))
    head = header_names(sheets, SHEET, UPP_HEADER_ROW, UPP_FIRST_COL).withColumnRenamed("header", "field")
    serial = F.get(F.col("cells"), 0)
    serial_text = F.trim(serial)
    data = (sheets.where(F.col("row_no") > UPP_HEADER_ROW)
            .withColumn("time", F.when(serial_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                                       serial_to_time(serial_text.try_cast("double")))))
    cells = data_cells(data.where(F.col("time").isNotNull()), SHEET, UPP_FIRST_COL, extra=["time"])
    good = valid(cells.join(head, SHEET + ["col"], "inner"))
    return good.groupBy("file_name", "field", "time").agg(F.max_by("num", "row_no").alias("value"))


def upp_workbook_load(spark: SparkSession, folder: str) -> DataFrame:
    """Meter workbook points, written with the file as measurement."""
    points = upp_points(read_table(spark, folder, "workbook_rows"))
    out = run_folder(spark, "upp_workbook_load")
    measured = points.withColumn("measurement", file_stem(F.col("file_name")))
    return stored_measurement(measured, out, "upp", partition_cols=["measurement"]).drop("measurement")


def lab_cells(rows: DataFrame) -> DataFrame:
    """Cells of complete laboratory log rows: file_name, row_no, time, col, field, cell, status_code, num."""
    sheets = rows.where(F.col("file_name").rlike("(^|/)lab/") & (F.col("sheet") == "lab_daily")
                        & (F.col("row_no") >= LAB_FIRST_ROW))
    width = len(LAB_FIELDS) + 1
    whole = sheets.withColumn("cells", F.slice("cells", 1, width)).where(
        (F.size("cells") == width) & F.forall("cells", lambda c: c.isNotNull()))
    timed = whole.withColumn("time", parse_time(F.get(F.col("cells"), 0), "yyyy-MM-dd HH:mm"))
    cells = data_cells(timed.where(F.col("time").isNotNull()), ["file_name"], 1, extra=["time"])
    names = F.array(*[F.lit(f) for f in LAB_FIELDS])
    return cells.withColumn("field", F.get(names, F.col("col") - 1))


def lab_points(cells: DataFrame) -> DataFrame:
    """Valid laboratory values: area, field, time, value; the last row of the last file wins."""
    latest = F.max_by("num", F.struct("file_name", "row_no"))
    return (valid(cells).withColumn("area", first_folder(F.col("file_name")))
            .groupBy("area", "field", "time").agg(latest.alias("value")))


def lab_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Long points of all laboratory logs in one measurement; rejected cells quarantined with position."""
    cells = lab_cells(read_table(spark, folder, "workbook_rows"))
    out = run_folder(spark, "lab_log_load")
    rejected(cells).select("file_name", "row_no", "col", "field", "cell").write.parquet(os.path.join(out, "rejected_cells"))
    return stored_measurement(lab_points(cells), out, "lab_logs")


def workbook_cell_read(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cells of every readable workbook; damaged files are quarantined with the reason."""
    out = run_folder(spark, "workbook_cell_read")
    read = materialize(typed_cells(read_table(spark, folder, "workbook_files")), os.path.join(out, "read"))
    read.where(F.col("damage").isNotNull()).select("file_name", "damage").write.parquet(os.path.join(out, "damaged_files"))
    return read.where(F.col("damage").isNull()).drop("damage")
