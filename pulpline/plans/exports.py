"""Jobs over tab-separated three-phase meter exports.

Each export file has a header line naming the tags after a `time` cell,
then one line per minute with local wall-clock time (UTC+09:00 by default)
and one cell per tag, with carriage-return line ends.

* `tsv_export_load` — long points per file, tag and minute.
* `tsv_export_forward_fill` — the original loader's behaviour, where a bad
  cell repeats the tag's previous good value in the file.
* `three_phase_meter_points` — one tagged point per line with a field map
  of the 22 electrical values.

The text lines come from `pulpline.sources.files.read_text_lines`, or from a
table of (file_name, line_no, line) rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.functions.timefn import parse_time
from pulpline.operators.grid import data_cells, file_stem, rejected, valid
from pulpline.operators.series import neighbours_before
from pulpline.session import run_folder
from pulpline.sources.sinks import stored_measurement
from pulpline.sources.tables import read_table

LOCAL_ZONE = "+09:00"
FILE = ["file_name"]
FILL_BLOCK_LINES = 100_000

_CLEAN = r"regexp_replace(trim(c, ' ' || chr(9) || chr(13)), '\.\.', '.')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
EXPORT_CELLS_SQL = f"""
lines AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS cells FROM export_lines
),
head AS (
  SELECT file_name, i - 1 AS col, trim(cells[i]) AS tag
  FROM (SELECT file_name, cells, generate_subscripts(cells, 1) AS i FROM lines WHERE line_no = 0) WHERE i > 1
),
data AS (
  SELECT file_name, line_no,
         try_strptime(cells[1], '%Y-%m-%d %H:%M') - INTERVAL 9 HOUR AS time, i - 1 AS col, cells[i] AS c
  FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM lines WHERE line_no > 0) WHERE i > 1
),
cells AS (
  SELECT d.file_name, d.line_no, d.time, h.tag, {_CLEAN.replace('c,', 'd.c,')} AS txt
  FROM data d JOIN head h ON h.file_name = d.file_name AND h.col = d.col WHERE d.time IS NOT NULL
),
good AS (SELECT *, CAST(txt AS DOUBLE) AS value FROM cells WHERE regexp_matches(txt, {_NUM}))
"""

TSV_EXPORT_LOAD_SQL = ("WITH " + EXPORT_CELLS_SQL
                       + "SELECT file_name, tag, time, arg_max(value, line_no) AS value FROM good GROUP BY ALL")

TSV_EXPORT_FORWARD_FILL_SQL = "WITH " + EXPORT_CELLS_SQL + """,
parsed AS (SELECT DISTINCT file_name, line_no, time FROM data WHERE time IS NOT NULL),
tags AS (SELECT DISTINCT file_name, tag FROM head),
grid AS (SELECT p.file_name, p.line_no, p.time, t.tag FROM parsed p JOIN tags t ON t.file_name = p.file_name),
filled AS (
  SELECT g.file_name, g.line_no, g.tag, g.time,
         last_value(v.value IGNORE NULLS) OVER (PARTITION BY g.file_name, g.tag ORDER BY g.line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM grid g LEFT JOIN good v ON v.file_name = g.file_name AND v.line_no = g.line_no AND v.tag = g.tag
)
SELECT CAST(file_name AS VARCHAR) AS file_name, CAST(line_no AS INTEGER) AS line_no, tag, time, value
FROM filled WHERE value IS NOT NULL
"""


def export_cells(lines: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Cells of export data lines with tag, UTC time and cleaned value.

    Columns: file_name, line_no, time, col, tag, cell, status_code, num.
    Lines whose time does not parse are left out.
    """
    split = lines.select("file_name", "line_no",
                         F.split(F.regexp_replace("line", "\r$", ""), "\t").alias("cells"))
    head = (split.where(F.col("line_no") == 0)
            .select("file_name", F.posexplode("cells").alias("col", "tag"))
            .where(F.col("col") >= 1).select("file_name", "col", F.trim("tag").alias("tag")))
    data = (split.where(F.col("line_no") > 0)
            .withColumn("time", parse_time(F.get(F.col("cells"), 0), "yyyy-MM-dd HH:mm", tz))
            .where(F.col("time").isNotNull()))
    cells = data_cells(data, FILE, 1, row_col="line_no", extra=["time"])
    return cells.join(head, FILE + ["col"], "inner")


def parsed_lines(lines: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """file_name, line_no and UTC time of every data line whose time parses."""
    first = F.get(F.split(F.regexp_replace("line", "\r$", ""), "\t"), 0)
    return (lines.where(F.col("line_no") > 0)
            .select("file_name", "line_no", parse_time(first, "yyyy-MM-dd HH:mm", tz).alias("time"))
            .where(F.col("time").isNotNull()))


def export_points(cells: DataFrame) -> DataFrame:
    """One value per (file_name, tag, time); the largest line with a valid value wins."""
    return (valid(cells).groupBy("file_name", "tag", "time")
            .agg(F.max_by("num", "line_no").alias("value")))


def tsv_export_load(spark: SparkSession, folder: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Long points; rejected cells are written with file, line and tag."""
    cells = export_cells(read_table(spark, folder, "export_lines"), tz)
    out = run_folder(spark, "tsv_export_load")
    rejected(cells).select("file_name", "line_no", "tag", "cell").write.parquet(os.path.join(out, "rejected"))
    return export_points(cells)


def forward_filled(lines: DataFrame, tz: str = LOCAL_ZONE, block_lines: int = FILL_BLOCK_LINES) -> DataFrame:
    """Per line and tag, the cell's valid value or the tag's latest earlier one.

    Every parsed line gets a row per header tag; the fill runs per (file,
    tag) in blocks of lines with the carry-in from earlier blocks.
    """
    cells = export_cells(lines, tz)
    good = valid(cells).select("file_name", "line_no", "tag", "num")
    tags = cells.select("file_name", "tag").distinct()
    grid = parsed_lines(lines, tz).join(tags, FILE, "inner")
    rows = (grid.join(good, ["file_name", "line_no", "tag"], "left")
            .withColumn("block", F.call_function("div", F.col("line_no"), F.lit(block_lines))))
    filled = neighbours_before(rows, ["file_name", "tag"], "block", "line_no", ["num"])
    return (filled.select("file_name", "line_no", "tag", "time", F.col("_prev_num")["v"].alias("value"))
            .where(F.col("value").isNotNull()))


def tsv_export_forward_fill(spark: SparkSession, folder: str, tz: str = LOCAL_ZONE) -> DataFrame:
    return forward_filled(read_table(spark, folder, "export_lines"), tz)


def meter_points(lines: DataFrame, measurement: str = "three_phase", equip: str = "meter",
                 factory: str = "mill", tz: str = LOCAL_ZONE) -> DataFrame:
    """One point per (file, time) with a map of valid field values."""
    cells = export_cells(lines, tz)
    fields = export_points(cells)
    maps = (fields.groupBy("file_name", "time")
            .agg(F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("fields")))
    times = parsed_lines(lines, tz).select("file_name", "time").distinct()
    empty = F.create_map().cast("map<string,double>")
    return (times.join(maps, ["file_name", "time"], "left")
            .select(F.lit(measurement).alias("measurement"), file_stem(F.col("file_name")).alias("id"),
                    F.lit(equip).alias("equip"), F.lit(factory).alias("factory"), "time",
                    F.coalesce(F.col("fields"), empty).alias("fields")))


def three_phase_meter_points(spark: SparkSession, folder: str, measurement: str = "three_phase",
                             equip: str = "meter", factory: str = "mill", tz: str = LOCAL_ZONE) -> DataFrame:
    """Meter points, written with id, equip and factory as tags."""
    points = meter_points(read_table(spark, folder, "export_lines"), measurement, equip, factory, tz)
    out = run_folder(spark, "three_phase_meter_points")
    return stored_measurement(points, out, "three_phase", partition_cols=["equip", "factory"])
