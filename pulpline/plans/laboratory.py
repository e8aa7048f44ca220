"""Laboratory samples beside the process signals of the time before them.

* `lab_process_table` — one row per sample of the wire section, to study what
  drives stock quality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.points import signal_values
from pulpline.plans.historian import STORED_POINTS_SQL
from pulpline.plans.workbooks import LAB_FIELDS, LAB_LOG_LOAD_SQL, lab_cells, lab_points
from pulpline.sources.tables import read_table

WINDOW_SECONDS = 3600
SIGNALS = ["WP_IN_M", "WP_SPD_M", "WP_LOAD_T", "WP_LOAD_B", "HS_STM"]


def column_name(field: str) -> str:
    return field.lower().replace(" ", "_")


_LAB_SQL = ", ".join(f"max(value) FILTER (WHERE field = '{f}') AS {column_name(f)}" for f in LAB_FIELDS)
_MEANS_SQL = ", ".join(f"avg(num) FILTER (WHERE name = '{s}') AS mean_{s.lower()}" for s in SIGNALS)
LAB_PROCESS_TABLE_SQL = "WITH " + STORED_POINTS_SQL + f""",
lab AS (
  SELECT 'mill-' || substr(area, 2) AS site, time, {_LAB_SQL}
  FROM ({LAB_LOG_LOAD_SQL}) WHERE regexp_matches(area, '^m[0-9]+$') GROUP BY area, time
),
means AS (
  SELECT lab.site, lab.time, {_MEANS_SQL}
  FROM lab JOIN signals s ON s.site = lab.site AND s.line = 'onp' AND s.time < lab.time AND s.time >= lab.time - INTERVAL {WINDOW_SECONDS} second
  GROUP BY lab.site, lab.time
)
SELECT lab.*, {", ".join(f"mean_{s.lower()}" for s in SIGNALS)} FROM lab LEFT JOIN means USING (site, time)
"""


def means_before(samples: DataFrame, values: DataFrame, names: list[str], window_seconds: int) -> DataFrame:
    """Mean of each named signal in [time - window, time) of every sample (site, time) that has any.

    Time is cut into slots as long as the window.  A window touches two slots at
    most, so samples and values are joined on site and slot, never all with all.
    """
    width = window_seconds * 1_000_000

    def slot(micros: Column) -> Column:
        return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))

    at = F.unix_micros("_sample")
    slots = F.array_distinct(F.array(slot(at - width), slot(at - 1)))
    windows = samples.select("site", F.col("time").alias("_sample")).distinct().withColumn("_slot", F.explode(slots))
    found = values.withColumn("_slot", slot(F.unix_micros("time"))).join(sized_broadcast(windows), ["site", "_slot"])
    ahead = F.unix_micros("_sample") - F.unix_micros("time")
    return found.where((ahead > 0) & (ahead <= width)).groupBy("site", F.col("_sample").alias("time")).agg(
        *[F.avg(F.when(F.col("name") == n, F.col("num"))).alias(f"mean_{n.lower()}") for n in names])


def lab_process_table(spark: SparkSession, folder: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every laboratory sample of a mill with its values and the signal means of the hour before it."""
    number = F.regexp_extract("area", "^m([0-9]+)$", 1)
    points = lab_points(lab_cells(read_table(spark, folder, "workbook_rows"))).where(number != "")
    samples = points.groupBy(F.concat(F.lit("mill-"), number).alias("site"), "time").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(column_name(f)) for f in LAB_FIELDS])
    values = signal_values(read_table(spark, folder, "tag_readings"), read_table(spark, folder, "tag_map"), SIGNALS, ["onp"])
    return samples.join(means_before(samples, values, SIGNALS, window_seconds), ["site", "time"], "left")
