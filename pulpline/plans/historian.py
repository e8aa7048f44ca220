"""Jobs over the raw historian readings store.

* `reading_cleaning` — every stored point with its numeric value and a
  status (ok, missing, rejected); rejected cells are quarantined with their
  raw text.
* `unmapped_tags` — raw tags in the readings that the tag map of their line
  does not know.
* `latest_reading_time` — where a merge resumes per site and line.
* `duplicate_readings` — readings stored more than once.
* `reading_point_compaction` — the store rewritten with one row per point.
* `tag_normalize` — short normalized tag names.
* `reading_quality_daily` — per tag and day, the share of stored points
  that are usable, missing or rejected, to watch historian health.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.functions.timefn import from_epoch, to_second
from pulpline.functions.values import OK, REJECTED, status_name, value_number, value_status
from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.points import POINT_KEY
from pulpline.session import reuse, run_folder, settings
from pulpline.sources.sinks import materialize, stored_measurement, write_measurement
from pulpline.sources.tables import TAG_READINGS_SCHEMA, read_table

DEFAULT_LINES = ["onp", "lb", "occ", "omg", "prod"]
DEFAULT_START = "2018-11-01 00:00:00"

# Cleaning rules and stored points, in DuckDB SQL, shared by the SQL
# statements of the jobs that use valid values.
STORED_POINTS_SQL = r"""
cleaned AS (
  SELECT rid, site, line, tag_id, ts_ns, value, arrival_time,
         regexp_replace(trim(value, ' ' || chr(9) || chr(13)), '\.\.', '.') AS txt
  FROM tag_readings
),
classified AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR txt = '' OR txt IN ('Shutdown', 'Calc Failed', 'Bad Input', 'Out of Serv',
           'I/O Timeout', 'Pt Created', 'Bad Output', 'Intf Shut', 'Not Connect', 'Scan Timeout',
           'Configure', 'No Data') THEN 'missing'
      WHEN regexp_matches(txt, '^[+-]?(nan|inf|infinity)$', 'i') THEN 'missing'
      WHEN regexp_matches(txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'ok'
      ELSE 'rejected'
    END AS status
  FROM cleaned
),
stored AS (
  SELECT rid, site, line, tag_id, ts_ns, value, arrival_time, status,
         make_timestamp(ts_ns // 1000) AS time,
         CASE WHEN status = 'ok' THEN CAST(txt AS DOUBLE) END AS num
  FROM classified
  QUALIFY row_number() OVER (PARTITION BY site, line, tag_id, ts_ns ORDER BY rid DESC) = 1
),
signals AS (
  SELECT s.rid, s.site, s.line, s.tag_id, s.ts_ns, s.time, s.num, m.name
  FROM stored s JOIN tag_map m ON m.line = s.line AND m.raw_tag = s.tag_id
  WHERE s.status = 'ok'
)
"""

READING_CLEANING_SQL = "WITH " + STORED_POINTS_SQL + """
SELECT rid, site, line, tag_id, time, num, status FROM stored
"""

SIGNAL_STORE_LOAD_SQL = "WITH " + STORED_POINTS_SQL + """,
named AS (
  SELECT s.site, s.line, coalesce(m.name, s.tag_id) AS name, m.name IS NOT NULL AS mapped, s.time, s.ts_ns, s.num
  FROM stored s LEFT JOIN tag_map m ON m.line = s.line AND m.raw_tag = s.tag_id WHERE s.status = 'ok'
)
SELECT site, line, name, mapped, time, (max({'t': ts_ns, 'v': num})).v AS value FROM named
GROUP BY site, line, name, mapped, time
"""

UNMAPPED_TAGS_SQL = "WITH " + STORED_POINTS_SQL + """
SELECT site, line, tag_id, count(*) AS readings, min(time) AS first_time, max(time) AS last_time
FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM tag_map m WHERE m.line = s.line AND m.raw_tag = s.tag_id)
GROUP BY site, line, tag_id
"""

LATEST_READING_TIME_SQL = """
WITH sites AS (SELECT DISTINCT site FROM tag_readings),
lines AS (SELECT unnest(['onp', 'lb', 'occ', 'omg', 'prod']) AS line),
latest AS (
  SELECT site, line, date_trunc('second', make_timestamp(max(ts_ns) // 1000)) AS latest
  FROM tag_readings GROUP BY site, line
)
SELECT s.site, l.line, coalesce(t.latest, TIMESTAMP '2018-11-01 00:00:00') AS latest
FROM sites s CROSS JOIN lines l LEFT JOIN latest t ON t.site = s.site AND t.line = l.line
"""

DUPLICATE_READINGS_SQL = """
SELECT site, line, ts_ns, tag_id, value, count(*) AS copies, min(rid) AS first_rid, max(rid) AS last_rid,
       (epoch_us(max(arrival_time)) - epoch_us(min(arrival_time))) / 1e6 AS spread_seconds
FROM tag_readings
GROUP BY site, line, ts_ns, tag_id, value
HAVING count(*) >= 2
"""

READING_POINT_COMPACTION_SQL = """
SELECT rid, site, line, ts_ns, tag_id, value, arrival_time, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY site, line, tag_id, ts_ns) AS copies,
         row_number() OVER (PARTITION BY site, line, tag_id, ts_ns ORDER BY rid DESC) AS rn
  FROM tag_readings
) WHERE rn = 1
"""

READING_QUALITY_DAILY_SQL = "WITH " + STORED_POINTS_SQL + """
SELECT site, line, tag_id, CAST(time AS DATE) AS day, count(*) AS points,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS ok_share
FROM stored GROUP BY site, line, tag_id, CAST(time AS DATE)
"""

TAG_NORMALIZE_SQL = """
SELECT raw_tag,
  CASE WHEN strpos(raw_tag, 'NPL') > 0
       THEN regexp_replace(substr(raw_tag, strpos(raw_tag, 'NPL')), '[:_.]', '', 'g') END AS normalized
FROM tag_map
"""


def cleaned_points(readings: DataFrame, carry_raw: bool = False) -> DataFrame:
    """Stored points with status and value; optionally the raw text too."""
    cleaned = (readings.select("rid", "site", "line", "tag_id", "ts_ns", "value")
               .withColumn("status_code", value_status(F.col("value")))
               .withColumn("num", value_number(F.col("value"))))
    aggs = [F.max("rid").alias("rid"),
            F.max_by("num", "rid").alias("num"),
            F.max_by("status_code", "rid").alias("status_code")]
    if carry_raw:
        aggs.append(F.max_by("value", "rid").alias("value"))
    return (cleaned.groupBy(*POINT_KEY).agg(*aggs)
            .withColumn("time", from_epoch(F.col("ts_ns"), "ns")))


def clean_readings(readings: DataFrame) -> DataFrame:
    """One row per stored point: rid, site, line, tag_id, time, num, status, value."""
    points = cleaned_points(readings, carry_raw=True)
    return points.select("rid", "site", "line", "tag_id", "time", "num",
                         status_name(F.col("status_code")).alias("status"), "value")


def reading_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every stored reading; quarantine rejected cells with raw text."""
    readings = read_table(spark, folder, "tag_readings")
    out = run_folder(spark, "reading_cleaning")
    table = materialize(clean_readings(readings), os.path.join(out, "points"))
    (table.where(F.col("status") == status_name(F.lit(REJECTED)))
     .select("rid", "site", "line", "tag_id", "time", F.col("value").alias("raw_text"))
     .write.parquet(os.path.join(out, "rejected")))
    return table.drop("value")


def quality_daily(readings: DataFrame) -> DataFrame:
    """Per (site, line, tag_id, UTC day): stored points by status and the ok share."""
    points = cleaned_points(readings)
    code = F.col("status_code")
    return (points.groupBy("site", "line", "tag_id", F.to_date("time").alias("day"))
            .agg(F.count("*").alias("points"),
                 F.count(F.when(code == 0, 1)).alias("ok"),
                 F.count(F.when(code == 1, 1)).alias("missing"),
                 F.count(F.when(code == 2, 1)).alias("rejected"))
            .withColumn("ok_share", F.col("ok") / F.col("points")))


def reading_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily historian health per tag: how many stored points are usable."""
    return quality_daily(read_table(spark, folder, "tag_readings"))


def unmapped_readings(readings: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Readings whose (line, tag_id) has no tag map entry."""
    dictionary = sized_broadcast(tag_map.select(F.col("line").alias("map_line"), "raw_tag"))
    cond = (readings["line"] == dictionary["map_line"]) & (readings["tag_id"] == dictionary["raw_tag"])
    return readings.join(dictionary, cond, "left_anti")


def unmapped_tag_report(readings: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Per (site, line, tag_id): stored points and first/last time of unmapped tags."""
    unknown = unmapped_readings(readings.select(*POINT_KEY), tag_map)
    points = unknown.distinct()
    return (points.groupBy("site", "line", "tag_id")
            .agg(F.count("*").alias("readings"),
                 from_epoch(F.min("ts_ns"), "ns").alias("first_time"),
                 from_epoch(F.max("ts_ns"), "ns").alias("last_time")))


def unmapped_tags(spark: SparkSession, folder: str) -> DataFrame:
    return unmapped_tag_report(read_table(spark, folder, "tag_readings"),
                               read_table(spark, folder, "tag_map"))


def named_points(readings: DataFrame, tag_map: DataFrame, on_unknown: str = "error") -> DataFrame:
    """Valid stored readings under their signal names: site, line, name, mapped, time and value.

    A tag is known if the tag map has it for the same line, letter for letter.
    For others, `on_unknown` decides: 'error' raises a ValueError that names
    all of them, 'drop' leaves their readings out, and 'keep' keeps the tag as
    the name (`mapped` is false).  Of readings that share name and microsecond,
    the latest counts, then the larger value.
    """
    if on_unknown not in ("error", "drop", "keep"):
        raise ValueError(f"on_unknown is 'error', 'drop' or 'keep', not {on_unknown!r}")
    names = tag_map.select("line", F.col("raw_tag").alias("tag_id"), F.col("name").alias("signal"))
    valid = cleaned_points(readings).where(F.col("status_code") == OK)
    named = valid.join(sized_broadcast(names), ["line", "tag_id"], "left")
    if on_unknown == "error":
        unknown = named.where("signal is null").select("line", "tag_id").distinct().collect()
        if unknown:
            raise ValueError("tags missing from the tag map: " + ", ".join(sorted(f"{r.line}: {r.tag_id}" for r in unknown)))
    elif on_unknown == "drop":
        named = named.where("signal is not null")
    latest = F.max(F.struct("ts_ns", "num"))["num"].alias("value")
    return named.groupBy("site", "line", F.coalesce("signal", "tag_id").alias("name"), F.col("signal").isNotNull().alias("mapped"), "time").agg(latest)


def store_signals(readings: DataFrame, tag_map: DataFrame, store: str, on_unknown: str = "error") -> DataFrame:
    """Write the named readings to the store, by line and day; nothing is written if a tag stops the job."""
    return stored_measurement(named_points(readings, tag_map, on_unknown), store, "signals", partition_cols=["line"])


def signal_store_load(spark: SparkSession, folder: str, on_unknown: str = "keep") -> DataFrame:
    """All valid readings in the store under their signal names, unknown tags included."""
    return store_signals(read_table(spark, folder, "tag_readings"), read_table(spark, folder, "tag_map"),
                         run_folder(spark, "signal_store_load"), on_unknown)


def latest_times(readings: DataFrame, lines: list[str] | None = None,
                 start: str = DEFAULT_START) -> DataFrame:
    """Newest reading second per (site, line) for every site and listed line.

    One pass groups by site with one conditional maximum per line, then the
    result is unpivoted; lines without readings take `start`.
    """
    lines = list(lines or DEFAULT_LINES)
    per_site = readings.groupBy("site").agg(*[
        F.max(F.when(F.col("line") == line, F.col("ts_ns"))).alias(f"l{i}")
        for i, line in enumerate(lines)])
    stacked = per_site.select("site", F.explode(F.array(*[
        F.struct(F.lit(line).alias("line"), F.col(f"l{i}").alias("ts_ns"))
        for i, line in enumerate(lines)])).alias("x"))
    return stacked.select(
        "site", F.col("x.line").alias("line"),
        F.coalesce(to_second(from_epoch(F.col("x.ts_ns"), "ns")),
                   F.lit(start).cast("timestamp")).alias("latest"))


def latest_reading_time(spark: SparkSession, folder: str) -> DataFrame:
    return latest_times(read_table(spark, folder, "tag_readings"))


#: Parquet through the reader that can answer aggregates from file statistics.
FROM_STATISTICS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}
READINGS = "readings"


def store_readings(readings: DataFrame, store: str) -> str:
    """Append historian readings to the store, in a folder for each site and line."""
    return write_measurement(readings, store, READINGS, time_col=None, partition_cols=["site", "line"])


def newest_per_folder(spark: SparkSession, store: str) -> DataFrame:
    """site, line and the largest ts_ns; plan it with the settings of `latest_stored`."""
    return spark.read.schema(TAG_READINGS_SCHEMA).parquet(f"{store}/{READINGS}").groupBy("site", "line").agg(F.max("ts_ns").alias("ts_ns"))


def latest_stored(spark: SparkSession, store: str, **choices) -> DataFrame:
    """Like `latest_times`, for the readings in the store: no reading is read."""
    with settings(spark, FROM_STATISTICS):
        newest = reuse(newest_per_folder(spark, store))
    return latest_times(newest, **choices)


def duplicate_groups(readings: DataFrame) -> DataFrame:
    """Groups of readings equal in site, line, ts_ns, tag_id and value."""
    return (readings.groupBy("site", "line", "ts_ns", "tag_id", "value")
            .agg(F.count("*").alias("copies"), F.min("rid").alias("first_rid"),
                 F.max("rid").alias("last_rid"),
                 ((F.unix_micros(F.max("arrival_time")) - F.unix_micros(F.min("arrival_time")))
                  / F.lit(1e6)).alias("spread_seconds"))
            .where(F.col("copies") >= 2))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups(read_table(spark, folder, "tag_readings"))


def compact_points(readings: DataFrame) -> DataFrame:
    """One row per point (site, line, tag_id, ts_ns): the last write, plus copies."""
    latest = F.max_by(F.struct("value", "arrival_time"), "rid")
    return (readings.groupBy(*POINT_KEY)
            .agg(F.max("rid").alias("rid"), latest.alias("w"), F.count("*").alias("copies"))
            .select("rid", "site", "line", "ts_ns", "tag_id", F.col("w.value").alias("value"),
                    F.col("w.arrival_time").alias("arrival_time"), "copies"))


def reading_point_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store into a new path partitioned by site and date."""
    compacted = compact_points(read_table(spark, folder, "tag_readings"))
    out = os.path.join(run_folder(spark, "reading_point_compaction"), "tag_readings")
    dated = compacted.withColumn("date", F.to_date(from_epoch(F.col("ts_ns"), "ns")))
    return materialize(dated, out, partition_cols=["site", "date"]).drop("date")


def normalize_tag(raw: F.Column, prefix: str = "NPL") -> F.Column:
    """Keep the text from the first `prefix` on and drop ':', '_' and '.'."""
    pos = F.instr(raw, prefix)
    tail = F.substr(raw, pos)
    return F.when(pos > 0, F.regexp_replace(tail, r"[:_.]", ""))


def tag_normalize(spark: SparkSession, folder: str) -> DataFrame:
    tag_map = read_table(spark, folder, "tag_map")
    return tag_map.select("raw_tag", normalize_tag(F.col("raw_tag")).alias("normalized"))
