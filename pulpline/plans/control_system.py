"""Jobs over the merged control-system table (one row per second).

* `dcs_minute_export` — one-minute means of every signal, exported as the
  training file, one CSV per site.
* `dcs_range_summary` — means of selected fields over a time range.
* `dcs_running_share` — daily share of seconds in which the line ran.
* `line_stop_events` — every stop of the line with its start, end and power.
* `dcs_table_load` — complete running rows as long points.
* `dcs_table_split` — the table cut into numbered files of fixed size.
* `dcs_csv_read` — the table read back from headed CSV exports.
* `driver_correlation_minute`, `significant_drivers` — drivers ranked by
  correlation of minute means with steam use and disperser power.

A second can be stored more than once: whole repeats count once, and of
rows sharing (site, ts_ns) the one with the larger arrival_ns wins.  NaN
and infinite cells read as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulpline.functions.timefn import from_epoch, int_div
from pulpline.functions.values import finite_or_null
from pulpline.operators.correlate import correlations, rank_drivers, significant, with_all_drivers
from pulpline.operators.merge import block_prefix_max
from pulpline.plans.signal_stats import correlation_sql
from pulpline.operators.sequence import assign_positions, series_sizes, split_parts, time_block
from pulpline.session import reuse, run_folder
from pulpline.sources.sinks import materialize, stored_measurement, write_csv
from pulpline.sources.tables import read_table

# The 23 signal columns of the control-system table, in table order.
DCS_SIGNALS = [
    "dc_out_s", "dc_out_m", "wp_in_m", "wp_in_s", "wp_spd_m", "wp_spd_s", "wp_load_t",
    "wp_load_b", "hs_stm", "disp_dil_m", "disp_dil_s", "disp_dil", "disp_pwr_m", "disp_pwr_s",
    "disp_gap", "hs_tmpt_m", "hs_tmpt_s", "dc1_lev", "disp_vib", "dc2_lev", "disp_eng",
    "hs_tmpt_o", "pulp_tmpt_m",
]
MEAN_COLUMNS = [f"mean_{c}" for c in DCS_SIGNALS]
INFLOW, POWER, STEAM = "wp_in_m", "disp_pwr_m", "hs_stm"
RUNNING_MINIMUM = 100.0
MINUTE_TARGETS = [STEAM, POWER]

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in DCS_SIGNALS)
_FINITE = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in DCS_SIGNALS)
DCS_SECONDS_SQL = f"""
seconds AS (
  SELECT site, ts_ns, arrival_ns, make_timestamp(ts_ns // 1000) AS time, {_FINITE}
  FROM dcs_wide
  QUALIFY row_number() OVER (PARTITION BY site, ts_ns ORDER BY arrival_ns DESC, {_ORDER}) = 1
),
minutes AS (
  SELECT site, date_trunc('minute', time) AS minute,
         {", ".join(f"avg({c}) AS mean_{c}" for c in DCS_SIGNALS)}
  FROM seconds GROUP BY site, date_trunc('minute', time)
)
"""

DCS_MINUTE_EXPORT_SQL = "WITH " + DCS_SECONDS_SQL + "SELECT * FROM minutes"

DCS_RANGE_SUMMARY_SQL = "WITH " + DCS_SECONDS_SQL + """
SELECT site, count(*) AS rows, avg(hs_stm) AS mean_hs_stm, avg(disp_pwr_m) AS mean_disp_pwr_m
FROM seconds GROUP BY site
"""

DCS_RUNNING_SHARE_SQL = "WITH " + DCS_SECONDS_SQL + """
SELECT site, CAST(time AS DATE) AS day, count(*) AS seconds,
       count(*) FILTER (WHERE wp_in_m >= 100 AND disp_pwr_m >= 100) AS running,
       count(*) FILTER (WHERE wp_in_m >= 100 AND disp_pwr_m >= 100) / count(*) AS share
FROM seconds GROUP BY site, CAST(time AS DATE)
"""

LINE_STOP_EVENTS_SQL = "WITH " + DCS_SECONDS_SQL + """,
states AS (
  SELECT site, ts_ns, time, disp_pwr_m AS power, wp_in_m < 100 OR disp_pwr_m < 100 AS stopped
  FROM seconds WHERE wp_in_m IS NOT NULL AND disp_pwr_m IS NOT NULL
),
steps AS (
  SELECT *, coalesce(lag(stopped) OVER w AND ts_ns - lag(ts_ns) OVER w <= 60000000000, false) AS after_stop,
         coalesce(NOT lead(stopped) OVER w AND lead(ts_ns) OVER w - ts_ns <= 60000000000, false) AS restarts
  FROM states WINDOW w AS (PARTITION BY site ORDER BY ts_ns)
),
runs AS (
  SELECT *, sum(CASE WHEN after_stop THEN 0 ELSE 1 END) OVER (PARTITION BY site ORDER BY ts_ns) AS run
  FROM steps WHERE stopped
)
SELECT site, min(time) AS start_time, max(time) AS end_time, count(*) AS samples, avg(power) AS mean_power,
       bool_or(restarts) AS restarted
FROM runs GROUP BY site, run
"""

DCS_TABLE_LOAD_SQL = f"""
WITH kept AS (
  SELECT site, ts_ns, arrival_ns, make_timestamp(ts_ns // 1000) AS time, {_FINITE}
  FROM dcs_wide
),
complete AS (
  SELECT * FROM kept
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in DCS_SIGNALS)}
    AND wp_in_m >= 100 AND disp_pwr_m >= 100
  QUALIFY row_number() OVER (PARTITION BY site, ts_ns ORDER BY arrival_ns DESC, {_ORDER}) = 1
)
SELECT site, time, field, value FROM complete
UNPIVOT (value FOR field IN ({", ".join(DCS_SIGNALS)}))
"""

DCS_TABLE_SPLIT_SQL = """
WITH ordered AS (
  SELECT site, make_timestamp(ts_ns // 1000) AS time,
         row_number() OVER (PARTITION BY site ORDER BY ts_ns, arrival_ns) - 1 AS p
  FROM dcs_wide
)
SELECT site, CAST(p // 1000000 AS INTEGER) AS part, count(*) AS rows, min(time) AS first_time,
       max(time) AS last_time
FROM ordered GROUP BY site, p // 1000000
"""


DRIVER_CORRELATION_MINUTE_SQL = correlation_sql("WITH " + DCS_SECONDS_SQL + """,
long AS (
  SELECT site, minute, regexp_replace(column_name, '^mean_', '') AS name, mean
  FROM minutes UNPIVOT (mean FOR column_name IN (""" + ", ".join(MEAN_COLUMNS) + """))
),
pairs AS (
  SELECT d.site, t.name AS target, d.name AS driver, d.minute, d.mean AS x, t.mean AS y
  FROM long d JOIN long t ON t.site = d.site AND t.minute = d.minute AND t.name IN ('hs_stm', 'disp_pwr_m')
  WHERE d.name <> t.name
)""", {t: [c for c in DCS_SIGNALS if c != t] for t in MINUTE_TARGETS})


def finite_signals(dcs: DataFrame) -> DataFrame:
    """time from ts_ns, and every signal with non-finite cells as null."""
    return dcs.select("site", "ts_ns", "arrival_ns",
                      from_epoch(F.col("ts_ns"), "ns").alias("time"),
                      *[finite_or_null(F.col(c)).alias(c) for c in DCS_SIGNALS])


def latest_seconds(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (site, ts_ns): the row with the largest arrival_ns.

    Rows that tie on arrival_ns are resolved as a whole: the one with the
    larger cells in column order wins (null lowest), so a second is always
    one stored row, never a mix.  `extra_keys` are functions of ts_ns
    carried as group keys so a later aggregate on them needs no new shuffle.
    """
    keys = ["site", "ts_ns"] + list(extra_keys or [])
    latest = F.max(F.struct("arrival_ns", *DCS_SIGNALS)).alias("_row")
    return (rows.groupBy(*keys).agg(latest)
            .select(*keys, "_row.*")
            .withColumn("time", from_epoch(F.col("ts_ns"), "ns")))


def minute_means(dcs: DataFrame) -> DataFrame:
    """One row per (site, minute) with `mean_<signal>` of non-null values."""
    rows = finite_signals(dcs).withColumn("minute", F.date_trunc("minute", F.col("time")))
    # One exchange on (site, minute) serves both the per-second choice and
    # the per-minute mean.
    rows = rows.repartition("site", "minute")
    seconds = latest_seconds(rows, extra_keys=["minute"])
    return seconds.groupBy("site", "minute").agg(*[F.avg(c).alias(f"mean_{c}") for c in DCS_SIGNALS])


def dcs_minute_export(spark: SparkSession, folder: str) -> DataFrame:
    """Minute means exported as headed CSV, one file per site."""
    result = minute_means(read_table(spark, folder, "dcs_wide"))
    out = run_folder(spark, "dcs_minute_export")
    table = materialize(result, os.path.join(out, "table"))
    export = table.withColumn("site_folder", F.col("site")).repartition("site_folder")
    write_csv(export.sortWithinPartitions("minute"), os.path.join(out, "csv"), partition_cols=["site_folder"])
    return table


def range_summary(dcs: DataFrame, fields: list[str], start_ns: int | None = None,
                  end_ns: int | None = None) -> DataFrame:
    """Per site: rows in [start, end) and the mean of each field."""
    rows = dcs
    if start_ns is not None:
        rows = rows.where(F.col("ts_ns") >= F.lit(start_ns))
    if end_ns is not None:
        rows = rows.where(F.col("ts_ns") < F.lit(end_ns))
    seconds = latest_seconds(finite_signals(rows))
    return seconds.groupBy("site").agg(F.count("*").alias("rows"),
                                       *[F.avg(f).alias(f"mean_{f}") for f in fields])


def dcs_range_summary(spark: SparkSession, folder: str, fields: list[str] | None = None,
                      start_ns: int | None = None, end_ns: int | None = None) -> DataFrame:
    return range_summary(read_table(spark, folder, "dcs_wide"),
                         list(fields or [STEAM, POWER]), start_ns, end_ns)


def running(inflow: F.Column, power: F.Column, minimum: float = RUNNING_MINIMUM) -> F.Column:
    """Running when both signals are present and at least `minimum`."""
    return inflow.isNotNull() & power.isNotNull() & (inflow >= minimum) & (power >= minimum)


def running_share(dcs: DataFrame) -> DataFrame:
    rows = finite_signals(dcs).withColumn("day", F.to_date(F.col("time")))
    rows = rows.repartition("site", "day")
    seconds = latest_seconds(rows, extra_keys=["day"])
    return (seconds.groupBy("site", "day")
            .agg(F.count("*").alias("seconds"),
                 F.count(F.when(running(F.col(INFLOW), F.col(POWER)), 1)).alias("running"))
            .withColumn("share", F.col("running") / F.col("seconds")))


def dcs_running_share(spark: SparkSession, folder: str) -> DataFrame:
    return running_share(read_table(spark, folder, "dcs_wide"))


def stop_events(dcs: DataFrame, max_gap: int = 60, block_seconds: int = 3600) -> DataFrame:
    """One row per stop: unbroken stopped rows at most `max_gap` seconds apart.

    Rows without inflow or power are left out.  Each row takes the row before it
    and the latest row that opened a stop, found in blocks of time with a carry
    from earlier blocks, so no task orders a whole site.
    """
    seconds = latest_seconds(finite_signals(dcs)).where(F.col(INFLOW).isNotNull() & F.col(POWER).isNotNull())
    rows = seconds.select("site", "ts_ns", F.col(POWER).alias("power"),
                          (~running(F.col(INFLOW), F.col(POWER))).alias("stopped"),
                          F.struct("ts_ns", (~running(F.col(INFLOW), F.col(POWER))).alias("stopped")).alias("state"),
                          int_div(F.col("ts_ns"), block_seconds * 10**9).alias("block"))
    rows = block_prefix_max(rows, ["site"], "block", "state", "before", "ts_ns")
    near = F.col("ts_ns") - F.col("before.ts_ns") <= F.lit(max_gap * 10**9)
    rows = rows.withColumn("follows", F.coalesce(F.col("before.stopped") & near, F.lit(False)))
    rows = rows.withColumn("opens", F.when(F.col("stopped") & ~F.col("follows"), F.col("ts_ns")))
    rows = block_prefix_max(rows, ["site"], "block", "opens", "opened", "ts_ns")
    # The running row right after a stop belongs to it as the sign of a restart.
    stops = rows.where(F.col("stopped") | F.col("follows")).withColumn("start", F.coalesce("opens", "opened"))
    time = F.when(F.col("stopped"), F.col("ts_ns"))
    return (stops.groupBy("site", "start")
            .agg(F.max(time).alias("end"), F.count(time).alias("samples"),
                 F.avg(F.when(F.col("stopped"), F.col("power"))).alias("mean_power"),
                 F.max(~F.col("stopped")).alias("restarted"))
            .select("site", from_epoch(F.col("start"), "ns").alias("start_time"), from_epoch(F.col("end"), "ns").alias("end_time"),
                    "samples", "mean_power", "restarted"))


def line_stop_events(spark: SparkSession, folder: str, max_gap: int = 60) -> DataFrame:
    return stop_events(read_table(spark, folder, "dcs_wide"), max_gap)


def complete_running_points(dcs: DataFrame) -> DataFrame:
    """Rows with every signal present and the line running, as long points."""
    rows = finite_signals(dcs)
    complete = F.lit(True)
    for c in DCS_SIGNALS:
        complete = complete & F.col(c).isNotNull()
    kept = rows.where(complete & running(F.col(INFLOW), F.col(POWER)))
    seconds = latest_seconds(kept)
    return seconds.unpivot(["site", "time"], DCS_SIGNALS, "field", "value")


def dcs_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Long points of complete running seconds, written per field and day.

    The write is partitioned by field and date, and spread over many tasks
    by (site, date, field), so no task holds a whole site.
    """
    points = complete_running_points(read_table(spark, folder, "dcs_wide"))
    store = run_folder(spark, "dcs_table_load")
    sliced = points.repartition("site", F.to_date("time"), "field")
    return stored_measurement(sliced, store, "dcs", partition_cols=["field"]).select("site", "time", "field", "value")


def split_table(dcs: DataFrame, rows: int | None = 1_000_000, parts: int | None = None) -> DataFrame:
    """Every row with its 0-based position per site and its part number."""
    micros = F.call_function("div", F.col("ts_ns"), F.lit(1000))
    positioned = assign_positions(dcs, ["site"], ["ts_ns", "arrival_ns"], time_block(micros))
    if parts is not None:
        positioned = positioned.join(series_sizes(dcs, ["site"]), ["site"], "inner")
        return positioned.withColumn("part", split_parts(F.col("position"), F.col("n"), parts=parts))
    return positioned.withColumn("part", split_parts(F.col("position"), None, rows=rows))


def dcs_table_split(spark: SparkSession, folder: str, rows: int | None = 1_000_000,
                    parts: int | None = None) -> DataFrame:
    """Cut per site by time into parts; each part is one headed CSV file."""
    dcs = read_table(spark, folder, "dcs_wide")
    cut = split_table(dcs, rows=rows if parts is None else None, parts=parts)
    cut = cut.withColumn("time", from_epoch(F.col("ts_ns"), "ns"))
    out = run_folder(spark, "dcs_table_split")
    files = (cut.withColumn("site_folder", F.col("site")).withColumn("part_no", F.col("part"))
             .repartition("site_folder", "part_no")
             .sortWithinPartitions("position")
             .select("site_folder", "part_no", "site", "time", "arrival_ns", *DCS_SIGNALS))
    write_csv(files, os.path.join(out, "parts"), partition_cols=["site_folder", "part_no"])
    report = (cut.groupBy("site", "part")
              .agg(F.count("*").alias("rows"), F.min("time").alias("first_time"),
                   F.max("time").alias("last_time")))
    return materialize(report, os.path.join(out, "report"))


DCS_CSV_SCHEMA = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("time", T.StringType()),
     T.StructField("arrival_ns", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in DCS_SIGNALS])


def read_dcs_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headed CSV exports of the table with a declared schema.

    Time is `yyyy-MM-dd HH:mm:ss` UTC text; empty cells are null and
    non-finite numbers read as null.  arrival_ns is dropped.
    """
    raw = (spark.read.option("header", True).option("mode", "FAILFAST")
           .schema(DCS_CSV_SCHEMA).csv(paths))
    return raw.select("site", F.to_timestamp("time", "yyyy-MM-dd HH:mm:ss").alias("time"),
                      *[finite_or_null(F.col(c)).alias(c) for c in DCS_SIGNALS])


def minute_long(dcs: DataFrame) -> DataFrame:
    """Minute means in long form: site, minute, signal, mean (non-null only)."""
    wide = minute_means(dcs)
    stacked = wide.unpivot(["site", "minute"], MEAN_COLUMNS, "column", "mean")
    return (stacked.where(F.col("mean").isNotNull())
            .select("site", "minute", F.regexp_replace("column", "^mean_", "").alias("name"), "mean"))


def minute_driver_correlation(dcs: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """Per (site, target, driver): n, pearson, spearman and rank.

    The minute means are computed once and reused by every target.
    """
    long = reuse(minute_long(dcs))
    frames, grids = [], []
    for target in targets or MINUTE_TARGETS:
        tgt = long.where(F.col("name") == target).select("site", "minute", F.col("mean").alias("y"))
        drv = long.where(F.col("name") != target).select(
            "site", "minute", F.col("name").alias("driver"), F.col("mean").alias("x"))
        frames.append(drv.join(tgt, ["site", "minute"], "inner").withColumn("target", F.lit(target)))
        grids.append((target, tgt.select("site").distinct()))
    pairs = frames[0]
    for more in frames[1:]:
        pairs = pairs.unionByName(more)
    corr = correlations(pairs, ["site", "target", "driver"])
    full = None
    for target, sites in grids:
        part = with_all_drivers(corr.where(F.col("target") == target), sites, target,
                                [c for c in DCS_SIGNALS if c != target])
        full = part if full is None else full.unionByName(part)
    corr = full
    return (rank_drivers(corr, ["site", "target"])
            .select("site", "target", "driver", "n", "pearson", "spearman", F.col("rank").cast("int")))


def driver_correlation_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked minute correlation report, written as headed CSV."""
    ranked = minute_driver_correlation(read_table(spark, folder, "dcs_wide"))
    out = run_folder(spark, "driver_correlation_minute")
    table = materialize(ranked, os.path.join(out, "table"))
    write_csv(table.orderBy("site", "target", "rank"), os.path.join(out, "csv"), single_file=True)
    return table


def significant_drivers(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    corr = minute_driver_correlation(read_table(spark, folder, "dcs_wide"))
    return significant(corr, alpha).select("site", "target", "driver", "n", "pearson", "t_stat", "p_value")
