"""Reports on meters over a longer time.

* `meter_energy_daily` — energy per load and day from its power readings, for billing.
* `meter_outages` — stretches of polling cycles in which a meter was not heard.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.operators.sequence import assign_positions, time_block
from pulpline.operators.series import previous_row
from pulpline.plans.meters import CYCLE_MARKER, MESSAGES_SQL, cycle_messages
from pulpline.session import run_folder
from pulpline.sources.messages import accepted_readings, latest_points
from pulpline.sources.sinks import materialize
from pulpline.sources.tables import read_table

METER = ["site", "device", "load"]
MAX_GAP_SECONDS = 6 * 3600
# Polling cycles of a meter that one task puts in order.
CYCLE_BLOCK = 10_000

METER_ENERGY_DAILY_SQL = "WITH " + MESSAGES_SQL + f""",
points AS (
  SELECT site, device, load, time, power FROM accepted
  QUALIFY row_number() OVER (PARTITION BY device, load, time ORDER BY received_at DESC, rqi DESC) = 1
),
pairs AS (
  SELECT *, lag(time) OVER w AS t0, lag(power) OVER w AS p0 FROM points WINDOW w AS (PARTITION BY site, device, load ORDER BY time)
),
energy AS (
  SELECT site, device, load, unnest(generate_series(date_trunc('day', t0), date_trunc('day', time), INTERVAL 1 day)) AS day,
         epoch_us(t0) AS t0, epoch_us(time) AS t1, p0, power AS p1
  FROM pairs WHERE epoch_us(time) - epoch_us(t0) <= {MAX_GAP_SECONDS * 1_000_000}
),
cut AS (SELECT *, greatest(t0, epoch_us(day)) AS a, least(t1, epoch_us(day + INTERVAL 1 day)) AS b FROM energy),
parts AS (
  SELECT site, device, load, CAST(day AS DATE) AS day, (b - a) / 3.6e9 AS hours,
         (b - a) / 3.6e9 * (p0 + (p1 - p0) * ((a - t0) + (b - t0)) / 2 / (t1 - t0)) AS kwh, NULL AS power
  FROM cut WHERE b > a
  UNION ALL SELECT site, device, load, CAST(time AS DATE), 0, 0, power FROM points
)
SELECT site, device, load, day, count(power) AS points, max(power) AS peak_power, sum(kwh) AS kwh, sum(hours) AS covered_hours
FROM parts GROUP BY site, device, load, day
"""

METER_OUTAGES_SQL = "WITH " + MESSAGES_SQL + f""",
firsts AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY rqi ORDER BY received_at) = 1),
ordered AS (
  SELECT *, sum(CASE WHEN starts_with(load, '{CYCLE_MARKER}') THEN 1 ELSE 0 END)
            OVER (PARTITION BY site ORDER BY time, load, rqi ROWS UNBOUNDED PRECEDING) AS cycle
  FROM firsts
),
starts AS (SELECT site, cycle, min(time) AS start_time, max(cycle) OVER (PARTITION BY site) AS n FROM ordered WHERE cycle > 0 GROUP BY site, cycle),
heard AS (
  SELECT site, device, load, cycle, min(time) AS first_time, max(time) AS last_time FROM ordered
  WHERE cycle > 0 AND NOT starts_with(load, '{CYCLE_MARKER}') GROUP BY site, device, load, cycle
),
next AS (
  SELECT *, lead(cycle) OVER w AS back, lead(first_time) OVER w AS back_at FROM heard
  WINDOW w AS (PARTITION BY site, device, load ORDER BY cycle)
)
SELECT h.site, device, load, start_time, CAST(coalesce(back, n + 1) - h.cycle - 1 AS BIGINT) AS missed_cycles,
       last_time AS last_seen, back_at
FROM next h JOIN starts s ON s.site = h.site AND s.cycle = h.cycle + 1 WHERE back IS NULL OR back > h.cycle + 1
"""


def energy_by_day(points: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Energy, covered hours, number of points and peak power per meter and UTC day.

    Between two successive points at most `max_gap_seconds` apart, power runs in
    a straight line, also across midnight; wider gaps carry no energy.
    """
    rows = points.select(*METER, "time", "power", F.to_date("time").alias("_day"))
    rows = previous_row(rows, METER, "_day", "time", ["power"])
    t0, t1 = F.unix_micros("_before.time"), F.unix_micros("time")
    joined = F.coalesce(t1 - t0 <= max_gap_seconds * 1_000_000, F.lit(False))
    first = F.when(joined, F.to_date("_before.time")).otherwise(F.col("_day"))
    days = rows.select("*", t0.alias("_t0"), t1.alias("_t1"), joined.alias("_joined"), F.explode(F.sequence(first, "_day")).alias("day"))
    start = F.greatest("_t0", F.unix_micros(F.col("day").cast("timestamp")))
    end = F.least("_t1", F.unix_micros(F.date_add("day", 1).cast("timestamp")))
    hours = F.when(F.col("_joined"), (end - start) / 3.6e9).otherwise(0.0)
    # On a straight line the mean power of a part is the power half-way.
    half_way = ((start - F.col("_t0")) + (end - F.col("_t0"))) / 2 / (F.col("_t1") - F.col("_t0"))
    mean = F.col("_before.power") + (F.col("power") - F.col("_before.power")) * half_way
    power = F.when(F.col("day") == F.col("_day"), F.col("power"))
    return days.groupBy(*METER, "day").agg(
        F.count(power).alias("points"), F.max(power).alias("peak_power"),
        F.sum(F.when(F.col("_joined"), hours * mean).otherwise(0.0)).alias("kwh"), F.sum(hours).alias("covered_hours"))


def meter_energy_daily(spark: SparkSession, folder: str, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Daily energy of every meter load from its stored points."""
    return energy_by_day(latest_points(accepted_readings(read_table(spark, folder, "meter_messages"))), max_gap_seconds)


def outages(heard: DataFrame, marker: str = CYCLE_MARKER) -> DataFrame:
    """Runs of polling cycles without a message of a meter that had been heard before.

    `heard` has one row per meter and cycle with a message: site, device, load,
    cycle (ordered), first_time and last_time.  Loads that open cycles only
    mark them.  A run that lasts to the site's last cycle has no `back_at`.
    """
    cycles = assign_positions(heard.select("site", "cycle").distinct(), ["site"], ["cycle"],
                              time_block(F.unix_micros("cycle.time"), 86_400))
    rows = heard.where(~F.coalesce(F.col("load").startswith(marker), F.lit(False))).join(cycles, ["site", "cycle"])
    rows = rows.withColumn("_block", F.floor(F.col("position") / CYCLE_BLOCK))
    before = previous_row(rows, METER, "_block", "position", ["last_time"])
    ended = before.select(*METER, (F.col("_before.position") + 1).alias("position"),
                          (F.col("position") - F.col("_before.position") - 1).alias("missed_cycles"),
                          F.col("_before.last_time").alias("last_seen"), F.col("first_time").alias("back_at"))
    last = rows.groupBy(*METER).agg(F.max(F.struct("position", "last_time")).alias("_last"))
    lasting = last.join(cycles.groupBy("site").agg(F.max("position").alias("_end")), "site").select(
        *METER, (F.col("_last.position") + 1).alias("position"), (F.col("_end") - F.col("_last.position")).alias("missed_cycles"),
        F.col("_last.last_time").alias("last_seen"), F.lit(None).cast("timestamp").alias("back_at"))
    starts = cycles.select("site", "position", F.col("cycle.time").alias("start_time"))
    return (ended.union(lasting).where("missed_cycles > 0").join(starts, ["site", "position"])
            .select(*METER, "start_time", "missed_cycles", "last_seen", "back_at"))


def meter_outages(spark: SparkSession, folder: str, marker: str = CYCLE_MARKER) -> DataFrame:
    """Outages of all meters; the cycles in which each was heard are stored once and read by every step."""
    messages = cycle_messages(accepted_readings(read_table(spark, folder, "meter_messages")), marker)
    heard = messages.groupBy(*METER, "cycle").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return outages(materialize(heard, os.path.join(run_folder(spark, "meter_outages"), "heard")), marker)
