"""Hourly energy indicators of the disperser line.

* `hourly_energy_per_ton` — hourly mean disperser power over hourly mean
  production in tons per hour (kWh per ton), written as its own measurement.
* `power_production_hourly`, `temperature_production_hourly` — hourly means
  side by side (outer alignment), exported as headed CSV.
* `energy_alignment_check` — per month, whether the power and production
  hours line up, blocking from the first mismatch on.
* `energy_report_monthly` — energy, energy per ton and share of the load of the
  disperser and every refiner.

All read historian readings in long form; power is every tag mapped to
DISP_PWR_M, production every tag mapped to PRODUCTION (kg per minute).
Hourly means come from one grouped aggregate with one conditional mean per
signal, so the readings are scanned and shuffled once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulpline.functions.kpi import energy_intensity, to_tons_per_hour
from pulpline.functions.values import finite_or_null
from pulpline.operators.points import signal_values
from pulpline.plans.historian import STORED_POINTS_SQL
from pulpline.plans.refiners import distinct_samples
from pulpline.session import run_folder
from pulpline.sources.sinks import materialize, stored_measurement, write_csv
from pulpline.sources.tables import read_table

POWER = "DISP_PWR_M"
PRODUCTION = "PRODUCTION"
TEMPERATURE = "HS_TMPT_M"

HOURLY_MEANS_SQL = "WITH " + STORED_POINTS_SQL + """,
hourly AS (
  SELECT site, date_trunc('hour', time) AS hour,
         avg(CASE WHEN name = 'DISP_PWR_M' THEN num END) AS power,
         avg(CASE WHEN name = 'PRODUCTION' THEN num END) AS production,
         avg(CASE WHEN name = 'HS_TMPT_M' THEN num END) AS temperature
  FROM signals GROUP BY site, date_trunc('hour', time)
)
"""

HOURLY_ENERGY_PER_TON_SQL = HOURLY_MEANS_SQL + """
SELECT site, hour, power, production,
       CASE WHEN production IS NULL OR production = 0 OR isnan(power / (production * 60 * 0.001))
                 OR isinf(power / (production * 60 * 0.001)) THEN 0.0
            ELSE power / (production * 60 * 0.001) END AS kwh_per_ton
FROM hourly WHERE power IS NOT NULL
"""

POWER_PRODUCTION_HOURLY_SQL = HOURLY_MEANS_SQL + """
SELECT site, hour, power, production FROM hourly WHERE power IS NOT NULL OR production IS NOT NULL
"""

TEMPERATURE_PRODUCTION_HOURLY_SQL = HOURLY_MEANS_SQL + """
SELECT site, hour, temperature, production FROM hourly
WHERE temperature IS NOT NULL OR production IS NOT NULL
"""

ENERGY_ALIGNMENT_CHECK_SQL = HOURLY_MEANS_SQL + """,
monthly AS (
  SELECT site, date_trunc('month', hour) AS month,
         count(power) AS power_hours, count(production) AS production_hours,
         count(*) FILTER (WHERE (power IS NULL) <> (production IS NULL)) AS unmatched
  FROM hourly WHERE power IS NOT NULL OR production IS NOT NULL
  GROUP BY site, date_trunc('month', hour)
)
SELECT site, month, power_hours, production_hours, unmatched,
       bool_or(power_hours <> production_hours) OVER (PARTITION BY site ORDER BY month
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blocked
FROM monthly
"""


def hourly_signal_means(readings: DataFrame, tag_map: DataFrame,
                        columns: dict[str, str]) -> DataFrame:
    """Hourly means per site of the named signals, one column each.

    `columns` maps an output column to a tag-map name.  The result has one
    row per (site, hour) with any of the signals.
    """
    names = sorted(set(columns.values()))
    values = signal_values(readings, tag_map, names=names)
    hour = F.date_trunc("hour", F.col("time")).alias("hour")
    means = [F.avg(F.when(F.col("name") == name, F.col("num"))).alias(col)
             for col, name in columns.items()]
    return values.groupBy("site", hour).agg(*means)


def any_present(cols: list[str]) -> Column:
    cond = F.lit(False)
    for col in cols:
        cond = cond | F.col(col).isNotNull()
    return cond


def energy_per_ton(readings: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Hourly kWh per ton for every (site, hour) with power."""
    hourly = hourly_signal_means(readings, tag_map, {"power": POWER, "production": PRODUCTION})
    return (hourly.where(F.col("power").isNotNull())
            .select("site", "hour", "power", "production",
                    energy_intensity(F.col("power"), F.col("production")).alias("kwh_per_ton")))


def hourly_energy_per_ton(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly energy per ton, written as its own measurement and read back."""
    result = energy_per_ton(read_table(spark, folder, "tag_readings"),
                            read_table(spark, folder, "tag_map"))
    store = run_folder(spark, "hourly_energy_per_ton")
    return stored_measurement(result, store, "energy_per_ton", time_col="hour")


def paired_profile(readings: DataFrame, tag_map: DataFrame, left: str, left_name: str) -> DataFrame:
    """Hourly means of one signal and production, outer aligned on (site, hour)."""
    hourly = hourly_signal_means(readings, tag_map, {left: left_name, "production": PRODUCTION})
    return hourly.where(any_present([left, "production"])).select("site", "hour", left, "production")


def _export(result: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    out = run_folder(spark, job)
    table = materialize(result, os.path.join(out, "table"))
    write_csv(table, os.path.join(out, "csv"), single_file=True)
    return table


def power_production_hourly(spark: SparkSession, folder: str) -> DataFrame:
    result = paired_profile(read_table(spark, folder, "tag_readings"),
                            read_table(spark, folder, "tag_map"), "power", POWER)
    return _export(result, spark, "power_production_hourly")


def temperature_production_hourly(spark: SparkSession, folder: str) -> DataFrame:
    result = paired_profile(read_table(spark, folder, "tag_readings"),
                            read_table(spark, folder, "tag_map"), "temperature", TEMPERATURE)
    return _export(result, spark, "temperature_production_hourly")


def alignment_check(readings: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Per (site, month): power and production hour counts and the block flag."""
    hourly = paired_profile(readings, tag_map, "power", POWER)
    monthly = (hourly.groupBy("site", F.date_trunc("month", F.col("hour")).alias("month"))
               .agg(F.count("power").alias("power_hours"),
                    F.count("production").alias("production_hours"),
                    F.count(F.when(F.col("power").isNull() != F.col("production").isNull(), 1))
                    .alias("unmatched")))
    # One row per site and month, so this running flag is over a tiny table.
    upto = Window.partitionBy("site").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    mismatch = (F.col("power_hours") != F.col("production_hours")).cast("int")
    return monthly.withColumn("blocked", F.max(mismatch).over(upto) == 1)


def energy_alignment_check(spark: SparkSession, folder: str) -> DataFrame:
    return alignment_check(read_table(spark, folder, "tag_readings"),
                           read_table(spark, folder, "tag_map"))


BASELINE_END = "2018-12-01 00:00:00"

ENERGY_BASELINE_DEVIATION_SQL = f"""
WITH hours AS (SELECT * FROM ({POWER_PRODUCTION_HOURLY_SQL}) WHERE power IS NOT NULL AND production IS NOT NULL),
sums AS (
  SELECT site, avg(power) AS p, avg(production) AS x, covar_pop(power, production) AS shared, var_pop(production) AS spread,
         max(production) - min(production) <= 1e-12 * max(abs(production)) AS flat
  FROM hours WHERE hour < TIMESTAMP '{BASELINE_END}' GROUP BY site
),
lines AS (SELECT site, p, x, CASE WHEN flat THEN 0.0 ELSE shared / spread END AS slope FROM sums),
later AS (
  SELECT site, hour, power, production, p + slope * (production - x) AS expected
  FROM hours JOIN lines USING (site) WHERE hour >= TIMESTAMP '{BASELINE_END}'
)
SELECT *, power - expected AS deviation, sum(power - expected) OVER (PARTITION BY site ORDER BY hour) AS total_kwh FROM later
"""


def baseline_deviation(hours: DataFrame, split: str = BASELINE_END) -> DataFrame:
    """How far each site's hourly power strays from what its production used to need.

    Power is taken as a line over production, fitted by least squares on the
    hours before `split`; where production was constant, it is the mean power.
    From `split` on, every hour has its expected power, the deviation and the
    sum of deviations so far.  Sites without earlier hours have no rows.
    """
    hours, cut = hours.where("power is not null and production is not null"), F.lit(split).cast("timestamp")
    flat = F.max("production") - F.min("production") <= 1e-12 * F.max(F.abs("production"))
    slope = F.when(flat, 0.0).otherwise(F.try_divide(F.covar_pop("power", "production"), F.var_pop("production")))
    lines = hours.where(F.col("hour") < cut).groupBy("site").agg(F.avg("power").alias("_p"), F.avg("production").alias("_x"), slope.alias("_slope"))
    later = hours.where(F.col("hour") >= cut).join(lines, "site")
    later = later.withColumn("expected", F.col("_p") + F.col("_slope") * (F.col("production") - F.col("_x"))).withColumn("deviation", F.col("power") - F.col("expected"))
    # One row per site and hour: a year is under 9,000 rows.
    upto = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return later.select("site", "hour", "power", "production", "expected", "deviation", F.sum("deviation").over(upto).alias("total_kwh"))


def energy_baseline_deviation(spark: SparkSession, folder: str, split: str = BASELINE_END) -> DataFrame:
    """Deviation of hourly disperser power from the first month's line over production."""
    hours = paired_profile(read_table(spark, folder, "tag_readings"), read_table(spark, folder, "tag_map"), "power", POWER)
    return baseline_deviation(hours, split)


ENERGY_REPORT_MONTHLY_SQL = HOURLY_MEANS_SQL + """,
motors AS (
  SELECT site, date_trunc('hour', time) AS hour, asset, avg(kw1) FILTER (WHERE isfinite(kw1)) AS m1, avg(kw2) FILTER (WHERE isfinite(kw2)) AS m2
  FROM (SELECT DISTINCT site, asset, time, kw1, kw2 FROM refiner_samples) GROUP BY ALL
),
consumers AS (
  SELECT site, hour, 'disperser' AS consumer, power, production FROM hourly WHERE power IS NOT NULL
  UNION ALL
  SELECT m.site, m.hour, 'refiner ' || asset, coalesce(m1, 0) + coalesce(m2, 0), production
  FROM motors m LEFT JOIN hourly h ON h.site = m.site AND h.hour = m.hour WHERE m1 IS NOT NULL OR m2 IS NOT NULL
),
months AS (
  SELECT site, date_trunc('month', hour) AS month, consumer, count(*) AS hours, sum(power) AS kwh,
         coalesce(sum(production * 60 * 0.001) FILTER (WHERE production > 0), 0) AS tons,
         sum(power) FILTER (WHERE production > 0) AS producing
  FROM consumers GROUP BY ALL
)
SELECT site, CAST(month AS TIMESTAMP) AS month, consumer, hours, kwh, tons, producing / nullif(tons, 0) AS kwh_per_ton,
       kwh / hours / nullif(sum(kwh / hours) OVER (PARTITION BY site, month), 0) AS share
FROM months
"""


def refiner_power_hourly(samples: DataFrame) -> DataFrame:
    """Hourly power of each refiner: the means of its motors added up, without missing ones."""
    means = distinct_samples(samples).groupBy("site", F.date_trunc("hour", "time").alias("hour"), "asset").agg(
        *[F.avg(finite_or_null(F.col(kw))).alias(kw) for kw in ("kw1", "kw2")])
    both = F.coalesce("kw1", F.lit(0.0)) + F.coalesce("kw2", F.lit(0.0))
    return means.where("kw1 is not null or kw2 is not null").select("site", "hour", "asset", both.alias("power"))


def monthly_report(hourly: DataFrame, refiners: DataFrame) -> DataFrame:
    """Energy, tons, energy per ton and share of the load per site, month and consumer.

    hourly: site, hour, power of the disperser, production.  refiners: site, hour,
    asset, power.  An hour at P kW is P kWh; energy per ton counts the hours
    with production only, and a consumer's share is that of its mean load.
    """
    disperser = hourly.where("power is not null").select("site", "hour", F.lit("disperser").alias("consumer"), "power", "production")
    others = refiners.join(hourly.select("site", "hour", "production"), ["site", "hour"], "left").select(
        "site", "hour", F.concat(F.lit("refiner "), "asset").alias("consumer"), "power", "production")
    running = F.col("production") > 0
    months = disperser.union(others).groupBy("site", F.date_trunc("month", "hour").alias("month"), "consumer").agg(
        F.count("*").alias("hours"), F.sum("power").alias("kwh"),
        F.coalesce(F.sum(F.when(running, to_tons_per_hour(F.col("production")))), F.lit(0.0)).alias("tons"),
        F.sum(F.when(running, F.col("power"))).alias("_running"))
    load = F.col("kwh") / F.col("hours")
    # A handful of consumers per site and month.
    return months.select("site", "month", "consumer", "hours", "kwh", "tons", F.try_divide("_running", "tons").alias("kwh_per_ton"),
                         F.try_divide(load, F.sum(load).over(Window.partitionBy("site", "month"))).alias("share"))


def energy_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly electricity report of each mill, also written as a headed CSV file."""
    hourly = paired_profile(read_table(spark, folder, "tag_readings"), read_table(spark, folder, "tag_map"), "power", POWER)
    hourly = materialize(hourly, os.path.join(run_folder(spark, "energy_report_hours"), "hours"))  # read twice
    report = monthly_report(hourly, refiner_power_hourly(read_table(spark, folder, "refiner_samples")))
    return _export(report, spark, "energy_report_monthly")
