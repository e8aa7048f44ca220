"""Refiner jobs over 15-second refiner samples.

* `refiner_gap_fill` — regular 15-second grid per refiner, gaps filled by
  linear interpolation, filled rows returned for write-back.
* `refiner_gap_report` — per refiner and day, how complete sampling is.
* `refiner_production` — production from stock flow and line consistency.
* `refiner_unit_power`, `refiner_unit_power_hourly` — motor power per unit
  of production, zeroing implausible values, and its hourly means.
* `refiner_production_restatement` — production and unit power restated with
  the measured consistency, as a later write that wins.
* `refiner_field_upsert` — derived fields merged into the refiner table,
  the newest non-null write of each field winning.

Gap fill, production, unit power and the restatement append to an update log
(`pulpline.operators.upsert`).  Jobs given the same `log` share it, and the
newest write of a field wins.

A sample is identified by (site, asset, time); stored copies are equal.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.functions.kpi import UNIT_POWER_LIMIT, production_rate, to_tons_per_hour, unit_power
from pulpline.functions.timefn import int_div
from pulpline.functions.values import finite_or_null
from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.series import filled_value, truncate_toward_zero, until_next
from pulpline.operators.upsert import append_update, compact_updates, read_updates, resolve_fields, resolved_updates
from pulpline.session import run_folder
from pulpline.sources.sinks import materialize, stored_measurement
from pulpline.sources.tables import read_table

FIELDS = ["kw1", "am1", "kw_ht1", "kw2", "am2", "kw_ht2", "con", "flow_m", "flow_s"]
KEY = ["site", "asset", "time"]
GRID_START = "2018-11-01 00:00:00"
GRID_END = "2018-12-31 23:59:59"
STEP_SECONDS = 15
INT_COLS = ["am2", "flow_s"]
SLOTS_PER_DAY = 86400 // STEP_SECONDS
MERGED_FIELDS = FIELDS + ["prod", "kw_bu1", "kw_bu2"]


def _fill_sql() -> str:
    cols = []
    for f in FIELDS:
        prev_v = f"last_value({f} IGNORE NULLS) OVER w_up"
        prev_k = f"last_value(CASE WHEN {f} IS NOT NULL THEN k END IGNORE NULLS) OVER w_up"
        next_v = f"first_value({f} IGNORE NULLS) OVER w_down"
        next_k = f"first_value(CASE WHEN {f} IS NOT NULL THEN k END IGNORE NULLS) OVER w_down"
        val = (f"CASE WHEN {f} IS NOT NULL THEN {f} "
               f"WHEN {prev_k} IS NOT NULL AND {next_k} IS NOT NULL THEN "
               f"{prev_v} + ({next_v} - {prev_v}) * (k - {prev_k}) / ({next_k} - {prev_k}) "
               f"WHEN {prev_k} IS NOT NULL THEN {prev_v} END")
        if f in INT_COLS:
            val = f"CAST(trunc({val}) AS DOUBLE)"
        cols.append(f"{val} AS {f}")
    anynull = " OR ".join(f"{f} IS NULL" for f in FIELDS)
    return f"""
WITH samples AS (SELECT DISTINCT * FROM refiner_samples),
assets AS (SELECT DISTINCT site, asset FROM refiner_samples),
grid AS (
  SELECT a.site, a.asset, g.time,
         (epoch(g.time) - epoch(TIMESTAMP '{GRID_START}')) // {STEP_SECONDS} AS k
  FROM assets a CROSS JOIN generate_series(TIMESTAMP '{GRID_START}', TIMESTAMP '{GRID_END}',
                                           INTERVAL {STEP_SECONDS} SECOND) g(time)
),
slots AS (
  SELECT g.site, g.asset, g.time, g.k, {", ".join(f"s.{f}" for f in FIELDS)},
         ({anynull}) AS had_gap
  FROM grid g LEFT JOIN samples s ON s.site = g.site AND s.asset = g.asset AND s.time = g.time
),
filled AS (
  SELECT site, asset, time, had_gap, {", ".join(cols)}
  FROM slots
  WINDOW w_up AS (PARTITION BY site, asset ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_down AS (PARTITION BY site, asset ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT site, asset, time, {", ".join(FIELDS)} FROM filled WHERE had_gap
"""


REFINER_GAP_FILL_SQL = _fill_sql()

REFINER_GAP_REPORT_SQL = f"""
WITH samples AS (SELECT DISTINCT * FROM refiner_samples),
reported AS (
  SELECT site, asset, {", ".join(f"count({f}) > 0 AS has_{f}" for f in FIELDS)}
  FROM samples GROUP BY site, asset
),
tagged AS (
  SELECT s.*, (epoch_us(s.time) % ({STEP_SECONDS} * 1000000)) = 0 AS on_slot,
         {" + ".join(f"CASE WHEN r.has_{f} AND s.{f} IS NULL THEN 1 ELSE 0 END" for f in FIELDS)} AS nulls
  FROM samples s JOIN reported r ON r.site = s.site AND r.asset = s.asset
)
SELECT site, asset, CAST(time AS DATE) AS day, CAST({SLOTS_PER_DAY} AS BIGINT) AS expected,
       count(DISTINCT time) FILTER (WHERE on_slot) AS on_grid,
       count(DISTINCT time) FILTER (WHERE NOT on_slot) AS off_grid,
       {SLOTS_PER_DAY} - count(DISTINCT time) FILTER (WHERE on_slot) AS missing,
       coalesce(sum(nulls) FILTER (WHERE on_slot), 0) AS null_cells
FROM tagged GROUP BY site, asset, CAST(time AS DATE)
"""

_PROD_SQL = ("CASE WHEN asset LIKE '%LB%' THEN 4.0 / 100 * flow_m "
             "WHEN asset LIKE '%NB%' THEN 4.3 / 100 * flow_m END")

REFINER_PRODUCTION_SQL = f"""
SELECT DISTINCT site, asset, time, {_PROD_SQL} AS prod
FROM refiner_samples WHERE flow_m IS NOT NULL AND (asset LIKE '%LB%' OR asset LIKE '%NB%')
"""


def _unit_sql(kw: str) -> str:
    ratio = f"({kw} / (prod * 60 / 1000))"
    return (f"CASE WHEN {kw} IS NULL OR prod IS NULL OR prod = 0 OR NOT isfinite({ratio}) THEN 0.0 "
            f"WHEN {ratio} > 200 THEN 0.0 ELSE {ratio} END")


_UNIT_POWER_BASE = f"""
WITH samples AS (SELECT DISTINCT site, asset, time, kw1, kw2, {_PROD_SQL} AS prod FROM refiner_samples),
unit AS (
  SELECT site, asset, time, {_unit_sql("kw1")} AS kw_bu1, {_unit_sql("kw2")} AS kw_bu2
  FROM samples WHERE kw1 IS NOT NULL OR kw2 IS NOT NULL OR prod IS NOT NULL
)
"""

REFINER_UNIT_POWER_SQL = _UNIT_POWER_BASE + "SELECT * FROM unit"

REFINER_UNIT_POWER_HOURLY_SQL = _UNIT_POWER_BASE + """
SELECT site, asset, date_trunc('hour', time) AS hour, count(*) AS samples,
       avg(kw_bu1) AS mean_kw_bu1, avg(kw_bu2) AS mean_kw_bu2,
       avg(CASE WHEN kw_bu1 = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM unit GROUP BY ALL
"""


def _energy_sql(i: int) -> str:
    counts = f"isfinite(kw{i}) AND isfinite(prod) AND prod > 0 AND kw{i} / (prod * 60 * 0.001) <= 200"
    return (f"coalesce(sum(kw{i}) FILTER (WHERE {counts}) / sum(prod * 60 * 0.001) FILTER (WHERE {counts}), 0.0)")


REFINER_ENERGY_DAILY_SQL = f"""
WITH samples AS (SELECT DISTINCT site, asset, time, kw1, kw2, {_PROD_SQL} AS prod FROM refiner_samples)
SELECT site, asset, CAST(time AS DATE) AS day, avg(prod) FILTER (WHERE isfinite(prod)) AS production,
       {_energy_sql(1)} AS kwh_per_ton_1, {_energy_sql(2)} AS kwh_per_ton_2,
       {_energy_sql(1)} + {_energy_sql(2)} AS kwh_per_ton
FROM samples GROUP BY site, asset, CAST(time AS DATE)
HAVING count(*) FILTER (WHERE isfinite(kw1) OR isfinite(kw2)) > 0
"""


def _restated_sql(kw: str) -> str:
    return _unit_sql(kw).replace("prod", "coalesce(measured, prod_before)")


REFINER_PRODUCTION_RESTATEMENT_SQL = f"""
WITH runs AS (
  SELECT DISTINCT site, asset, time, kw1, kw2, {_PROD_SQL} AS prod_before,
         CASE WHEN isfinite(con) THEN con / 100 * flow_m END AS measured
  FROM refiner_samples WHERE flow_m IS NOT NULL AND (asset LIKE '%LB%' OR asset LIKE '%NB%')
)
SELECT site, asset, time, prod_before, coalesce(measured, prod_before) AS prod,
       {_restated_sql("kw1")} AS kw_bu1, {_restated_sql("kw2")} AS kw_bu2, measured IS NOT NULL AS restated
FROM runs
"""


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (site, asset, time); stored copies are equal rows."""
    return samples.dropDuplicates(KEY)


def gap_fill(samples: DataFrame, start: str = GRID_START, end: str = GRID_END,
             step_seconds: int = STEP_SECONDS, int_cols: list[str] | None = None) -> DataFrame:
    """Filled grid rows of every slot that had a null field or no sample.

    Only samples are shuffled and sorted, by day blocks.  Each sample knows the
    next one and the valid values around the gap between them, and the slots of
    the gap are made from that.  A row before the grid stands for the gap before
    a refiner's first sample.
    """
    ints = set(INT_COLS if int_cols is None else int_cols)
    t0 = F.unix_micros(F.lit(start).cast("timestamp"))
    t1 = F.unix_micros(F.lit(end).cast("timestamp"))
    step = F.lit(step_seconds * 1_000_000)
    micros = F.unix_micros(F.col("time"))
    slot = int_div(micros - t0, step)
    on_grid = samples.where((micros >= t0) & (micros <= t1) & (F.pmod(micros - t0, step) == 0)).select("site", "asset", slot.alias("slot"), *FIELDS)
    before = samples.select("site", "asset").distinct().select("site", "asset", F.lit(-1).cast("long").alias("slot"), *[F.lit(None).cast("double").alias(f) for f in FIELDS])
    rows = on_grid.unionByName(before).withColumn("block", F.floor(F.col("slot") * step_seconds / 86400))
    part = ["site", "asset", "block"]
    rows = until_next(rows.repartition(*part).dropDuplicates([*part, "slot"]), ["site", "asset"], "block", "slot", FIELDS)
    has_null = F.greatest(*[F.col(f).isNull() for f in FIELDS])
    first = F.when((F.col("slot") >= 0) & has_null, F.col("slot")).otherwise(F.col("slot") + 1)
    last = F.coalesce("_until", int_div(t1 - t0, step) + 1) - 1
    # A short row can stand for months without a sample: gaps are cut into days and spread before their slots are made.
    per_day = 86400 // step_seconds
    gaps = rows.withColumn("first", first).withColumn("last", last).where("first <= last")
    gaps = gaps.withColumn("day", F.explode(F.sequence(int_div(F.col("first"), per_day), int_div(F.col("last"), per_day))))
    spread = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = gaps.repartition(spread, "site", "asset", "day").withColumn("at", F.explode(F.sequence(
        F.greatest("first", F.col("day") * per_day), F.least("last", (F.col("day") + 1) * per_day - 1))))
    filled = [(truncate_toward_zero(filled_value(f, "at")) if f in ints else filled_value(f, "at")).alias(f) for f in FIELDS]
    return slots.select("site", "asset", F.timestamp_micros(t0 + F.col("at") * step).alias("time"), *filled)


def refiner_gap_fill(spark: SparkSession, folder: str, start: str = GRID_START, end: str = GRID_END,
                     step_seconds: int = STEP_SECONDS, int_cols: list[str] | None = None,
                     log: str | None = None) -> DataFrame:
    """Gap-filled grid rows, appended to the refiner update log and returned."""
    filled = gap_fill(read_table(spark, folder, "refiner_samples"), start, end, step_seconds, int_cols)
    store = run_folder(spark, "refiner_gap_fill")
    table = materialize(filled, os.path.join(store, "filled"))
    append_update(log or os.path.join(store, "refiner_updates"), table, KEY, FIELDS, MERGED_FIELDS)
    return table


def gap_report(samples: DataFrame) -> DataFrame:
    rows = distinct_samples(samples)
    reported = rows.groupBy("site", "asset").agg(*[(F.count(f) > 0).alias(f"has_{f}") for f in FIELDS])
    micros = F.unix_micros(F.col("time"))
    on_slot = F.pmod(micros, F.lit(STEP_SECONDS * 1_000_000)) == 0
    nulls = sum((F.col(f"has_{f}") & F.col(f).isNull()).cast("long") for f in FIELDS)
    tagged = (rows.join(sized_broadcast(reported), ["site", "asset"], "inner")
              .withColumn("on_slot", on_slot).withColumn("nulls", nulls))
    return (tagged.groupBy("site", "asset", F.to_date("time").alias("day"))
            .agg(F.lit(SLOTS_PER_DAY).cast("long").alias("expected"),
                 F.count(F.when(F.col("on_slot"), 1)).alias("on_grid"),
                 F.count(F.when(~F.col("on_slot"), 1)).alias("off_grid"),
                 F.coalesce(F.sum(F.when(F.col("on_slot"), F.col("nulls"))), F.lit(0)).cast("long")
                 .alias("null_cells"))
            .withColumn("missing", F.col("expected") - F.col("on_grid"))
            .select("site", "asset", "day", "expected", "on_grid", "off_grid", "missing", "null_cells"))


def refiner_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return gap_report(read_table(spark, folder, "refiner_samples"))


def production(samples: DataFrame) -> DataFrame:
    rows = distinct_samples(samples)
    line = F.col("asset").contains("LB") | F.col("asset").contains("NB")
    return (rows.where(F.col("flow_m").isNotNull() & line)
            .select(*KEY, production_rate(F.col("asset"), F.col("flow_m")).alias("prod")))


def refiner_production(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Production per sample, written back as a field of the refiner measurement."""
    store = run_folder(spark, "refiner_production")
    table = materialize(production(read_table(spark, folder, "refiner_samples")), os.path.join(store, "production"))
    append_update(log or os.path.join(store, "refiner_updates"), table, KEY, ["prod"], MERGED_FIELDS)
    return table


def unit_powers(samples: DataFrame) -> DataFrame:
    rows = distinct_samples(samples)
    prod = production_rate(F.col("asset"), F.col("flow_m"))
    rows = rows.select(*KEY, "kw1", "kw2", prod.alias("prod"))
    present = F.col("kw1").isNotNull() | F.col("kw2").isNotNull() | F.col("prod").isNotNull()
    return rows.where(present).select(
        *KEY, unit_power(F.col("kw1"), F.col("prod")).alias("kw_bu1"),
        unit_power(F.col("kw2"), F.col("prod")).alias("kw_bu2"))


def refiner_unit_power(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Unit power per sample, written back as fields of the refiner measurement."""
    result = unit_powers(read_table(spark, folder, "refiner_samples"))
    store = run_folder(spark, "refiner_unit_power")
    table = materialize(result, os.path.join(store, "unit_power"))
    append_update(log or os.path.join(store, "refiner_updates"), table, KEY, ["kw_bu1", "kw_bu2"], MERGED_FIELDS)
    return table


def unit_power_hourly(samples: DataFrame) -> DataFrame:
    unit = unit_powers(samples)
    return (unit.groupBy("site", "asset", F.date_trunc("hour", "time").alias("hour"))
            .agg(F.count("*").alias("samples"), F.avg("kw_bu1").alias("mean_kw_bu1"),
                 F.avg("kw_bu2").alias("mean_kw_bu2"),
                 F.avg(F.when(F.col("kw_bu1") == 0, 1.0).otherwise(0.0)).alias("zero_share")))


def refiner_unit_power_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return unit_power_hourly(read_table(spark, folder, "refiner_samples"))


RESTATED = ["prod", "kw_bu1", "kw_bu2"]


def indicators(samples: DataFrame, prod: Column) -> DataFrame:
    """Production `prod` and the unit power that follows from it."""
    return samples.withColumn("prod", prod).select(
        *KEY, "prod", unit_power(F.col("kw1"), F.col("prod")).alias("kw_bu1"),
        unit_power(F.col("kw2"), F.col("prod")).alias("kw_bu2"))


def refiner_production_restatement(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Restate production and unit power where the consistency was measured.

    Two writes go to the update log: with the fixed consistency of the line, then
    with the measured one.  Values are resolved from the whole log, so whatever is
    written last wins.
    """
    log = log or os.path.join(run_folder(spark, "refiner_production_restatement"), "refiner_updates")
    line = F.col("asset").contains("LB") | F.col("asset").contains("NB")
    samples = distinct_samples(read_table(spark, folder, "refiner_samples")).where(F.col("flow_m").isNotNull() & line)
    fixed = indicators(samples, production_rate(F.col("asset"), F.col("flow_m")))
    first = append_update(log, fixed, KEY, RESTATED, MERGED_FIELDS)
    measured = samples.where(finite_or_null(F.col("con")).isNotNull())
    second = append_update(log, indicators(measured, F.col("con") / 100 * F.col("flow_m")), KEY, RESTATED, MERGED_FIELDS)
    writes = read_updates(spark, log)
    final = resolve_fields(writes, KEY, RESTATED, F.max(F.when(F.col("seq") == first, F.col("prod"))).alias("prod_before"),
                           F.max(F.col("seq") == second).alias("restated"), F.max(F.col("seq") == first).alias("_run"))
    return final.where("_run").select(*KEY, "prod_before", *RESTATED, "restated")


def energy_daily(samples: DataFrame) -> DataFrame:
    """Per refiner and day: mean production and kWh per ton of each motor and of both.

    A sample counts for a motor when power and production are present, the
    refiner produces and the ratio is plausible.
    """
    rows = distinct_samples(samples).select(
        *KEY, finite_or_null(F.col("kw1")).alias("kw1"), finite_or_null(F.col("kw2")).alias("kw2"),
        finite_or_null(production_rate(F.col("asset"), F.col("flow_m"))).alias("prod"))
    tons = to_tons_per_hour(F.col("prod"))
    ratios = []
    for i in (1, 2):
        kw = F.col(f"kw{i}")
        counts = (F.col("prod") > 0) & (F.try_divide(kw, tons) <= UNIT_POWER_LIMIT)
        ratio = F.try_divide(F.sum(F.when(counts, kw)), F.sum(F.when(counts, tons)))
        ratios.append(F.coalesce(ratio, F.lit(0.0)).alias(f"kwh_per_ton_{i}"))
    return (rows.groupBy("site", "asset", F.to_date("time").alias("day"))
            .agg(F.avg("prod").alias("production"), *ratios, F.count(F.coalesce("kw1", "kw2")).alias("_present"))
            .where(F.col("_present") > 0).drop("_present")
            .withColumn("kwh_per_ton", F.col("kwh_per_ton_1") + F.col("kwh_per_ton_2")))


def refiner_energy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy per ton, written as a measurement of its own."""
    result = energy_daily(read_table(spark, folder, "refiner_samples"))
    return stored_measurement(result, run_folder(spark, "refiner_energy_daily"), "refiner_energy_daily", time_col=None)


def with_indicators(samples: DataFrame) -> DataFrame:
    """One row per sample with production and unit power beside its fields."""
    line = F.col("asset").contains("LB") | F.col("asset").contains("NB")
    rate = production_rate(F.col("asset"), F.col("flow_m"))
    rows = distinct_samples(samples).select(*KEY, *FIELDS, rate.alias("_rate"))
    present = F.col("kw1").isNotNull() | F.col("kw2").isNotNull() | F.col("_rate").isNotNull()
    return rows.select(*KEY, *FIELDS, F.when(F.col("flow_m").isNotNull() & line, F.col("_rate")).alias("prod"),
                       *[F.when(present, unit_power(F.col(f"kw{i}"), F.col("_rate"))).alias(f"kw_bu{i}") for i in (1, 2)])


def field_upsert(samples: DataFrame, log: str) -> DataFrame:
    """Samples with their indicators, then the gap fill, written to the update log and resolved.

    Gap fill and indicators have no field in common, so two writes do for all.
    Running it again on the same log adds equal values, which change nothing.
    """
    spark = samples.sparkSession
    append_update(log, with_indicators(samples), KEY, MERGED_FIELDS, MERGED_FIELDS)
    append_update(log, gap_fill(samples), KEY, FIELDS, MERGED_FIELDS)
    compact_updates(spark, log, KEY, MERGED_FIELDS)
    return resolved_updates(spark, log, KEY, MERGED_FIELDS)


def refiner_field_upsert(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """The merged refiner table, from an update log (a new one when not given)."""
    log = log or os.path.join(run_folder(spark, "refiner_field_upsert"), "refiner_updates")
    return field_upsert(read_table(spark, folder, "refiner_samples"), log)
