"""Forecasting jobs: scaling, training windows, fitting, scoring and errors.

* `minmax_scaling` — complete minute means scaled to [0, 1] per site, with
  the statistics kept for inversion.
* `forecast_windows` — look-back windows for next-minute steam forecasting,
  split in time order into training and test parts.
* `block_sequences` — non-overlapping blocks of inputs with next-step
  power targets.
* `forecast_fit_score`, `forecast_error_report`, `forecast_next_step` — a
  next-minute steam forecaster per site, its test predictions, its errors
  and the prediction after the last observation.
* `forecast_windows_short`, `forecast_backtest` — the same forecaster on the
  long minute history, scored window by window and against two baselines.
* `forecast_per_asset` — one forecaster per refiner with training and
  validation loss per epoch.

Models are linear in compact window summaries and fitted from sums of
products (`pulpline.operators.forecast`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.operators.forecast import (fit_linear, look_back_windows, minmax_scale, next_step_blocks, predict_linear,
                                         time_split, window_inputs)
from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.recurrent import fit_recurrent, series_blocks
from pulpline.plans.control_system import DCS_SECONDS_SQL, MEAN_COLUMNS, minute_driver_correlation, minute_means
from pulpline.plans.refiners import distinct_samples
from pulpline.session import reuse, run_folder
from pulpline.sources.sinks import materialize
from pulpline.sources.tables import read_table

LOOK_BACK = 300
TRAIN_FRACTION = 0.7
FEATURES = sorted(MEAN_COLUMNS)
TARGET = "mean_hs_stm"
TARGET_INDEX = FEATURES.index(TARGET)
BLOCK_LENGTH = 10
BLOCK_EPS = 1e-7
ASSET_FIELDS = ["con", "flow_m", "am1", "kw2", "kw1"]
ASSET_KEYS = ["site", "asset"]
ASSET_LOOK_BACK = 60
ASSET_EPOCHS = 20

MINMAX_SCALING_SQL = "WITH " + DCS_SECONDS_SQL + """,
complete AS (SELECT * FROM minutes WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in MEAN_COLUMNS) + """),
long AS (SELECT site, minute, column_name AS "column", value
         FROM complete UNPIVOT (value FOR column_name IN (""" + ", ".join(MEAN_COLUMNS) + """))),
stats AS (SELECT site, "column", min(value) AS lo, max(value) AS hi FROM long GROUP BY ALL)
SELECT l.site, l.minute, l."column", l.value,
       CASE WHEN s.hi - s.lo <= 1e-12 * greatest(abs(s.lo), abs(s.hi)) THEN 0.0
            ELSE (l.value - s.lo) / (s.hi - s.lo) END AS scaled, s.lo, s.hi
FROM long l JOIN stats s ON s.site = l.site AND s."column" = l."column"
"""


def complete_minute_long(dcs: DataFrame) -> DataFrame:
    """Minute means of minutes where all 23 means exist, in long form."""
    wide = minute_means(dcs)
    complete = F.lit(True)
    for c in MEAN_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return (wide.where(complete)
            .unpivot(["site", "minute"], MEAN_COLUMNS, "column", "value"))


def scaled_minutes(dcs: DataFrame, eps: float = 0.0) -> DataFrame:
    """site, minute, column, value, scaled, lo, hi of complete minutes."""
    return minmax_scale(complete_minute_long(dcs), ["site"], eps=eps).select(
        "site", "minute", "column", "value", "scaled", "lo", "hi")


def minmax_scaling(spark: SparkSession, folder: str, eps: float = 0.0) -> DataFrame:
    return scaled_minutes(read_table(spark, folder, "dcs_wide"), eps)


def feature_rows(scaled: DataFrame, columns: list[str]) -> DataFrame:
    """site, minute and `features`: scaled values of `columns` in that order."""
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    picked = scaled.where(F.col("column").isin(columns)).withColumn("idx", order[F.col("column")])
    return (picked.groupBy("site", "minute")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "scaled"))).alias("s"))
            .select("site", "minute", F.transform("s", lambda e: e["scaled"]).alias("features")))


def steam_windows(dcs: DataFrame, look_back: int = LOOK_BACK, scaled: DataFrame | None = None) -> DataFrame:
    rows = feature_rows(scaled if scaled is not None else scaled_minutes(dcs), FEATURES)
    rows = rows.withColumn("target", F.get(F.col("features"), TARGET_INDEX))
    split = time_split(rows, ["site"], "minute", TRAIN_FRACTION)
    return look_back_windows(split, ["site"], "features", "target", "minute", look_back)


def forecast_windows(spark: SparkSession, folder: str, look_back: int = LOOK_BACK) -> DataFrame:
    return steam_windows(read_table(spark, folder, "dcs_wide"), look_back)


#: Fits a forecaster per site, stores it below a folder and returns the windows with `predicted`.
Trainer = Callable[[DataFrame, str], DataFrame]


def linear_trainer(windows: DataFrame, out: str) -> DataFrame:
    """Fit one linear model per site on the training windows, store it below `out` with its losses
    per epoch, and return the windows of these sites with `predicted`."""
    models = materialize(fit_linear(windows, ["site"]), os.path.join(out, "models"))
    return predict_linear(windows, models, ["site"])


def complete_minutes(minutes: DataFrame) -> DataFrame:
    """site, minute, features and target of the minutes whose means are all finite."""
    for c in FEATURES:
        minutes = minutes.where(F.abs(c) < float("inf"))  # also false for NaN, the largest number in Spark's order
    return minutes.select("site", "minute", F.array(*FEATURES).alias("features"), F.col(TARGET).alias("target"))


def steam_inputs(rows: DataFrame, look_back: int) -> DataFrame:
    """Train and test windows, and per site the window after the last complete minute (split 'next', y null)."""
    split = time_split(rows, ["site"], "minute", TRAIN_FRACTION)
    from_end = F.col("position") - F.col("n") + look_back
    tail = split.where((F.col("n") >= look_back) & (from_end >= 0)).withColumn("pos", from_end)
    ahead = (tail.where(F.col("position") == F.col("n") - 1)
             .withColumn("minute", F.col("minute") + F.expr("INTERVAL 1 MINUTE"))
             .withColumn("pos", F.lit(look_back).cast("long")).withColumn("target", F.lit(None).cast("double")))
    following = tail.unionByName(ahead).withColumn("split", F.lit("next")).withColumn("part", F.lit(3))
    return window_inputs(split.unionByName(following), ["site"], "minute", look_back)


def steam_forecasts(minutes: DataFrame, look_back: int, out: str) -> DataFrame:
    """Every window of a site with a model, with `y` and `predicted` in physical units.

    The model is linear with an intercept, so it is fitted on the means as they
    are: scaling them first would give the same forecasts.
    """
    return linear_trainer(reuse(steam_inputs(reuse(complete_minutes(minutes)), look_back)), out)


def forecast_fit_score(spark: SparkSession, folder: str, look_back: int = LOOK_BACK) -> DataFrame:
    """Test windows with actual and predicted steam use in physical units."""
    out = run_folder(spark, "forecast_fit_score")
    scored = steam_forecasts(minute_means(read_table(spark, folder, "dcs_wide")), look_back, out)
    result = scored.where(F.col("split") == "test").select("site", "label_time", F.col("y").alias("actual"), "predicted")
    return materialize(result, os.path.join(out, "scores"))


def forecast_error_report(spark: SparkSession, folder: str, look_back: int = LOOK_BACK) -> DataFrame:
    """Per (site, split): windows, sse and mse (scaled) and rmse (physical)."""
    out = run_folder(spark, "forecast_error_report")
    minutes = reuse(minute_means(read_table(spark, folder, "dcs_wide")))
    scored = steam_forecasts(minutes, look_back, out).where(F.col("split") != "next")
    ranges = complete_minutes(minutes).groupBy("site").agg((F.max("target") - F.min("target")).alias("width"))
    error = F.try_divide(F.col("y") - F.col("predicted"), F.col("width"))
    return (scored.join(ranges, ["site"]).groupBy("site", "split", "width")
            .agg(F.count("*").alias("windows"), F.coalesce(F.sum(error * error), F.lit(0.0)).alias("sse"))
            .withColumn("mse", F.col("sse") / F.col("windows")).withColumn("rmse", F.sqrt("mse") * F.col("width"))
            .select("site", "split", "windows", "sse", "mse", "rmse"))


def forecast_next_step(spark: SparkSession, folder: str, look_back: int = LOOK_BACK) -> DataFrame:
    """The minute after each site's last complete minute, predicted in physical units.

    Sites without a trained model fall back to persistence (the last value).
    """
    out = run_folder(spark, "forecast_next_step")
    windows = reuse(steam_inputs(reuse(complete_minutes(minute_means(read_table(spark, folder, "dcs_wide")))), look_back))
    ahead = windows.where(F.col("split") == "next")
    modelled = linear_trainer(windows, out).where(F.col("split") == "next").select("site", "predicted")
    return ahead.join(modelled, ["site"], "left").select(
        "site", F.col("label_time").alias("time"), F.coalesce("predicted", "last").alias("predicted"))


def forecast_windows_short(spark: SparkSession, folder: str, look_back: int = 30) -> DataFrame:
    """Every train and test window scored, and the next minute predicted, from the long minute history."""
    out = run_folder(spark, "forecast_windows_short")
    scored = steam_forecasts(read_table(spark, folder, "dcs_minutes"), look_back, out)
    return materialize(scored.select("site", "split", "label_time", F.col("y").alias("actual"), "predicted"),
                       os.path.join(out, "scores"))


def forecast_backtest(spark: SparkSession, folder: str, look_back: int = 60, max_gap: int = 60,
                      trainer: Trainer = linear_trainer) -> DataFrame:
    """Test errors of the model, of the last value and of the training mean, per site.

    Windows with a step of more than `max_gap` seconds are left out.  `trainer`
    gets the windows and a folder for its models; it fits on those of split
    'train' and returns the windows with `predicted`.
    """
    out = run_folder(spark, "forecast_backtest")
    split = time_split(reuse(complete_minutes(read_table(spark, folder, "dcs_minutes"))), ["site"], "minute", TRAIN_FRACTION)
    windows = reuse(window_inputs(split, ["site"], "minute", look_back).where(F.col("widest_gap") <= max_gap))
    train, test = F.col("split") == "train", F.col("split") == "test"
    counts = windows.groupBy("site").agg(F.count_if(train).alias("train_windows"), F.count_if(test).alias("test_windows"),
                                         F.avg(F.when(train, F.col("y"))).alias("mean"))
    both = counts.where((F.col("train_windows") > 0) & (F.col("test_windows") > 0))

    def rmse(guess: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("y") - F.col(guess), 2))).alias(f"rmse_{guess}")

    scored = trainer(windows, out).where(test).withColumnRenamed("predicted", "model")
    return (scored.join(sized_broadcast(both), ["site"]).groupBy("site", "train_windows", "test_windows")
            .agg(rmse("last"), rmse("mean"), rmse("model")))


def block_sequences(spark: SparkSession, folder: str, length: int = BLOCK_LENGTH) -> DataFrame:
    """Blocks of `length` rows of power and its top three drivers, with next-step targets."""
    dcs = read_table(spark, folder, "dcs_wide")
    scaled = reuse(scaled_minutes(dcs, eps=BLOCK_EPS))
    ranks = (reuse(minute_driver_correlation(dcs)).where((F.col("target") == "disp_pwr_m") & (F.col("rank") <= 3))
             .select("site", F.concat(F.lit("mean_"), F.col("driver")).alias("column"), F.col("rank").alias("idx")))
    chosen = ranks.unionByName(scaled.select("site").distinct()
                               .select("site", F.lit("mean_disp_pwr_m").alias("column"), F.lit(0).alias("idx")))
    picked = scaled.join(sized_broadcast(chosen), ["site", "column"], "inner")
    rows = (picked.groupBy("site", "minute")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "scaled"))).alias("s"))
            .select("site", "minute", F.transform("s", lambda e: e["scaled"]).alias("features")))
    rows = rows.withColumn("power", F.get(F.col("features"), 0))
    return next_step_blocks(rows, ["site"], "minute", "features", "power", length)


def asset_rows(samples: DataFrame) -> DataFrame:
    """Complete one-minute means per refiner, scaled per asset and split in time order."""
    rows = distinct_samples(samples).withColumn("minute", F.date_trunc("minute", F.col("time")))
    means = rows.groupBy("site", "asset", "minute").agg(*[F.avg(c).alias(c) for c in ASSET_FIELDS])
    complete = F.lit(True)
    for c in ASSET_FIELDS:
        complete = complete & F.col(c).isNotNull()
    long = means.where(complete).unpivot(["site", "asset", "minute"], ASSET_FIELDS, "column", "value")
    scaled = minmax_scale(long, ["site", "asset"])
    order = F.create_map(*[x for i, c in enumerate(ASSET_FIELDS) for x in (F.lit(c), F.lit(i))])
    wide = (scaled.withColumn("idx", order[F.col("column")]).groupBy("site", "asset", "minute")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "scaled"))).alias("s"))
            .select("site", "asset", "minute", F.transform("s", lambda e: e["scaled"]).alias("features")))
    wide = wide.withColumn("target", F.get(F.col("features"), len(ASSET_FIELDS) - 1))
    return time_split(wide, ASSET_KEYS, "minute", TRAIN_FRACTION)


#: Fits a model per refiner on split rows (look_back, epochs, folder for the models); returns the keys and
#: `losses`, an array with train_loss and val_loss after each epoch.
AssetTrainer = Callable[[DataFrame, int, int, str], DataFrame]


def recurrent_asset_trainer(rows: DataFrame, look_back: int, epochs: int, out: str) -> DataFrame:
    """One recurrent network per refiner, all trained in the same passes."""
    blocks = materialize(series_blocks(rows, ASSET_KEYS, look_back), os.path.join(out, "blocks"))
    return materialize(fit_recurrent(blocks, ASSET_KEYS, look_back, epochs, os.path.join(out, "epochs")), os.path.join(out, "models"))


def linear_asset_trainer(rows: DataFrame, look_back: int, epochs: int, out: str) -> DataFrame:
    """One linear model on window summaries per refiner."""
    windows = window_inputs(rows, ASSET_KEYS, "minute", look_back)
    return materialize(fit_linear(windows, ASSET_KEYS, epochs), os.path.join(out, "models"))


def forecast_per_asset(spark: SparkSession, folder: str, epochs: int = ASSET_EPOCHS, look_back: int = ASSET_LOOK_BACK,
                       trainer: AssetTrainer = recurrent_asset_trainer) -> DataFrame:
    """Per refiner and epoch: training and validation mean squared error of the model by then."""
    out = run_folder(spark, "forecast_per_asset")
    models = trainer(asset_rows(read_table(spark, folder, "refiner_samples")), look_back, epochs, out)
    return (models.select(*ASSET_KEYS, F.posexplode("losses").alias("epoch", "loss"))
            .where(F.col("loss.val_loss").isNotNull())
            .select(*ASSET_KEYS, (F.col("epoch") + 1).alias("epoch"), "loss.train_loss", "loss.val_loss"))
