"""Scaling, look-back windows and a linear next-step forecaster.

Windows.  A series (one site, or one refiner) is numbered in time order
blockwise (`pulpline.operators.sequence`), split in time order into a
training and a test part, and cut into blocks of positions.  The last L
rows of every block are also copied into the following block, so each
window is computed inside one block: no task ever holds a whole series.

Model.  The forecaster is linear in a compact summary of each window: the
last row's features, the last few target values and the window's target
mean.  Summaries come from `lag` and a running mean, so windows are never
stored.  Fitting needs only sums of products, which every task adds up for
its own rows; one task per series then combines these small matrices and
solves by conjugate gradient.  How strongly weights are held back is chosen
on the later part of the training windows, down to the plain mean where the
inputs carry no signal.  Each iteration is an epoch, and its losses are exact
quadratic forms of the sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulpline.functions.timefn import int_div
from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.sequence import assign_positions

TARGET_LAGS = 5
#: How strongly weights are held back, from nearly free to none left but the mean.
HOLDS = [1e-6, 1e-4, 1e-2, 0.1, 1.0, 10.0, math.inf]
#: The latest share of training rows on which the strength is chosen.
LATEST = 0.2
FLAT_TOLERANCE = 1e-12


def minmax_stats(long: DataFrame, keys: list[str], column: str = "column", value: str = "value") -> DataFrame:
    """keys, column, lo and hi of every series column."""
    return long.groupBy(*keys, column).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))


def minmax_scale(long: DataFrame, keys: list[str], column: str = "column", value: str = "value",
                 eps: float = 0.0) -> DataFrame:
    """Add lo, hi and scaled = (value - lo) / (hi - lo + eps); a constant gives 0.

    A column whose range is within 1e-12 of its magnitude is constant: means
    of a flat set point differ only in their last bits.
    """
    stats = minmax_stats(long, keys, column, value)
    spread = F.col("hi") - F.col("lo")
    flat = spread <= F.lit(FLAT_TOLERANCE) * F.greatest(F.abs("lo"), F.abs("hi"))
    width = spread + F.lit(eps)
    scaled = (F.when(width == 0, F.lit(0.0)).when(flat & (F.lit(eps) == 0), F.lit(0.0))
              .otherwise((F.col(value) - F.col("lo")) / width))
    return long.join(stats, keys + [column], "inner").withColumn("scaled", scaled)


def inverse_scale(col: Column, lo: Column, hi: Column) -> Column:
    """Back to physical units: value * (hi - lo) + lo."""
    return col * (hi - lo) + lo


def time_split(rows: DataFrame, keys: list[str], time: str, fraction: float,
               block_seconds: int = 86400) -> DataFrame:
    """Number rows per series in time order and label the first part 'train'.

    Adds `position` (0-based), `n`, `split`, `pos` (position inside the split)
    and `part` (0 for training rows, 1 for the latest of them, 2 for test rows).
    The training part is floor(n * fraction) rows.
    """
    block = int_div(F.unix_seconds(F.col(time)), block_seconds)
    ranked = assign_positions(rows, keys, [time], block)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    ranked = ranked.join(sizes, keys, "inner")
    cut = F.floor(F.col("n") * F.lit(fraction)).cast("long")
    return (ranked.withColumn("split", F.when(F.col("position") < cut, "train").otherwise("test"))
            .withColumn("pos", F.when(F.col("position") < cut, F.col("position"))
                        .otherwise(F.col("position") - cut))
            .withColumn("part", F.when(F.col("position") >= cut, 2)
                        .when(F.col("position") >= cut * (1 - LATEST), 1).otherwise(0)))


def look_back_windows(rows: DataFrame, keys: list[str], features: str, target: str, label: str,
                      look_back: int, block_rows: int | None = None) -> DataFrame:
    """keys, split, label and x (look_back rows of features) with y, per window.

    `rows` carries keys, split, pos, the features array, the target and the
    label column.  A window ends at the row before its label row and lies
    inside one split; a split of m rows gives max(0, m - look_back) windows.
    """
    size = block_rows or max(4 * look_back, 1024)
    part = keys + ["split"]
    home = rows.withColumn("blk", int_div(F.col("pos"), size))
    # Rows near the end of a block also serve the windows of the next block.
    copies = (home.where(F.col("pos") - F.col("blk") * size >= size - look_back)
              .withColumn("blk", F.col("blk") + 1).withColumn("_copy", F.lit(True)))
    both = home.withColumn("_copy", F.lit(False)).unionByName(copies)
    frame = Window.partitionBy(*part, "blk").orderBy("pos").rowsBetween(-look_back, -1)
    windows = both.withColumn("x", F.collect_list(F.col(features)).over(frame))
    return (windows.where(~F.col("_copy") & (F.col("pos") >= look_back))
            .select(*part, F.col(label).alias("label_time"), "x", F.col(target).alias("y")))


def window_inputs(rows: DataFrame, keys: list[str], time: str, look_back: int, lags: int = TARGET_LAGS,
                  block_rows: int | None = None) -> DataFrame:
    """keys, split, part, label_time, inputs, last (target before the label), y and widest_gap, per window.

    `rows` carries keys, split, pos, part, features, target and the time column.
    `widest_gap` is the largest step in seconds between rows of the window and its label.
    """
    size = block_rows or max(4 * look_back, 1024)
    home = rows.withColumn("blk", int_div(F.col("pos"), size)).withColumn("_copy", F.lit(False))
    copies = (home.where(F.col("pos") - F.col("blk") * size >= size - look_back)
              .withColumn("blk", F.col("blk") + 1).withColumn("_copy", F.lit(True)))
    order = Window.partitionBy(*keys, "split", "blk").orderBy("pos")
    seconds = F.unix_seconds(F.col(time))
    stepped = home.unionByName(copies).withColumn("_step", seconds - F.lag(seconds).over(order))
    earlier = [F.lag("target", k).over(order) for k in range(2, min(lags, look_back) + 1)]
    mean = F.avg("target").over(order.rowsBetween(-look_back, -1))
    windows = stepped.select(
        *keys, "split", "part", "pos", "_copy", F.col(time).alias("label_time"),
        F.concat(F.lag("features").over(order), F.array(*earlier, mean)).alias("inputs"),
        F.lag("target").over(order).alias("last"), F.col("target").alias("y"),
        F.max("_step").over(order.rowsBetween(1 - look_back, 0)).alias("widest_gap"))
    return windows.where(~F.col("_copy") & (F.col("pos") >= look_back)).drop("pos", "_copy")


def _moments(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, deviations (0 where flat) and correlations of inputs and target from their sums of products."""
    mean = sums[-1, :-1] / sums[-1, -1]
    cov = sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(cov), 0))
    spread[spread <= 1e-6 * np.abs(mean)] = 0
    scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)
    return mean, spread, cov * np.outer(scale, scale)


def _descend(sums: np.ndarray, hold: float, epochs: int) -> list[np.ndarray]:
    """Weights (inputs, then intercept) after every conjugate-gradient step; an infinite `hold` gives the mean."""
    mean, spread, corr = _moments(sums)
    d = len(mean) - 1
    w, path = np.zeros(d), []
    residual = corr[:d, d].copy() if np.isfinite(hold) else np.zeros(d)
    step = residual.copy()
    for _ in range(epochs):
        size = residual @ residual
        if size > 1e-24:
            turned = corr[:d, :d] @ step + hold * step
            rate = size / (step @ turned)
            w, residual = w + rate * step, residual - rate * turned
            step = residual + (residual @ residual) / size * step
        slope = np.divide(w * spread[d], spread[:d], out=np.zeros(d), where=spread[:d] > 0)
        path.append(np.append(slope, mean[d] - slope @ mean[:d]))
    return path


def _loss(weights: np.ndarray, sums: np.ndarray | None) -> float | None:
    """Mean squared error of `weights` on the rows behind `sums`."""
    if sums is None:
        return None
    error = np.concatenate([-weights[:-1], [1.0], [-weights[-1]]])
    return max(0.0, float(error @ sums @ error) / sums[-1, -1])


def fit_linear(windows: DataFrame, keys: list[str], epochs: int = 40) -> DataFrame:
    """One linear model per series: keys, weights and losses (train_loss, val_loss per epoch).

    `part` tells training windows (0, the latest of them 1) from others (2), which
    only serve the reported val_loss.  Series without a training window get no model.
    """
    names = [*keys, "part"]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for frame in frames:
            if len(frame):
                table = np.column_stack([np.stack(frame["inputs"]), frame["y"], np.ones(len(frame))])
                for key, at in frame.groupby(names).indices.items():
                    sums[key] = sums.get(key, 0) + table[at].T @ table[at]
        if sums:
            yield pd.DataFrame([(*key, m.ravel()) for key, m in sums.items()], columns=[*names, "sums"])

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        parts = {}
        for part, flat in zip(frame["part"], frame["sums"]):
            side = math.isqrt(len(flat))
            parts[part] = parts.get(part, 0) + np.asarray(flat).reshape(side, side)
        train = [parts[p] for p in (0, 1) if p in parts]
        if not train:
            return pd.DataFrame(columns=[*keys, "weights", "losses"])
        hold = HOLDS[0]
        if len(train) == 2:
            hold = min(HOLDS, key=lambda h: _loss(_descend(train[0], h, epochs)[-1], train[1]))
        total = sum(train)
        path = _descend(total, hold, epochs)
        losses = [{"train_loss": _loss(w, total), "val_loss": _loss(w, parts.get(2))} for w in path]
        return pd.DataFrame([(*frame[keys].iloc[0], path[-1], losses)], columns=[*keys, "weights", "losses"])

    key_schema = ", ".join(f"{k} {windows.schema[k].dataType.simpleString()}" for k in keys)
    sums = (windows.select(*keys, F.col("part").cast("int"), "inputs", "y")
            .mapInPandas(add_up, f"{key_schema}, part int, sums array<double>"))
    return sums.groupBy(*keys).applyInPandas(
        solve, f"{key_schema}, weights array<double>, losses array<struct<train_loss: double, val_loss: double>>")


def predict_linear(windows: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Add `predicted` to the windows of every series that has a model."""
    joined = windows.join(sized_broadcast(models.select(*keys, "weights")), keys, "inner")
    terms = F.zip_with(F.concat("inputs", F.array(F.lit(1.0))), "weights", lambda x, w: x * w)
    return joined.withColumn("predicted", F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)).drop("weights")


def next_step_blocks(rows: DataFrame, keys: list[str], time: str, features: str, target: str,
                     length: int) -> DataFrame:
    """Non-overlapping blocks of `length` rows with next-step targets.

    Blocks start at 0, length, 2 * length, ... while start < n - length;
    x holds the block's feature arrays and y the target of the row after
    each one.  Rows are numbered blockwise by day and the next target comes
    from a join on position + 1, so no task orders a whole series.
    """
    ranked = assign_positions(rows, keys, [time], F.date_trunc("day", F.col(time)))
    nxt = ranked.select(*keys, (F.col("position") - 1).alias("position"), F.col(target).alias("_next"))
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    both = (ranked.join(nxt, keys + ["position"], "left").join(sizes, keys, "inner")
            .withColumn("block", F.call_function("div", F.col("position"), F.lit(length))))
    both = both.where(F.col("block") * length < F.col("n") - length)
    entry = F.struct("position", F.col(time).alias("t"), F.col(features).alias("f"), "_next")
    blocks = both.groupBy(*keys, "block").agg(F.sort_array(F.collect_list(entry)).alias("r"))
    return blocks.select(*keys, F.col("block").cast("int").alias("block"),
                         F.get(F.col("r"), 0)["t"].alias("start_time"),
                         F.transform("r", lambda e: e["f"]).alias("x"),
                         F.transform("r", lambda e: e["_next"]).alias("y"))
