"""A recurrent next-step forecaster per series, trained on all series together.

The network is a gated recurrent unit (GRU) that reads a window row by row; the
forecast is linear in its last state and in the last row.  A series is cut into
blocks of consecutive rows, stored once, and windows exist only inside a task.
Each epoch is one pass over all blocks: every task adds up the gradients of its
own blocks, one sum per series, and each series then takes a step from its sums.
Steps follow the signs of the gradients (resilient propagation), so they need no
learning rate and do not depend on how the blocks are dealt out.

A series keeps the weights that are best on the latest of its training windows,
and starts as the plain mean.  Where the inputs carry no signal it stays there.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.functions.timefn import int_div
from pulpline.sources.sinks import materialize

STATE = 8
FIRST_STEP, LEAST_STEP, MOST_STEP = 0.02, 1e-6, 0.5
#: Up to so many series, weights (3 kB each) are broadcast to the blocks.
BROADCAST_SERIES = 20_000
#: The model must beat the mean on the latest training windows by this many times 1 / sqrt(windows).
MARGIN = 2.0


def series_blocks(rows: DataFrame, keys: list[str], look_back: int, block_rows: int = 1024) -> DataFrame:
    """keys, features (rows in a row), targets, parts and `first`, per block of consecutive rows.

    `rows` carries keys, split, pos, part, features and target.  A block starts
    with the last `look_back` rows of the one before, so each window with its
    label lies inside one block; labels begin at row `first`.
    """
    home = rows.withColumn("blk", int_div(F.col("pos"), block_rows))
    copies = home.where(F.col("pos") - F.col("blk") * block_rows >= block_rows - look_back).withColumn("blk", F.col("blk") + 1)
    row = F.struct("pos", "features", "target", "part")
    blocks = home.unionByName(copies).groupBy(*keys, "split", "blk").agg(F.sort_array(F.collect_list(row)).alias("r"))
    return (blocks.where(F.size("r") > look_back)
            .select(*keys, F.flatten(F.col("r.features")).alias("features"), F.col("r.target").alias("targets"), F.col("r.part").alias("parts")))


def shapes(width: int) -> list[tuple[int, ...]]:
    """Inputs and state to the three gates, their offsets; state and last row to the forecast, its offset."""
    return [(width, 3 * STATE), (STATE, 3 * STATE), (3 * STATE,), (STATE,), (width,), (1,)]


def unpack(weights: np.ndarray, width: int) -> list[np.ndarray]:
    sizes = [math.prod(s) for s in shapes(width)]
    return [w.reshape(s) for w, s in zip(np.split(weights, np.cumsum(sizes)[:-1]), shapes(width))]


def start_weights(width: int, mean: float) -> np.ndarray:
    """Seeded small gate weights; the forecast is the mean."""
    rng, sizes = np.random.default_rng(7), [math.prod(s) for s in shapes(width)]
    gates = sizes[0] + sizes[1]
    return np.concatenate([rng.normal(0, 0.4, gates), np.zeros(sum(sizes) - gates - 1), [mean]])


def loss_and_gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared error of each window, and the gradient of half their sum over the windows in `learn`.

    `x` is (windows, rows, inputs).
    """
    inputs, states, offset, readout, direct, bias = unpack(weights, x.shape[2])
    h, steps, n = np.zeros((len(x), STATE)), [], STATE
    for t in range(x.shape[1]):
        drive = x[:, t] @ inputs + offset
        gates = 1 / (1 + np.exp(-(drive[:, :2 * n] + h @ states[:, :2 * n])))
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(drive[:, 2 * n:] + (reset * h) @ states[:, 2 * n:])
        steps.append((h, update, reset, new))
        h = h + update * (new - h)
    error = h @ readout + x[:, -1] @ direct + bias - y
    part = error * learn
    slopes = [np.zeros_like(w) for w in (inputs, states, offset)]
    back = part[:, None] * readout
    for t in reversed(range(x.shape[1])):
        before, update, reset, new = steps[t]
        to_new = back * update * (1 - new * new)
        through = to_new @ states[:, 2 * n:].T
        to_update = back * (new - before) * update * (1 - update)
        to_reset = through * before * reset * (1 - reset)
        pull = np.concatenate([to_update, to_reset, to_new], 1)
        slopes[0] += x[:, t].T @ pull
        slopes[1][:, :2 * n] += before.T @ pull[:, :2 * n]
        slopes[1][:, 2 * n:] += (reset * before).T @ to_new
        slopes[2] += pull.sum(0)
        back = back * (1 - update) + through * reset + pull[:, :2 * n] @ states[:, :2 * n].T
    slopes += [part @ h, part @ x[:, -1], np.array([part.sum()])]
    return error * error, np.concatenate([s.ravel() for s in slopes])


def take_step(weights: np.ndarray, gradient: np.ndarray, before: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, gradient and step lengths after one resilient step: longer while the sign stays, shorter when it turns."""
    turn = np.sign(gradient * before)
    steps = np.clip(steps * np.choose(turn.astype(int) + 1, [0.5, 1.0, 1.2]), LEAST_STEP, MOST_STEP)
    gradient = np.where(turn < 0, 0.0, gradient)
    return weights - np.sign(gradient) * steps, gradient, steps


def fit_recurrent(blocks: DataFrame, keys: list[str], look_back: int, epochs: int, out: str) -> DataFrame:
    """One network per series: keys, weights and losses (train_loss, val_loss after each epoch).

    Windows of part 0 are learned from, those of part 1 choose the weights that
    are kept, and the others only serve val_loss.  Series without a training
    window get no model; val_loss is null without other windows.  The models of
    every epoch are written below `out`.
    """
    named = ", ".join(f"{k} {blocks.schema[k].dataType.simpleString()}" for k in keys)
    labels = F.arrays_zip(F.slice("targets", look_back + 1, F.size("targets")).alias("y"), F.slice("parts", look_back + 1, F.size("parts")).alias("part"))
    means = (blocks.select(*keys, (F.size("features") / F.size("targets")).cast("int").alias("width"), F.inline(labels))
             .where(F.col("part") < 2).groupBy(*keys, "width").agg(F.avg("y").alias("mean")))
    schema = (f"{named}, weights array<double>, gradient array<double>, steps array<double>, best array<double>, "
              "held double, allowed double, kept_train double, kept_val double, losses array<struct<train_loss: double, val_loss: double>>")

    def begin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            start = [start_weights(w, m) for w, m in zip(frame["width"], frame["mean"])]
            nothing = [np.zeros(len(w)) for w in start]
            yield pd.DataFrame({**{k: frame[k] for k in keys}, "weights": start, "gradient": nothing, "steps": [z + FIRST_STEP for z in nothing],
                                "best": start, "held": math.inf, "allowed": math.nan, "kept_train": math.nan, "kept_val": math.nan, "losses": [[] for _ in start]})

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per series: squared error and windows of each part, then the gradient."""
        sums: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for *key, features, targets, parts, weights in frame[[*keys, "features", "targets", "parts", "weights"]].itertuples(index=False, name=None):
                table = np.asarray(features).reshape(len(targets), -1)
                x = np.lib.stride_tricks.sliding_window_view(table, look_back, 0)[:-1].transpose(0, 2, 1)
                part = np.asarray(parts)[look_back:]
                errors, gradient = loss_and_gradient(np.asarray(weights), x, np.asarray(targets)[look_back:], part == 0)
                found = np.concatenate([np.bincount(part, errors, 3), np.bincount(part, minlength=3), gradient])
                sums[tuple(key)] = sums.get(tuple(key), 0) + found
        if sums:
            yield pd.DataFrame([(*key, s) for key, s in sums.items()], columns=[*keys, "sums"])

    def advance(models: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        if not len(models):
            return models
        model = models.iloc[0].copy()
        total = np.sum(np.stack(sums["sums"]), 0)
        error, count, gradient = total[:3], total[3:6], total[6:]
        held = error[1] / count[1] if count[1] else math.inf
        first = math.isnan(model["kept_train"])
        if first:
            model["allowed"] = held * (1 - MARGIN / math.sqrt(count[1])) if count[1] else -1.0
        if first or held < min(model["held"], model["allowed"]):
            model["best"], model["held"] = model["weights"], held
            model["kept_train"] = error[:2].sum() / count[:2].sum()
            model["kept_val"] = error[2] / count[2] if count[2] else None
        if not first:
            model["losses"] = [*model["losses"], {"train_loss": model["kept_train"], "val_loss": model["kept_val"]}]
        model["weights"], model["gradient"], model["steps"] = take_step(
            np.asarray(model["weights"]), gradient / max(count[0], 1), np.asarray(model["gradient"]), np.asarray(model["steps"]))
        return pd.DataFrame([model])

    models = materialize(means.mapInPandas(begin, schema), os.path.join(out, "epoch=start"))
    few = models.count() <= BROADCAST_SERIES
    for epoch in range(epochs + 1):
        weights = models.select(*keys, "weights")
        weighted = blocks.join(F.broadcast(weights) if few else weights, keys)
        sums = weighted.mapInPandas(add_up, f"{named}, sums array<double>")
        models = materialize(models.groupBy(*keys).cogroup(sums.groupBy(*keys)).applyInPandas(advance, schema), os.path.join(out, f"epoch={epoch}"))
    return models.select(*keys, F.col("best").alias("weights"), "losses")
