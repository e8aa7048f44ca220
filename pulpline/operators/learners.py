"""Forecasters other than the linear one: a tree ensemble for all series, and a caller's own network."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulpline.operators.lookup import sized_broadcast
from pulpline.session import reuse

#: Gives the network: a function from (windows, rows, inputs) to one forecast per window.
NetworkLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]


def tree_trainer(windows: DataFrame, out: str, keys: tuple[str, ...] = ("site",), trees: int = 20, depth: int = 6) -> DataFrame:
    """Fit one random forest for all series, store it below `out` and return the windows with `predicted`.

    `windows` has the keys, part, inputs and y.  Inputs and target are taken
    relative to their mean and spread in the series' training windows, so what
    is learned on one series serves the others.  The latest training windows
    (part 1) tell how far each series' forecasts are pulled back to its mean:
    entirely where the trees explain nothing.  Series without training windows
    are left out.
    """
    keys = list(keys)
    train = F.col("part") < 2
    rows = windows.withColumn("vector", array_to_vector("inputs"))
    level = (rows.where(train).groupBy(*keys)
             .agg(Summarizer.mean(F.col("vector")).alias("mean"), Summarizer.std(F.col("vector")).alias("std"), F.avg("y").alias("y_mean"), F.stddev_pop("y").alias("y_std"))
             .select(*keys, vector_to_array("mean").alias("mean"), vector_to_array("std").alias("std"), "y_mean", "y_std"))
    joined = rows.drop("vector").join(sized_broadcast(reuse(level)), keys)
    spread = F.zip_with("std", "mean", lambda s, m: F.when(s > 1e-6 * F.abs(m), s))
    relative = F.zip_with(F.zip_with("inputs", "mean", lambda x, m: x - m), spread, lambda x, s: F.coalesce(x / s, F.lit(0.0)))
    ready = joined.withColumn("features", array_to_vector(relative)).withColumn("label", F.coalesce(F.try_divide(F.col("y") - F.col("y_mean"), "y_std"), F.lit(0.0)))
    learn = ready.where("part = 0").select("features", "label")
    if learn.isEmpty():  # very short series only
        return joined.withColumn("predicted", F.col("y_mean")).select(*windows.columns, "predicted")
    model = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=1, predictionCol="guess").fit(learn)
    model.write().save(os.path.join(out, "trees"))
    guessed = model.transform(ready)
    latest = guessed.where("part = 1").groupBy(*keys).agg(
        F.try_divide(F.sum(F.col("guess") * F.col("label")), F.sum(F.col("guess") * F.col("guess"))).alias("trust"))
    trusted = guessed.join(sized_broadcast(reuse(latest)), keys, "left")
    trust = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("trust", F.lit(0.0))))
    return trusted.withColumn("predicted", F.col("y_mean") + trust * F.col("guess") * F.col("y_std")).select(*windows.columns, "predicted")


def score_network(windows: DataFrame, load: NetworkLoader, look_back: int, width: int, batch: int = 2048) -> DataFrame:
    """Add `predicted`, the forecast of a caller's network for each window.

    `windows` has x, `look_back` rows of `width` inputs.  `load` runs once in
    each Python worker, for example to read weights from shared storage, and
    the network then gets whole batches of windows.
    """
    def make() -> Callable[[np.ndarray], np.ndarray]:
        network = load()
        return lambda x: np.asarray(network(x), np.float64).reshape(len(x))

    forecast = predict_batch_udf(make, return_type=T.DoubleType(), batch_size=batch, input_tensor_shapes=[[look_back, width]])
    return windows.withColumn("predicted", forecast(F.flatten("x")))
