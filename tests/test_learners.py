"""The tree ensemble as a backtest's trainer, and a caller's network against a plain loop."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel

from pulpline.operators.forecast import look_back_windows, time_split, window_inputs
from pulpline.operators.learners import score_network, tree_trainer
from pulpline.plans.forecasting import forecast_backtest

START = datetime.datetime(2018, 11, 1)


def build_rows(spark):
    """Made-up series: a step function of the last input, pure noise, one constant and one very short."""
    rng, rows = np.random.default_rng(2), []
    for site, n in (("steps", 400), ("noise", 400), ("flat", 200), ("short", 5)):
        inner = rng.random(n)
        target = {"steps": 100 + 20.0 * (np.roll(inner, 1) > 0.5), "noise": rng.normal(5, 1, n)}.get(site, np.full(n, 3.0))
        rows += [(site, START + datetime.timedelta(minutes=i), [float(a), 7.0], float(b)) for i, (a, b) in enumerate(zip(inner, target))]
    df = spark.createDataFrame(rows, "site string, minute timestamp, features array<double>, target double")
    return time_split(df, ["site"], "minute", 0.7)


def test_one_forest_serves_all_series(spark, tmp_path):
    windows = window_inputs(build_rows(spark), ["site"], "minute", 6)
    scored = tree_trainer(windows, str(tmp_path))
    assert scored.columns == [*windows.columns, "predicted"] and scored.count() == windows.where("site != 'short'").count()
    test = scored.where("split = 'test'").toPandas()
    error = ((test.y - test.predicted) ** 2).groupby(test.site).mean()
    spread = test.groupby("site").y.var(ddof=0)
    assert error["steps"] < 0.2 * spread["steps"] and error["noise"] < 1.15 * spread["noise"] and error["flat"] == 0
    assert RandomForestRegressionModel.load(str(tmp_path / "trees")).getNumTrees == 20


def test_forest_keeps_up_with_the_mean_in_the_backtest(spark, sf001):
    rows = forecast_backtest(spark, sf001, trainer=tree_trainer).collect()
    assert rows and all(r.rmse_model <= r.rmse_mean for r in rows if r.test_windows >= 30)


def test_network_scores_every_window_like_a_plain_loop(spark, tmp_path):
    windows = look_back_windows(build_rows(spark), ["site"], "features", "target", "minute", 4, block_rows=50)
    rng, path = np.random.default_rng(3), str(tmp_path / "weights.npz")
    np.savez(path, first=rng.normal(size=(8, 5)), last=rng.normal(size=5))

    def load():
        held = np.load(path)
        return lambda x: np.tanh(x.reshape(len(x), -1) @ held["first"]) @ held["last"]

    rows = score_network(windows, load, 4, 2, batch=64).collect()
    held = np.load(path)
    assert len(rows) == windows.count() > 500
    for r in rows:
        assert abs(r.predicted - float(np.tanh(np.ravel(r.x) @ held["first"]) @ held["last"])) < 1e-9
    assert score_network(windows.limit(0), load, 4, 2).count() == 0
