"""Window counts, splits, blocks and the forecaster on a known series."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from pulpline.operators.forecast import (fit_linear, look_back_windows, minmax_scale, next_step_blocks, predict_linear,
                                         time_split, window_inputs)
from pulpline.operators.upsert import resolve_fields, to_updates
from pulpline.plans import forecasting

T0 = datetime.datetime(2018, 11, 1)


def _rows(spark, n, values=None):
    values = values or [float(i) for i in range(n)]
    data = [("s", T0 + datetime.timedelta(minutes=i), [v, v * 2], v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "site string, minute timestamp, features array<double>, target double")


@pytest.mark.parametrize("n,train", [(10, 7), (90, 62)])
def test_time_split(spark, n, train):
    split = time_split(_rows(spark, n), ["site"], "minute", 0.7)
    assert split.where(F.col("split") == "train").count() == train


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_window_counts(spark, block_rows):
    split = time_split(_rows(spark, 30), ["site"], "minute", 0.7)
    w = look_back_windows(split, ["site"], "features", "target", "minute", 3, block_rows=block_rows)
    counts = {r["split"]: r["count"] for r in w.groupBy("split").count().collect()}
    assert counts == {"train": 21 - 3, "test": 9 - 3}
    first = w.where(F.col("split") == "train").orderBy("label_time").first()
    assert first["y"] == 3.0 and [row[0] for row in first["x"]] == [0.0, 1.0, 2.0]


@pytest.mark.parametrize("n,blocks", [(30, 2), (31, 3)])
def test_block_counts(spark, n, blocks):
    out = next_step_blocks(_rows(spark, n), ["site"], "minute", "features", "target", 10).orderBy("block").collect()
    assert len(out) == blocks
    assert out[0]["y"] == [float(i) for i in range(1, 11)]


def test_minmax_scaling(spark):
    df = spark.createDataFrame([("s", "a", 2.0), ("s", "a", 4.0), ("s", "a", 6.0), ("s", "c", 5.0), ("s", "c", 5.0)],
                               "site string, column string, value double")
    got = sorted((r["column"], r["scaled"]) for r in minmax_scale(df, ["site"]).collect())
    assert got == [("a", 0.0), ("a", 0.5), ("a", 1.0), ("c", 0.0), ("c", 0.0)]


def test_window_inputs_match_literal_windows(spark):
    values = [float((i * 7) % 11) for i in range(40)]
    missing = T0 + datetime.timedelta(minutes=5)
    split = time_split(_rows(spark, 40, values).where(F.col("minute") != missing), ["site"], "minute", 0.7)
    got = window_inputs(split.where("split = 'train'"), ["site"], "minute", 3, block_rows=4).orderBy("label_time").collect()
    kept = [(i, v) for i, v in enumerate(values) if i != 5][:27]
    by_minute = {T0 + datetime.timedelta(minutes=i): k for k, (i, _) in enumerate(kept)}
    for row in got:
        k = by_minute[row["label_time"]]
        (a, x), (_, y), (_, z), (b, label) = kept[k - 3:k + 1]
        assert row["inputs"] == pytest.approx([z, 2 * z, y, x, (x + y + z) / 3])
        assert (row["last"], row["y"], row["widest_gap"]) == (z, label, 120 if b - a == 4 else 60)


@pytest.mark.parametrize("signal", [0.9, 0.0])
def test_forecaster_beats_mean_or_falls_back_to_it(spark, signal):
    rng = random.Random(2)
    v, series = 0.5, []
    for _ in range(400):
        v = signal * v + 0.05 + rng.gauss(0, 0.02)
        series.append(v)
    split = time_split(_rows(spark, 400, series), ["site"], "minute", 0.7)
    windows = window_inputs(split, ["site"], "minute", 8)
    models = fit_linear(windows, ["site"], 20)
    losses = models.first()["losses"]
    assert len(losses) == 20 and all(math.isfinite(x["val_loss"]) and x["val_loss"] >= 0 for x in losses)
    scored = predict_linear(windows, models, ["site"]).where(F.col("split") == "test").collect()
    train_mean = windows.where(F.col("split") == "train").agg(F.avg("y")).first()[0]
    mse = sum((r["y"] - r["predicted"]) ** 2 for r in scored) / len(scored)
    base = sum((r["y"] - train_mean) ** 2 for r in scored) / len(scored)
    assert mse == pytest.approx(losses[-1]["val_loss"])
    assert mse < (0.5 if signal else 1.05) * base


def test_steam_forecasts_keep_their_law(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        rows = forecasting.forecast_windows_short(spark, f"{data_dir}/{folder}").toPandas()
        assert len(rows) and rows["predicted"].map(math.isfinite).all()
        assert (rows[rows["split"] == "next"].groupby("site").size() == 1).all()
        for _, site in rows.groupby("site"):
            train, test = (site[site["split"] == s] for s in ("train", "test"))
            if len(test) >= 30:
                error, base = test["actual"] - test["predicted"], test["actual"] - train["actual"].mean()
                assert (error ** 2).mean() <= (base ** 2).mean()
        for row in forecasting.forecast_backtest(spark, f"{data_dir}/{folder}").collect():
            assert row["test_windows"] < 30 or row["rmse_model"] <= row["rmse_mean"]


def test_every_forecast_job_agrees_with_the_window_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    counts = {(r["site"], r["split"]): r["count"] for r in
              forecasting.forecast_windows(spark, folder, 30).groupBy("site", "split").count().collect()}
    report = forecasting.forecast_error_report(spark, folder, 30).collect()
    assert counts and {(r["site"], r["split"]): r["windows"] for r in report} == counts
    assert forecasting.forecast_fit_score(spark, folder, 30).count() == sum(n for (_, s), n in counts.items() if s == "test")
    assert forecasting.forecast_next_step(spark, folder, 30).count() == len({site for site, _ in counts})


def test_upsert_latest_non_null_wins_and_is_idempotent(spark):
    base = spark.createDataFrame([("p", 1.0, 2.0)], "k string, a double, b double")
    upd = spark.createDataFrame([("p", None, 5.0), ("q", 7.0, None)], "k string, a double, b double")
    log = to_updates(base, ["k"], ["a", "b"], 0).unionByName(to_updates(upd, ["k"], ["a", "b"], 1))
    assert log.columns == ["k", "a", "b", "seq"]
    once = sorted(tuple(r) for r in resolve_fields(log, ["k"], ["a", "b"]).collect())
    twice = sorted(tuple(r) for r in resolve_fields(log.unionByName(to_updates(upd, ["k"], ["a", "b"], 2)),
                                                    ["k"], ["a", "b"]).collect())
    assert once == twice == [("p", 1.0, 5.0), ("q", 7.0, None)]
