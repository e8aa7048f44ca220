"""The recurrent forecaster: exact gradients, sums that do not depend on blocks, and what it learns."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from pulpline.operators.forecast import time_split
from pulpline.operators.recurrent import fit_recurrent, loss_and_gradient, series_blocks, start_weights

START = datetime.datetime(2018, 11, 1)


def test_gradient_equals_differences():
    rng = np.random.default_rng(0)
    x, y, learn = rng.random((6, 5, 3)), rng.random(6), np.array([1, 1, 0, 1, 1, 1])
    weights = start_weights(3, 0.4) + rng.normal(0, 0.3, len(start_weights(3, 0.4)))
    gradient = loss_and_gradient(weights, x, y, learn)[1]
    for i in range(len(weights)):
        near = np.zeros(len(weights))
        near[i] = 1e-5
        up, down = (loss_and_gradient(weights + d, x, y, learn)[0] @ learn / 2 for d in (near, -near))
        assert gradient[i] == pytest.approx((up - down) / 2e-5, rel=1e-4, abs=1e-7)


def split_rows(spark, n: int):
    """Made-up series: `copy` repeats the other input of the row before, `noise` is noise with spikes, `short` has no window."""
    rng = np.random.default_rng(1)
    rows = []
    for name, size in (("copy", n), ("noise", 150), ("short", 8)):
        other = rng.random(size)
        target = np.concatenate([[0.5], other[:-1]]) if name == "copy" else np.where(rng.random(size) < 0.02, 1.0, 0.1 + 0.02 * rng.random(size))
        rows += [(name, START + datetime.timedelta(minutes=i), [float(a), float(b)], float(b)) for i, (a, b) in enumerate(zip(other, target))]
    df = spark.createDataFrame(rows, "series string, minute timestamp, features array<double>, target double")
    return rows, time_split(df, ["series"], "minute", 0.7)


def test_learns_signal_and_keeps_the_mean_without(spark, tmp_path):
    rows, split = split_rows(spark, 1600)
    found = {}
    for size in (64, 1024):
        blocks = series_blocks(split, ["series"], 10, size).repartition(3).cache()
        models = fit_recurrent(blocks, ["series"], 10, 12, str(tmp_path / str(size))).collect()
        found[size] = {r.series: [(loss.train_loss, loss.val_loss) for loss in r.losses] for r in models}
    assert set(found[64]) == {"copy", "noise"}
    for name in found[64]:
        assert np.allclose(found[64][name], found[1024][name]) and len(found[64][name]) == 12
        y = np.array([r[3] for r in rows if r[0] == name])
        cut = int(len(y) * 0.7)
        mean = np.mean((y[cut + 10:] - y[10:cut].mean()) ** 2)
        last = found[64][name][-1][1]
        assert last < 0.8 * mean if name == "copy" else last <= 1.1 * mean
