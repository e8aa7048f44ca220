"""Exact order statistics, extremes and correlation against small oracles."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pulpline.operators.correlate import correlations, rank_drivers, significant, two_sided_tail


def test_correlation_example_and_constant(spark):
    x = [1.0, 2.0, 2.0, 10.0]
    y = [1.0, 2.0, 3.0, 4.0]
    rows = [("s", "d1", a, b) for a, b in zip(x, y)] + [("s", "flat", 0.1, b) for b in y]
    rows += [("s", "one", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "site string, driver string, x double, y double")
    out = {r["driver"]: r for r in rank_drivers(correlations(df, ["site", "driver"]), ["site"]).collect()}
    assert out["d1"]["pearson"] == pytest.approx(0.831261, abs=1e-6)
    assert out["d1"]["spearman"] == pytest.approx(0.948683, abs=1e-6)
    assert out["flat"]["pearson"] == 0.0 and out["flat"]["spearman"] == 0.0
    assert out["one"]["n"] == 1 and out["one"]["pearson"] == 0.0
    assert out["d1"]["rank"] == 1


def test_student_t_tail():
    # Two-sided tail probabilities of Student's t (standard table values).
    found = two_sided_tail(np.array([2.228, 0.0, 12.706]), np.array([10.0, 5.0, 1.0]))
    assert found == pytest.approx([0.05, 1.0, 0.05], abs=2e-4)


def test_significance_filter(spark):
    df = spark.createDataFrame([("s", "a", 30, 0.9), ("s", "b", 30, 0.05), ("s", "c", 2, 0.99),
                                ("s", "d", 10, 1.0)], "site string, driver string, n long, pearson double")
    out = {r["driver"]: r for r in significant(df).collect()}
    assert set(out) == {"a", "d"}
    assert out["d"]["p_value"] == 0.0
