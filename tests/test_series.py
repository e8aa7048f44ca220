"""Gap filling, forward fill and dense positions, for any block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pulpline.operators.sequence import assign_positions, split_parts
from pulpline.operators.series import forward_fill, interpolate_linear


def _series(spark, values, block):
    rows = [("k", i, i // block, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, pos long, block long, v double")


def _oracle_fill(values):
    out = list(values)
    known = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is not None or not known or i < known[0]:
            continue
        before = max(k for k in known if k < i)
        after = [k for k in known if k > i]
        if after:
            a = after[0]
            out[i] = values[before] + (values[a] - values[before]) * (i - before) / (a - before)
        else:
            out[i] = values[before]
    return out


@pytest.mark.parametrize("block", [1, 2, 4, 100])
def test_interpolation_example(spark, block):
    df = _series(spark, [None, 1.0, None, 3.0, None, None], block)
    out = interpolate_linear(df, ["key"], "block", "pos", ["v"]).orderBy("pos").collect()
    assert [r["v"] for r in out] == [None, 1.0, 2.0, 3.0, 3.0, 3.0]


def test_interpolation_truncates_int_columns(spark):
    df = _series(spark, [-1.0, None, -4.0], 2)
    out = interpolate_linear(df, ["key"], "block", "pos", ["v"], int_cols=["v"]).orderBy("pos").collect()
    assert [r["v"] for r in out] == [-1.0, -2.0, -4.0]


def test_interpolation_matches_oracle(spark):
    rng = random.Random(11)
    values = [None if rng.random() < 0.5 else round(rng.uniform(-5, 5), 3) for _ in range(80)]
    for block in (3, 7, 80):
        df = _series(spark, values, block)
        got = [r["v"] for r in interpolate_linear(df, ["key"], "block", "pos", ["v"]).orderBy("pos").collect()]
        for a, b in zip(got, _oracle_fill(values)):
            assert (a is None and b is None) or a == pytest.approx(b)


@pytest.mark.parametrize("block", [1, 3])
def test_forward_fill(spark, block):
    df = _series(spark, [None, 1.0, None, 3.0, None], block)
    out = forward_fill(df, ["key"], "block", "pos", ["v"]).orderBy("pos").collect()
    assert [r["v"] for r in out] == [None, 1.0, 1.0, 3.0, 3.0]


def test_positions_match_row_number(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randint(0, 500), i) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, t long, id long")
    got = assign_positions(df, ["key"], ["t", "id"], F.call_function("div", F.col("t"), F.lit(37)))
    got = {r["id"]: r["position"] for r in got.collect()}
    for key in "ab":
        ordered = sorted((t, i) for k, t, i in rows if k == key)
        for pos, (_, i) in enumerate(ordered):
            assert got[i] == pos


def test_split_parts(spark):
    df = spark.range(13).withColumnRenamed("id", "p").withColumn("n", F.lit(13))
    parts = [r[0] for r in df.select(split_parts(F.col("p"), F.col("n"), parts=5)).orderBy("p").collect()]
    assert [parts.count(k) for k in range(5)] == [2, 2, 2, 2, 5]
    rows = [r[0] for r in df.select(split_parts(F.col("p"), None, rows=4)).collect()]
    assert [rows.count(k) for k in range(4)] == [4, 4, 4, 1]
