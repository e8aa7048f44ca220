"""Stores that answer without reading or moving rows: update logs, newest times, bucketed measurements."""

from __future__ import annotations

import datetime
import os
import shutil

import numpy as np
import pytest

from pulpline.operators.aligned import align, open_bucketed, store_bucketed
from pulpline.operators.upsert import (SNAPSHOTS, append_update, compact_updates, latest_snapshot, read_updates, resolve_fields,
                                       resolved_updates)
from pulpline.plans.historian import FROM_STATISTICS, latest_stored, latest_times, newest_per_folder, store_readings
from pulpline.session import settings
from pulpline.sources.tables import TAG_READINGS_SCHEMA

FIELDS = ["a", "b"]


def test_snapshots_resolve_like_the_whole_log(spark, tmp_path):
    rng, log = np.random.default_rng(5), str(tmp_path / "log")
    compacted = []
    for size in (100, 100, 5, 5, 60, 5):  # made-up writes with nulls and repeated keys
        rows = [(int(k), *(float(v) if v > 2 else None for v in rng.integers(0, 9, 2))) for k in rng.choice(200, size, replace=False)]
        append_update(log, spark.createDataFrame(rows, "k long, a double, b double"), ["k"], FIELDS, FIELDS)
        whole = sorted(resolve_fields(read_updates(spark, log), ["k"], FIELDS).collect())
        assert sorted(resolved_updates(spark, log, ["k"], FIELDS).collect()) == whole
        compacted.append(compact_updates(spark, log, ["k"], FIELDS))
        assert sorted(resolved_updates(spark, log, ["k"], FIELDS).collect()) == whole
    assert compacted == [True, True, False, False, True, False]
    last, folder = latest_snapshot(spark, log)
    plan = resolved_updates(spark, log, ["k"], FIELDS)._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert last == 4 and any("seq" in f and "> 4" in f for f in filters)
    # A snapshot that was broken off, made up here without its success mark, is passed over.
    broken = os.path.join(log, SNAPSHOTS, "5-broken")
    shutil.copytree(folder, broken, ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    assert latest_snapshot(spark, log) == (last, folder)
    assert sorted(resolved_updates(spark, log, ["k"], FIELDS).collect()) == whole
    assert compact_updates(spark, log, ["k"], FIELDS, share=0) and latest_snapshot(spark, log)[0] == 5


def test_newest_times_come_from_file_statistics(spark, tmp_path):
    base = 1_541_030_400 * 10**9
    rows = [(i, s, line, base + i * 10**9 + 5, "t", "1", datetime.datetime(2018, 11, 1)) for i in range(60)
            for s, line in (("007", "onp"), ("mill", "lb" if i % 2 else "other"))]
    readings = spark.createDataFrame(rows, TAG_READINGS_SCHEMA)
    store = str(tmp_path)
    store_readings(readings.where("rid < 30"), store)
    store_readings(readings.where("rid >= 30"), store)
    assert sorted(latest_stored(spark, store).collect()) == sorted(latest_times(readings).collect())
    with settings(spark, FROM_STATISTICS):
        plan = newest_per_folder(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert "MAX(ts_ns)" in plan.split("PushedAggregation")[1] and spark.conf.get("spark.sql.sources.useV1SourceList") != ""


@pytest.fixture
def catalog(spark):
    yield "pulpline_test"
    for side in ("power", "steam", "again"):
        spark.sql(f"DROP TABLE IF EXISTS pulpline_test_{side}")


def test_bucketed_measurements_join_in_place(spark, tmp_path, catalog):
    keys = ["site", "time"]
    times = [datetime.datetime(2018, 11, 1, h % 24, h // 24) for h in range(200)]
    power = [(f"s{i % 3}", t, float(i)) for i, t in enumerate(times)] + [(None, times[0], 1.0)]
    steam = [(f"s{i % 3}", t, -float(i)) for i, t in enumerate(times) if i % 5]
    left = store_bucketed(spark.createDataFrame(power, "site string, time timestamp, power double"), f"{catalog}_power", str(tmp_path / "p"), keys, 8)
    right = store_bucketed(spark.createDataFrame(steam, "site string, time timestamp, steam double"), f"{catalog}_steam", str(tmp_path / "s"), keys, 8)
    again = open_bucketed(spark, f"{catalog}_again", str(tmp_path / "s"), "site string, time timestamp, steam double", keys, 8)
    known = {(s, t): v for s, t, v in steam}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for other in (right, again):
            joined = align(left, other, keys)
            assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
            assert {tuple(r) for r in joined.collect()} == {(s, t, v, known.get((s, t))) for s, t, v in power}
