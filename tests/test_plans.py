"""Plan shape: filters reach the scan, dictionaries are broadcast, no Python
runs per row in the hot paths, and builders of points keep only values."""

from __future__ import annotations

from pulpline.plans import control_system, energy
from pulpline.sources.sinks import to_points
from pulpline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_reaches_the_scan(spark, sf001):
    df = control_system.range_summary(read_table(spark, sf001, "dcs_wide"), ["hs_stm"],
                                      start_ns=1541030400 * 10**9, end_ns=1541116800 * 10**9)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in plan and "ts_ns" in plan.split("PushedFilters")[1][:300]


def test_tag_map_is_broadcast_and_no_python(spark, sf001):
    df = energy.energy_per_ton(read_table(spark, sf001, "tag_readings"), read_table(spark, sf001, "tag_map"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_to_points_drops_null_fields(spark):
    df = spark.createDataFrame([("p1", 1.0, None)], "id string, a double, b double")
    row = to_points(df, "three_phase", ["id"], ["a", "b"]).first()
    assert row["tags"] == {"id": "p1"} and row["fields"] == {"a": 1.0} and row["time"] is not None


def test_selected_tags_reach_the_scan(spark, sf001):
    df = energy.energy_per_ton(read_table(spark, sf001, "tag_readings"), read_table(spark, sf001, "tag_map"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "In(tag_id" in plan
