"""Meter reports and windows before samples, on small rows with known results."""

from __future__ import annotations

import datetime as dt

from pulpline.operators.series import previous_row
from pulpline.plans.laboratory import means_before
from pulpline.plans.meter_reports import energy_by_day, outages

POINTS = "site string, device string, load string, time timestamp, power double"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2020-01-{text}")


def test_energy_is_split_at_midnight(spark):
    rows = [("s", "d", "a", at("01 23:00"), 100.0), ("s", "d", "a", at("02 01:00"), 200.0),
            ("s", "d", "a", at("02 07:00"), 0.0), ("s", "d", "a", at("02 13:00:01"), 50.0),
            ("s", "d", None, at("01 20:00"), 8.0), ("s", "d", None, at("02 00:00"), 8.0)]
    got = {(r.load, r.day.day): (r.points, r.peak_power, round(r.kwh, 6), r.covered_hours)
           for r in energy_by_day(spark.createDataFrame(rows, POINTS)).collect()}
    assert got == {("a", 1): (1, 100.0, 125.0, 1.0), ("a", 2): (3, 200.0, 775.0, 7.0),
                   (None, 1): (1, 8.0, 32.0, 4.0), (None, 2): (1, 8.0, 0.0, 0.0)}
    wide = energy_by_day(spark.createDataFrame([("s", "d", "a", at("01 12:00"), 10.0), ("s", "d", "a", at("04 12:00"), 10.0)], POINTS), 10 ** 6)
    assert sorted((r.day.day, r.points, round(r.kwh, 6), r.peak_power) for r in wide.collect()) == [
        (1, 1, 120.0, 10.0), (2, 0, 240.0, None), (3, 0, 240.0, None), (4, 1, 120.0, 10.0)]


def test_outages_of_a_meter(spark):
    def cycle(n: int):
        return (at(f"01 0{n}:00"), "MAIN", f"r{n}")

    rows = [("s", "d", "MAIN", cycle(n), at(f"01 0{n}:00"), at(f"01 0{n}:00")) for n in range(1, 8)]
    rows += [("s", "d", "pump", cycle(n), at(f"01 0{n}:05"), at(f"01 0{n}:09")) for n in (2, 3, 6)]
    rows += [("s", "d", "fan", cycle(n), at(f"01 0{n}:05"), at(f"01 0{n}:05")) for n in (5, 6, 7)]
    heard = spark.createDataFrame(rows, "site string, device string, load string, cycle struct<time timestamp, load string, rqi string>, "
                                        "first_time timestamp, last_time timestamp")
    assert sorted(tuple(r)[2:] for r in outages(heard, "MAIN").collect()) == [
        ("pump", at("01 04:00"), 2, at("01 03:09"), at("01 06:05")), ("pump", at("01 07:00"), 1, at("01 06:09"), None)]


def test_previous_row_for_any_block(spark):
    rows = spark.range(40).selectExpr("id % 3 AS k", "id * id AS p", "id AS v")
    for width in (1, 7, 10_000):
        got = previous_row(rows.selectExpr("*", f"p div {width} AS b"), ["k"], "b", "p", ["v"]).collect()
        assert len(got) == 40 and all((r["_before"] and r["_before"].v) == (r.v - 3 if r.v > 2 else None) for r in got)


def test_means_before_a_sample(spark):
    samples = spark.createDataFrame([("m", at("01 10:00")), ("m", at("01 10:30")), ("m", at("01 20:00"))], "site string, time timestamp")
    values = spark.createDataFrame([("m", at("01 09:00"), "A", 1.0), ("m", at("01 09:30"), "A", 3.0), ("m", at("01 10:00"), "A", 7.0),
                                    ("m", at("01 08:59:59"), "A", 99.0), ("m", at("01 10:10"), "B", 5.0), ("x", at("01 09:30"), "A", 50.0)],
                                   "site string, time timestamp, name string, num double")
    got = {r.time: (r.mean_a, r.mean_b) for r in means_before(samples, values, ["A", "B"], 3600).collect()}
    assert got == {at("01 10:00"): (2.0, None), at("01 10:30"): (5.0, 5.0)}
