"""Cell cleaning, time and KPI column functions on small built rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pulpline.functions.kpi import energy_intensity, production_rate, unit_power
from pulpline.functions.timefn import bucket_start, from_epoch, serial_to_time
from pulpline.functions.values import row_sum, status_name, value_number, value_status


CASES = [
    ("1.5", "ok", 1.5), ("Shutdown", "missing", None), (" ", "missing", None), ("", "missing", None),
    (None, "missing", None), ("3..2", "ok", 3.2), ("1d", "rejected", None), ("12,5", "rejected", None),
    ("#VALUE!", "rejected", None), ("-", "rejected", None), ("NaN", "missing", None),
    ("-inf", "missing", None), ("Infinity", "missing", None), (" 42 \t\r", "ok", 42.0),
    (".5", "ok", 0.5), ("+1e3", "ok", 1000.0), ("shutdown", "rejected", None), ("Bad Input", "missing", None),
    ("1..2..3", "rejected", None),
]


def test_cell_cleaning(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CASES], "value string")
    out = df.select("value", status_name(value_status(F.col("value"))).alias("status"),
                    value_number(F.col("value")).alias("num")).collect()
    got = {r["value"]: (r["status"], r["num"]) for r in out}
    for cell, status, num in CASES:
        assert got[cell][0] == status, cell
        assert got[cell][1] == (pytest.approx(num) if num is not None else None), cell


def test_serial_date_and_epochs(spark):
    row = spark.range(1).select(
        serial_to_time(F.lit(43101.5)).alias("serial"),
        from_epoch(F.lit(1545107347106000123), "ns").alias("ns"),
        from_epoch(F.lit(1511334000123), "ms").alias("ms")).first()
    assert row["serial"] == datetime.datetime(2018, 1, 1, 12, 0, 0)
    assert row["ns"] == datetime.datetime(2018, 12, 18, 4, 29, 7, 106000)
    assert row["ms"] == datetime.datetime(2017, 11, 22, 7, 0, 0, 123000)


def test_bucket_origin(spark):
    origin = 43 * 60
    df = spark.createDataFrame([("2018-11-01 00:42:59",), ("2018-11-01 00:43:00",)], "t string")
    out = [r[0] for r in df.select(bucket_start(F.col("t").cast("timestamp"), 3600, origin)).collect()]
    assert out == [datetime.datetime(2018, 10, 31, 23, 43), datetime.datetime(2018, 11, 1, 0, 43)]


def test_production_and_unit_power(spark):
    df = spark.createDataFrame([("LB_A", 1000.0), ("NB_C", 1000.0), ("XX", 1000.0)], "asset string, flow double")
    assert [r[0] for r in df.select(production_rate(F.col("asset"), F.col("flow"))).collect()] == [40.0, 43.0, None]
    pairs = spark.createDataFrame([(300.0, 50.0), (600.0, 50.0), (603.0, 50.0), (5.0, 0.0), (None, 50.0),
                                   (-30.0, 50.0)], "kw double, prod double")
    got = [r[0] for r in pairs.select(unit_power(F.col("kw"), F.col("prod"))).collect()]
    assert got == [100.0, 200.0, 0.0, 0.0, 0.0, -10.0]


def test_energy_intensity(spark):
    df = spark.createDataFrame([(603.0, 50.0), (5.0, 0.0), (5.0, None)], "p double, q double")
    got = [r[0] for r in df.select(energy_intensity(F.col("p"), F.col("q"))).collect()]
    assert got == [pytest.approx(201.0), 0.0, 0.0]


def test_row_sum(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    assert [r[0] for r in df.select(row_sum(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0]


def _python_rules(cell):
    """The cleaning rules written out in plain Python, as a second opinion."""
    import re

    if cell is None:
        return "missing", None
    text = cell.strip(" \t\r")
    text = text.replace("..", ".", 1)
    words = {"Shutdown", "Calc Failed", "Bad Input", "Out of Serv", "I/O Timeout", "Pt Created", "Bad Output",
             "Intf Shut", "Not Connect", "Scan Timeout", "Configure", "No Data"}
    if text == "" or text in words or re.fullmatch(r"[+-]?(nan|inf|infinity)", text, re.IGNORECASE):
        return "missing", None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return "ok", float(text)
    return "rejected", None


def test_cleaning_matches_plain_rules_on_random_cells(spark):
    import random

    rng = random.Random(17)
    pieces = ["1", "23", ".", "..", "-", "+", "e", "E", "5", " ", "\t", "\r", ",", "NaN", "inf", "Shutdown", "x", "0"]
    cells = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(c,) for c in cells], "value string")
    out = df.select("value", status_name(value_status(F.col("value"))).alias("s"),
                    value_number(F.col("value")).alias("n")).collect()
    for row in out:
        status, num = _python_rules(row["value"])
        assert row["s"] == status, repr(row["value"])
        if status == "ok":
            assert row["n"] == pytest.approx(num), repr(row["value"])


def test_deviation_from_a_fitted_line(spark):
    from pulpline.plans.energy import baseline_deviation

    rows = [("a", "2018-11-01", 3.0, 1.0), ("a", "2018-11-02", 5.0, 2.0), ("a", "2018-12-01", 8.0, 3.0), ("a", "2018-12-02", 9.0, 4.0),
            ("flat", "2018-11-01", 4.0, 2.0), ("flat", "2018-12-01", 6.0, 9.0), ("new", "2018-12-05", 1.0, 1.0)]
    hours = spark.createDataFrame(rows, "site string, hour string, power double, production double").withColumn("hour", F.col("hour").cast("timestamp"))
    found = baseline_deviation(hours).orderBy("site", "hour").select("site", "expected", "deviation", "total_kwh").collect()
    assert found == [("a", 7.0, 1.0, 1.0), ("a", 9.0, 0.0, 1.0), ("flat", 4.0, 2.0, 2.0)]
