"""Stored daily summaries: merged periods and exact medians against plain ones."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulpline.operators import sketches
from pulpline.operators.sketches import append_days, exact_median_near, merge_days, read_days

START = datetime.datetime(2018, 11, 29)


def build_rows() -> dict[str, list[tuple]]:
    """Made-up signals over four days and two months: spread, constant, two values, ties, one value."""
    rng = np.random.default_rng(4)
    kinds = {"wide": rng.normal(0, 1e6, 6001), "flat": np.full(500, 2.5), "two": rng.integers(0, 2, 999).astype(float),
             "ties": rng.integers(0, 9, 5000) / 3, "one": np.array([7.0]), "even": np.array([1.0, 2, 3, 10])}
    return {k: [(k, START + datetime.timedelta(seconds=i * 345_600 / max(len(v), 2)), float(x)) for i, x in enumerate(v)] for k, v in kinds.items()}


@pytest.mark.parametrize("near", [0.01, 1e-9])
def test_days_merge_into_exact_medians(spark, tmp_path, monkeypatch, near):
    monkeypatch.setattr(sketches, "NEAR", near)
    rows = [r for part in build_rows().values() for r in part]
    values = spark.createDataFrame([*rows, ("wide", START, None)], "name string, time timestamp, num double")
    store = str(tmp_path / "days")
    days = sorted({r[1].date() for r in rows})
    for day in [*days, days[0]]:  # each day on its own, and one of them twice
        append_days(values.where(F.to_date("time") == F.lit(day)), ["name"], store)
    assert len([d for d in os.listdir(store) if d.startswith("day=")]) == len(days)
    months = merge_days(read_days(spark, ["name"], store), ["name"], "month")
    found = exact_median_near(values.withColumn("month", F.date_trunc("month", "time")), ["name", "month"], "num", months)
    got = {(r.name, r.month.month): (r.n, r["mean"], r.median) for r in months.join(found, ["name", "month"]).collect()}
    want = {}
    for name, part in build_rows().items():
        for month in {t.month for _, t, _ in part}:
            x = np.array([v for _, t, v in part if t.month == month])
            want[name, month] = (len(x), pytest.approx(x.mean()), np.median(x))
    assert got == want


def test_a_filter_on_days_reads_only_their_files(spark, tmp_path):
    rows = [r for part in build_rows().values() for r in part]
    store = str(tmp_path / "days")
    append_days(spark.createDataFrame(rows, "name string, time timestamp, num double"), ["name"], store)
    one = read_days(spark, ["name"], store).where("day = date'2018-11-30'")
    assert {f.split("day=")[1][:10] for f in one.select(F.input_file_name().alias("f")).distinct().toPandas()["f"]} == {"2018-11-30"}
