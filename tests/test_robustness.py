"""Bad single records, new signals and awkward partition values must not harm a job."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from pulpline.functions.timefn import serial_to_time
from pulpline.plans import meters
from pulpline.session import run_folder
from pulpline.sources.messages import parse_notifications
from pulpline.sources.sinks import materialize, write_measurement

# Made-up notification in the meters' format.
GOOD = ('{"op":5,"rqi":"r1","pc":{"m2m:sgn":{"sur":"/base/s1/d1/L1/sub","nev":{"rep":{"m2m:cin":'
        '{"rn":"RN","con":{"C_I_3PM_AVG":"1.5","C_KW_TOT_AVG":"2"}}}}}}}')


def test_bad_notifications_are_rejected_one_by_one(spark):
    fine = GOOD.replace("RN", "1541030400000")
    bodies = [fine, fine + " xx", fine + " " + fine, fine + "," + fine, GOOD.replace("RN", "9223372036854775807"),
              GOOD.replace("RN", "1" * 30), "{"]
    rows = spark.createDataFrame([("/oneM2M/req/a/b", b, datetime.datetime(2018, 11, 1)) for b in bodies],
                                 "topic string, payload string, received_at timestamp")
    found = {r["payload"]: r["outcome"] for r in parse_notifications(rows).collect()}
    assert found == {b: "accepted" if b == fine else "rejected" for b in bodies}


def test_serial_numbers_outside_the_calendar_are_null(spark):
    rows = spark.createDataFrame([(43405.5,), (1e30,), (-1e30,), (None,)], "serial double")
    times = [r[0] for r in rows.select(serial_to_time(F.col("serial")).cast("string")).collect()]
    assert times == ["2018-11-01 12:00:00", None, None, None]


@pytest.mark.parametrize("write", ["measurement", "table"])
def test_partitioned_tables_keep_text_and_few_files(spark, write):
    rows = spark.range(4000).select(F.format_string("%03d", F.col("id") % 3 + 7).alias("site"), "id").repartition(16)
    out = os.path.join(run_folder(spark, "partition-test"), "rows")
    if write == "table":
        back = materialize(rows, out, ["site"])
        assert {r[0] for r in back.select("site").distinct().collect()} == {"007", "008", "009"}
    else:
        write_measurement(rows, os.path.dirname(out), "rows", None, partition_cols=["site"])
    assert spark.read.parquet(out).select(F.input_file_name()).distinct().count() <= 4


def test_every_accepted_notification_is_acknowledged(spark, sf001):
    accepted = meters.meter_notification_parse(spark, sf001).count()
    assert meters.meter_acks(spark, sf001).count() == accepted > 0
