"""Meter notification parsing on made-up messages."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pulpline.plans.meters import poll_cycles
from pulpline.sources.messages import acknowledgements, parse_notifications

# Made-up notifications for the test; the shape follows the broker's payloads.
GOOD = ('{"op": 5, "rqi": "r1", "pc": {"m2m:sgn": {"sur": "/base/site/dev1/31HT-MAIN-1/sub", "nev": {"rep": '
        '{"m2m:cin": {"rn": "1511334000123", "con": {"C_I_3PM_AVG": "12.5", "C_KW_TOT_AVG": "340.0"}}}}}}}')
OP1 = GOOD.replace('"op": 5', '"op": 1')
NO_OP = GOOD.replace('"op": 5, ', '')
CUT = GOOD[:60]
BAD_CURRENT = GOOD.replace('"12.5"', '"1,2"')
NO_POWER = GOOD.replace(', "C_KW_TOT_AVG": "340.0"', '')
T = datetime.datetime(2018, 11, 1)


def _messages(spark, payloads, topic="/oneM2M/req/gw/cse/json"):
    return spark.createDataFrame([(topic, p, T) for p in payloads], "topic string, payload string, received_at timestamp")


def test_parse_outcomes(spark):
    df = _messages(spark, [GOOD, OP1, NO_OP, CUT, BAD_CURRENT, NO_POWER])
    out = parse_notifications(df).collect()
    assert [r["outcome"] for r in out] == ["accepted", "ignored", "ignored", "rejected", "rejected", "rejected"]
    good = out[0]
    assert (good["site"], good["device"], good["load"]) == ("site", "dev1", "31HT-MAIN-1")
    assert good["time"] == datetime.datetime(2017, 11, 22, 7, 0, 0, 123000)
    assert (good["current"], good["power"]) == (12.5, 340.0)


def test_response_topics_are_ignored(spark):
    df = _messages(spark, [GOOD, CUT], topic="/oneM2M/resp/x/y/json")
    assert {r["outcome"] for r in parse_notifications(df).collect()} == {"ignored"}


def test_acknowledgement_body(spark):
    acks = acknowledgements(parse_notifications(_messages(spark, [GOOD])).where(F.col("outcome") == "accepted"))
    row = acks.first()
    assert row["rsc"] == 2001 and row["rqi"] == "r1"
    assert '"rsc":2001' in row["body"] and '"rqi":"r1"' in row["body"] and '"pc":""' in row["body"]


def test_poll_cycles(spark):
    rows = [("q0", "s", "d", "X-1", T, T), ("q1", "s", "d", "31HT-MAIN-1", T + datetime.timedelta(seconds=1), T),
            ("q2", "s", "d", "A", T + datetime.timedelta(seconds=3), T),
            ("q2", "s", "d", "A", T + datetime.timedelta(seconds=3), T + datetime.timedelta(seconds=9)),
            ("q3", "s", "d", "31HT-MAIN-1", T + datetime.timedelta(hours=2), T)]
    df = spark.createDataFrame(rows, "rqi string, site string, device string, load string, time timestamp, "
                                     "received_at timestamp")
    out = sorted(poll_cycles(df, expected=2).collect(), key=lambda r: r["cycle_start"])
    assert [(r["messages"], r["loads"], r["span_seconds"], r["complete"]) for r in out] == [
        (2, 2, 2.0, True), (1, 1, 0.0, False)]
