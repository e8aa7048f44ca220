"""Polling cycles on a stream: closed by markers, by silence, and across a restart."""

from __future__ import annotations

import datetime
import json
import os
import random
import re

from pulpline.sources.tables import METER_MESSAGES_SCHEMA
from pulpline.streaming.meter_ingest import read_message_stream
from pulpline.streaming.poll_cycles import (MESSAGE_SCHEMA, OPEN_SCHEMA, CycleStream, closed_cycles, extend_cycles,
                                            poll_cycle_stream, start_poll_cycles)

START = datetime.datetime(2018, 11, 1, tzinfo=datetime.timezone.utc)


def message(site: str, load: str, minutes: float, rqi: str) -> tuple:
    """A made-up notification of a load, received when it was measured."""
    time = START + datetime.timedelta(minutes=minutes)
    content = {"rn": str(int(time.timestamp() * 1000)), "con": {"C_I_3PM_AVG": "1", "C_KW_TOT_AVG": "2"}}
    body = {"op": 5, "rqi": rqi, "pc": {"m2m:sgn": {"sur": f"/base/{site}/m/{load}/x", "nev": {"rep": {"m2m:cin": content}}}}}
    return "/oneM2M/req/a", json.dumps(body), time


def test_cycles_close_by_marker_and_by_silence(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))

    def run(name: str, rows: list[tuple]) -> set[tuple]:
        spark.createDataFrame(rows, METER_MESSAGES_SCHEMA).coalesce(1).write.parquet(os.path.join(source, name))
        stream = read_message_stream(spark, os.path.join(source, "*"), files_per_trigger=1)
        cycles = poll_cycle_stream(stream, expected=2, lateness="10 minutes", silence_hours=1)
        start_poll_cycles(cycles, out, checkpoint).awaitTermination()
        found = spark.read.parquet(out).collect()
        assert len(found) == len(set(found))
        return {(r.site, round((r.cycle_start.timestamp() - START.timestamp()) / 60), r.messages, r.loads, r.span_seconds, r.complete) for r in found}

    # Out of order, redelivered, and one message before the first marker.
    first = [message("a", "fan", 2, "a2"), message("a", "31HT-MAIN-1", 1, "a1"), message("a", "fan", 0, "a0"), message("a", "fan", 2, "a2"),
             message("b", "31HT-MAIN-1", 1, "b1"), message("a", "fan", 2.5, "a3"), message("a", "31HT-MAIN-1", 5, "a4")]
    run("f1", first)
    # Site b goes on; nothing more comes from site a.
    closed = run("f2", [message("b", "fan", 30, "b2"), message("b", "31HT-MAIN-1", 40, "b3")])
    assert ("a", 1, 3, 2, 90.0, True) in closed and not any(c[:2] == ("a", 5) for c in closed)
    run("f3", [message("b", "fan", 95, "b4")])
    closed = run("f4", [message("b", "fan", 96, "b5")])
    assert closed == {("a", 1, 3, 2, 90.0, True), ("a", 5, 1, 1, 0.0, False), ("b", 1, 2, 2, 1740.0, True)}


def test_cycles_do_not_depend_on_batches(spark, tmp_path):
    """Many made-up messages of one site, with a silence, in one batch and in three."""
    rows, rng = [], random.Random(3)
    for i in range(3000):
        minutes = i * 0.5 + (2000 if i >= 1500 else 0)
        load = "31HT-MAIN-1" if i % 40 == 7 and not 1500 <= i < 1600 else f"load-{rng.randrange(30)}"
        rows.append(message("a", load, minutes, f"r{i}"))
    expected, cycle = [], None
    for _, body, time in rows:
        load = json.loads(body)["pc"]["m2m:sgn"]["sur"].split("/")[4]
        if cycle is not None and (load.startswith("31HT-MAIN") or time - cycle[1] > datetime.timedelta(hours=2)):
            expected.append((cycle[0], cycle[1], cycle[2], len(cycle[3])))
            cycle = None
        if load.startswith("31HT-MAIN"):
            cycle = (time, time, 1, {load})
        elif cycle is not None:
            cycle = (cycle[0], time, cycle[2] + 1, cycle[3] | {load})
    expected.append((cycle[0], cycle[1], cycle[2], len(cycle[3])))
    end = [message("b", "fan", 9000, "end")]

    for batches in (1, 3):
        source, out, checkpoint = (str(tmp_path / f"{name}-{batches}") for name in ("source", "out", "checkpoint"))
        size = len(rows) // batches
        parts = [rng.sample(rows[k:k + size], size) for k in range(0, len(rows), size)]
        for k, part in enumerate([*parts, end]):
            spark.createDataFrame(part, METER_MESSAGES_SCHEMA).coalesce(1).write.parquet(os.path.join(source, str(k)))
            cycles = poll_cycle_stream(read_message_stream(spark, os.path.join(source, "*")), lateness="10 minutes", silence_hours=2)
            start_poll_cycles(cycles, out, checkpoint).awaitTermination()
        found = [(r.cycle_start, r.last_time, r.messages, r.loads) for r in closed_cycles(spark, out).collect()]
        wanted = [(a.replace(tzinfo=None), b.replace(tzinfo=None), n, m) for a, b, n, m in expected]
        assert sorted(found) == sorted(wanted)


def test_messages_of_a_site_are_ordered_in_blocks(spark):
    """No window runs over all messages of a site: each is cut by block or runs over a row per block."""
    due, opened = spark.createDataFrame([], MESSAGE_SCHEMA), spark.createDataFrame([], OPEN_SCHEMA)
    cycles = extend_cycles(due, opened, CycleStream(due, "31HT-MAIN", 66, "6 hours", 86_400_000))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", cycles._jdf.queryExecution().analyzed().toString())
    assert windows and all("block#" in window for window in windows)


def test_messages_without_a_site_form_cycles(spark):
    at = [START.replace(tzinfo=None) + datetime.timedelta(hours=h) for h in range(3)]
    due = spark.createDataFrame([(None, "31HT-MAIN-1", at[0], "a"), (None, "fan", at[1], "b"), (None, "fan", at[2], "c")], MESSAGE_SCHEMA)
    rule = CycleStream(due, "31HT-MAIN", 66, "6 hours", 86_400_000)
    found = extend_cycles(due, spark.createDataFrame([], OPEN_SCHEMA), rule).collect()
    assert [(r.site, r.messages, sorted(r.loads), r.last_time) for r in found] == [(None, 3, ["31HT-MAIN-1", "fan"], at[2])]
