"""The continuous merge, batch by batch, against one plain pass over all readings."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plain_merge import NONE, advance as plain
from pulpline.streaming.merge_stream import POINT_SCHEMA, STATE_SCHEMA, advance


def build_readings(seed: int) -> list[tuple]:
    """Made-up readings of two lines: out of order, stored again, invalid, and jumps in time."""
    rng, rows, now = random.Random(seed), [], 100
    for rid in range(240):
        now += rng.choice([0, 0, 0, 1, 1, 3, 9])
        sec = max(0, now - rng.choice([0, 0, 1, 2, 5, 30]))
        tag = rng.choice("abc")
        ok = rng.random() < 0.75
        rows.append(("s", rng.choice(["onp", "lb"]), rid, tag, "AB" if tag < "c" else "C", sec * 10**9 + rng.randrange(3), float(rng.randrange(5)) if ok else None, ok, sec))
    return rows


@pytest.mark.parametrize("delay, cuts", [(0, (0, 90, 91, 240)), (2, (0, 140, 240))])
def test_batches_add_up_to_one_pass(spark, tmp_path, delay, cuts):
    rows = build_readings(delay)
    pending, state = spark.createDataFrame([], POINT_SCHEMA), spark.createDataFrame([], STATE_SCHEMA)
    written, late = {}, set()
    for n, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        def keep(df, name):
            df.write.parquet(str(tmp_path / f"{n}-{name}"))
            return spark.read.schema(df.schema).parquet(str(tmp_path / f"{n}-{name}"))

        points = keep(spark.createDataFrame(rows[lo:hi], POINT_SCHEMA).unionByName(pending), "points")
        step = advance(points, state, delay, keep)
        for r in step.written.withColumn("sec", F.unix_seconds("time")).collect():
            assert (r.line, r.sec) not in written
            written[r.line, r.sec] = r.cells
        late |= {(r.rid, r.lag_seconds) for r in step.late.collect()}
        pending, state = keep(step.pending, "pending"), keep(step.state, "state")
    want, dropped = {}, set()
    frame = pd.DataFrame(rows, columns=["site", "line", "rid", "tag_id", "name", "ts_ns", "num", "ok", "sec"])
    frame["status_code"] = (~frame.pop("ok")).astype(int)
    for line, part in frame.groupby("line"):
        cells, gone, *_ = plain(part, NONE, NONE, [], delay)
        want |= {(line, sec): found for sec, found in cells.items()}
        dropped |= {(r.rid, r.cursor - r.sec) for r in gone.itertuples()}
    assert written == want and late == dropped and late
