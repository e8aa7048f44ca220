"""The continuous merge of one site and line in a single pass, to compare streams with."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pulpline.functions.values import OK

NONE = np.iinfo(np.int64).min


def _latest_valid(points: pd.DataFrame) -> pd.DataFrame:
    """The last stored copy of every point, where that copy is valid."""
    last = points.drop_duplicates(subset=["tag_id", "ts_ns"], keep="last")
    return last[last["ok"]]


def advance(rows: pd.DataFrame, m0: int, c0: int, pending: list, delay: int):
    """Apply the cursor rule to one batch of a key's readings.

    `rows` has rid, tag_id, name, ts_ns, num, status_code, sec.  `m0`, `c0` are the
    state (NONE when unset) and `pending` the valid points of unwritten seconds as
    [sec, tag_id, name, ts_ns, value] lists.  Returns (written, late, m, c, pending)
    where written maps a second to {name: value} and late is a frame of
    dropped readings with their cursor.
    """
    rows = rows.sort_values("rid", kind="mergesort").reset_index(drop=True)
    n = len(rows)
    if not n:
        return {}, rows.assign(cursor=[]), m0, c0, pending
    rows["ok"] = rows["status_code"] == OK
    rows["at"] = np.arange(n)
    sec = rows["sec"].to_numpy(dtype=np.int64)
    newest = np.maximum.accumulate(np.maximum(np.where(rows["ok"], sec, NONE), m0))
    columns = ["sec", "tag_id", "name", "ts_ns", "num", "ok", "at"]
    points = rows[columns]
    if pending:
        points = pd.concat([pd.DataFrame([[*p, True, -1] for p in pending], columns=columns), points],
                           ignore_index=True)
    # The reading after which a second falls due: the first whose m exceeds second + delay.
    points = points.assign(due=np.searchsorted(newest, points["sec"].to_numpy(dtype=np.int64) + delay, side="right"))
    ready = _latest_valid(points[points["at"] <= points["due"]])
    write_at = ready.groupby("sec")["due"].first()
    # A second without a valid value when it falls due waits for its first one.
    waiting = points[(points["at"] > points["due"]) & points["ok"] & ~points["sec"].isin(write_at.index)]
    write_at = pd.concat([write_at, waiting.groupby("sec")["at"].min()])
    closing = write_at[write_at < n]
    written_at = np.full(n, NONE, dtype=np.int64)
    np.maximum.at(written_at, closing.to_numpy(dtype=np.int64), closing.index.to_numpy(dtype=np.int64))
    after = np.maximum.accumulate(np.maximum(written_at, c0))
    before = np.concatenate([[c0], after[:-1]])
    is_late = sec <= before
    late = rows[is_late].assign(cursor=before[is_late])
    # A second at or before the cursor when it would close holds late readings only.
    closing = closing[closing.index.to_numpy(dtype=np.int64) > before[closing.to_numpy(dtype=np.int64)]]
    limit = points["sec"].map(closing)
    cells = _latest_valid(points[points["at"] <= limit]).sort_values(["ts_ns", "num"])
    written: dict[int, dict[str, float]] = {}
    for second, name, value in zip(cells["sec"], cells["name"], cells["num"]):
        written.setdefault(int(second), {})[name] = float(value)
    still = ready[ready["due"] == n]
    pending = [[int(s), tag, name, int(ts), float(v)] for s, tag, name, ts, v
               in zip(still["sec"], still["tag_id"], still["name"], still["ts_ns"], still["num"])]
    return written, late, int(newest[-1]), int(after[-1]), pending
