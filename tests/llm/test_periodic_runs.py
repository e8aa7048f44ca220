"""Periodic runs against a search through all periods of made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pulpline.llm.periodic_runs import periodic_runs, suffix_array


def all_runs(words: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Every run (start, length, period), by comparing all words with those `period` before them."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, repeats * period) and i - start > period:
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str | None]:
    """Made-up texts: random words of few kinds, runs inside runs, rows of a table, odd texts."""
    rng = random.Random(3)
    out = [None, "", " \n\t ", "one", "a " * 5000, "A a " * 40, "a\x0bb\x0cé " * 30, "x y " * 24, "b " * 23, "b " * 24]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 6)):
            unit = rng.choices("abc" if rng.random() < .5 else "abcdefghijkl", k=rng.randint(1, 12))
            parts += unit * rng.randint(1, 12) + unit[:rng.randint(0, len(unit))]
        out.append(" ".join(parts))
    out.append(" ".join(f"row{i} " + "0 " * 30 for i in range(200)))
    inner = "a b " * 15 + "c"
    out.append(" ".join([inner] * 5))
    return out + [out[5]]


@pytest.mark.parametrize("least, repeats", [(24, 3), (6, 2), (10, 5)])
def test_runs_equal_a_search_through_all_periods(spark, least, repeats):
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "node long, body string, runs string").repartition(3)
    got = periodic_runs(docs, least, repeats, id_col="node", text_col="body").collect()
    want = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words, least, repeats)
        want.append((i, runs, collapsed(words, runs)))
    key = lambda r: (str(r[0]), r[2], r[1])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got), key=key) == sorted(want, key=key)
    assert any(r.runs for r in got)


def test_empty_table_has_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 300):
        ids = rng.integers(0, 3, n)
        assert suffix_array(ids).tolist() == sorted(range(n), key=lambda i: ids[i:].tolist())
