"""Shared passages of documents and test items, against a plain greedy tiling of word lists."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from pulpline.llm.decontamination import ItemIndex, contaminated, tiles, without_contaminated
from pulpline.llm.textarrays import running_hash, shingles, text_chunks, words


def plain_tiles(doc: list[str], item: list[str], size: int) -> list[tuple[int, int, int]]:
    """The longest unused common passage again and again, the first in the item and then in the document."""
    doc_used, item_used, out = [False] * len(doc), [False] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                       and not item_used[i + n] and not doc_used[d + n]):
                    n += 1
                if n > best[2]:
                    best = (d, i, n)
        d, i, n = best
        if n < size:
            return out
        out.append(best)
        doc_used[d:d + n] = item_used[i:i + n] = [True] * n


def made_up(seed: int) -> tuple[list[list[str]], list[list[str]]]:
    """Documents and items of few different words, so that passages repeat and overlap."""
    rng = random.Random(seed)
    items = [rng.choices("ab" if k % 2 else "abcd", k=rng.choice([1, 2, 4, 9, 25])) for k in range(12)]
    docs = [rng.choices("abcdef", k=rng.randint(0, 40)) + rng.choice(items)[rng.randint(0, 3):] + ["a"] * rng.randint(0, 12)
            for _ in range(25)]
    return docs, items


@pytest.mark.parametrize("size", [2, 5])
def test_contaminated_equals_plain_tiling(spark, size):
    docs, items = made_up(size)
    expected = set()
    for k, doc in enumerate(docs):
        for m, item in enumerate(items):
            found = plain_tiles(doc, item, min(size, len(item)))
            if found and sum(n for _, _, n in found) >= 0.5 * len(item):
                expected.add((k, str(m), sum(n for _, _, n in found) / len(item), len(found), found[0][2]))
    table = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    tests = spark.createDataFrame([(m, " ".join(i)) for m, i in enumerate(items)], "item_id int, text string")
    found = contaminated(table, tests, size=size).select("doc_id", "item_id", "coverage", "n_tiles", "longest").collect()
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected


def test_memory_grows_with_words_not_with_pairs():
    size, item, doc = 5, "0 " * 400, "0 " * 200_000
    index = ItemIndex(["zeros"], [item], size)
    found = words(next(text_chunks(pa.array([doc]))), marks=False)
    entry = index.table.find(shingles(found, size)[0])
    sums = running_hash(found.hashes)
    tracemalloc.start()
    (_, item_at, _), = index.candidates(entry[:1], size, 0.5)
    assert tiles(sums, (entry >= 0).nonzero()[0], index.sums, item_at, size) == [(0, 0, 400)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 200_000


def test_short_items_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "so Forty-Two it is", 1), (2, "two forty", 2), (None, "forty two", 3)],
                                 "doc_id long, text string, _key int")
    items = spark.createDataFrame([("a", "forty two"), ("b", "?!")], "item_id string, text string")
    assert {r["doc_id"] for r in contaminated(docs, items).collect()} == {1, None}
    assert [tuple(r) for r in without_contaminated(docs, items).collect()] == [(2, "two forty", 2)]
