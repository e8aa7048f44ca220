"""Words that repeat with a fixed period, found as maximal pairs of suffixes.

Two places of a text form a maximal pair if the same words follow both, up to
different ones, and different words stand to their left.  If the shared words
are long against the distance of the places, both copies overlap: the text
between them repeats, from the first place to the end of the second copy, and
no neighbouring word continues it.  So the maximal pairs of limited distance
are the periodic runs themselves and need no extension.

The pairs come from a suffix array.  Its neighbours' common prefixes (LCP) span
a tree of intervals; walked bottom-up, each interval unites the places of its
children, in text order, with the class of each place by its left word.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.llm.textarrays import Chunk, Words, mix, running_hash, span_hash, text_chunks, words

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """Places of `ids` sorted by what follows them; each round doubles the compared length."""
    rank, width = np.unique(ids, return_inverse=True)[1], 1
    while len(rank) and rank.max() < len(rank) - 1:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        width *= 2
    return np.argsort(rank)


def common_prefixes(ids: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Values that each suffix shares with the one before it in `order`; 0 where fewer than `least`."""
    sums, n = running_hash(ids), len(ids)
    shared = np.zeros(n, np.int64)
    at = np.arange(1, n)

    def same(at: np.ndarray, width: int) -> np.ndarray:
        a, b = order[at - 1] + shared[at], order[at] + shared[at]
        fits = np.maximum(a, b) + width <= n
        a, b = a * fits, b * fits
        return fits & (span_hash(sums, a, a + width * fits) == span_hash(sums, b, b + width * fits))

    at = at[same(at, least)] if n > 1 else at
    shared[at] = least
    for width in (1 << k for k in reversed(range(n.bit_length()))):
        shared[at] += width * same(at, width)
    return shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int], min_words: int,
                  min_repeats: int) -> dict[tuple[int, int], int]:
    """Shared words of the maximal pairs (place, distance) that make up a run.

    `shared` holds common prefixes, 0 between groups of suffixes that need no
    comparison; `left` the class of the word before each place.  Only
    neighbours in text order can be a run's two places: a further copy between
    them would mean a shorter period.
    """
    pairs: dict[tuple[int, int], int] = {}
    intervals: list[tuple[int, list[int]]] = []  # still open, from the root down

    def unite(depth: int, places: list[int], more: list[int]) -> list[int]:
        if len(places) < len(more):
            places, more = more, places
        for i in more:
            at = bisect(places, i)
            for j in places[max(at - 1, 0):at + 1]:
                gap = abs(i - j)
                if left[i] != left[j] and depth >= min_words - gap and depth >= (min_repeats - 1) * gap:
                    pairs.setdefault((min(i, j), gap), depth)  # deeper intervals came first
            places.insert(at, i)
        return places

    places: list[int] = []
    for i, depth in zip(order, shared):
        while intervals and intervals[-1][0] >= depth:
            inner, others = intervals.pop()
            places = unite(inner, others, places)
        if depth:
            intervals.append((depth, places))
        places = [i]
    while intervals:
        inner, others = intervals.pop()
        places = unite(inner, others, places)
    return pairs


def runs_of(chunk: Chunk, found: Words, min_words: int, min_repeats: int) -> np.ndarray:
    """All runs of a chunk as rows (text, start, length, period), sorted, with words numbered per text."""
    # Both places of a pair share at least so many words, whatever their distance.
    least = -(-min_words * (min_repeats - 1) // min_repeats)
    n = len(found.hashes)
    none = np.zeros((0, 4), np.int64)
    if n <= least:
        return none
    text = np.repeat(np.arange(len(chunk)), np.diff(found.bounds))
    at = np.flatnonzero(text[least:] == text[:-least])
    stretch = span_hash(running_hash(found.hashes), at, at + least)
    keys = np.sort((text[at].astype(np.uint64) << np.uint64(40)) | (stretch >> np.uint64(24)))
    again = np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)
    if not len(again):
        return none
    # Texts that repeat anything are compared by their exact words, with a mark of its own before each text.
    inside = np.flatnonzero(np.isin(text, again))
    exact = span_hash(running_hash(chunk.data), found.starts[inside], found.ends[inside])
    owner = text[inside]
    begins = np.searchsorted(owner, again)
    ids = np.insert(mix(exact ^ mix(owner.astype(np.uint64) + np.uint64(1))), begins, mix(again.astype(np.uint64) << np.uint64(32)))
    ids = np.unique(ids, return_inverse=True)[1]
    order = suffix_array(ids)
    shared = common_prefixes(ids, order, least)
    near = (shared > 0) | (np.append(shared[1:], 0) > 0)
    pairs = maximal_pairs(order[near].tolist(), shared[near].tolist(), np.roll(ids, 1).tolist(), min_words, min_repeats)
    if not pairs:
        return none
    start, period = np.array(list(pairs)).T
    length = np.fromiter(pairs.values(), np.int64) + period
    which = np.searchsorted(begins + np.arange(len(begins)), start, "right") - 1
    out = np.stack([again[which], start - begins[which] - which - 1, length, period], 1)
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, runs and the text without the repetitions.

    A run is a stretch of at least `min_words` words in which each word equals
    the one `period` words before it, for at least `min_repeats` (2 or more)
    periods, and which no neighbouring word continues.  `runs` lists them as
    (start, length, period), counted in words from 0, by start and period.
    `text` has the words joined by one space, and of each run only the first
    period.  Words are runs of characters other than blanks and are compared
    exactly.  A null or empty text has no runs and an empty text.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                rows = runs_of(chunk, words(chunk), min_words, min_repeats)
                blob, cuts = chunk.data.tobytes(), chunk.bounds.tolist()
                texts = [blob[a:b].split() for a, b in zip(cuts, cuts[1:])]
                bounds = np.searchsorted(rows[:, 0], np.arange(len(chunk) + 1))
                for i in np.unique(rows[:, 0]).tolist():
                    keep = np.ones(len(texts[i]), bool)
                    for _, start, length, period in rows[bounds[i]:bounds[i + 1]].tolist():
                        keep[start + period:start + length] = False
                    texts[i] = compress(texts[i], keep.tolist())
                runs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in (1, 2, 3)], fields=list(RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                     pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
