"""Lines repeated across documents, dropped everywhere but in one.

The lines found often enough are indexed by minimal perfect hashes in shards:
each line owns one place in plain arrays of fingerprints, counts and keepers.
Documents look their lines up in these arrays; lines are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.llm.storage import save
from pulpline.llm.textarrays import Chunk, is_blank, lower, mix, running_hash, span_hash, text_chunks

#: Lines in one shard of the index, and shards (of about 10 MB each) broadcast at once.
SHARD_LINES = 500_000
SHARDS_AT_ONCE = 12


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: each gets its own place below their number.

    Level after level, keys that are alone in their slot stay there and the
    others go on to the next, smaller level; a key's place is the number of
    taken slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, words = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = -(-(3 * len(keys) // 2 + 1) // 64) * 64
            slot = self._slot(keys, len(self.sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            keys = keys[~alone[slot]]
        self.words = np.concatenate(words)
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys; one that was not indexed gets any place or -1."""
        out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            slot = self._slot(keys[left], level, size) + base
            word, bit = self.words[slot >> 6], (slot & 63).astype(np.uint64)
            taken = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[taken]] = (self.ranks[slot >> 6] + below)[taken]
            left, base = left[~taken], base + size
        return out


class LineShard:
    """Arrays of the often repeated lines of one shard."""

    def __init__(self, lines: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.hash = PerfectHash(lines)
        place = self.hash.places(lines)
        self.lines, self.counts, self.keepers = (np.empty_like(x) for x in (lines, counts, keepers))
        self.lines[place], self.counts[place], self.keepers[place] = lines, counts, keepers

    def find(self, lines: np.ndarray) -> np.ndarray:
        """Places of indexed lines, -1 for others."""
        place = self.hash.places(lines)
        return np.where((place >= 0) & (self.lines[place] == lines), place, -1) if len(self.lines) else place


def split_lines(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, each text's lines as bounds, and the hash and length in
    characters of every line's key: blanks stripped at both ends, A-Z lower-cased."""
    data = chunk.data
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([chunk.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([chunk.bounds[1:], breaks]))
    bounds = np.searchsorted(breaks, chunk.bounds) + np.arange(len(chunk.bounds))
    solid = np.flatnonzero(~is_blank(data))
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    filled = first <= last
    solid = np.append(solid, 0)
    a = np.where(filled, solid[first], starts)
    b = np.where(filled, solid[last] + 1, starts)
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return starts, ends, bounds, span_hash(running_hash(lower(data)), a, b), chars[b] - chars[a]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines whose key has `min_chars` characters or more and stands in `min_docs` rows or more.

    Such a line stays only in rows with the largest id that holds it.  Returns
    one row per row of `docs`: doc_id, n_lines, n_dropped and text, the other
    lines joined again.  A null or empty text is one empty line.  A null id is
    below every other; where no holder has an id, all keep the line.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    lowest = -(1 << 63)

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(lowest).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(1)):
                _, _, bounds, lines, chars = split_lines(chunk)
                owner = np.repeat(np.arange(len(chunk)), np.diff(bounds))[chars >= min_chars]
                lines = lines[chars >= min_chars]
                order = np.lexsort((owner, lines))
                lines, owner = lines[order], owner[order]
                once = np.ones(len(lines), bool)
                once[1:] = (lines[1:] != lines[:-1]) | (owner[1:] != owner[:-1])
                lines, owner = lines[once], ids[chunk.first:][owner[once]]
                if len(lines):  # add up what this chunk knows before the shuffle
                    at = np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]]))
                    yield pa.RecordBatch.from_pydict({"line": lines[at].view(np.int64), "docs": np.diff(at, append=len(lines)),
                                                      "keeper": np.maximum.reduceat(owner, at)})

    often = save(docs.mapInArrow(list_lines, "line long, docs long, keeper long").groupBy("line")
                 .agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")).where(F.col("docs") >= min_docs), "often-lines")
    shards = often.count() // SHARD_LINES + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        import pickle

        index = LineShard(rows["line"].to_numpy().view(np.uint64), np.minimum(rows["docs"].to_numpy(), 2**32 - 1).astype(np.uint32),
                          rows["keeper"].to_numpy())
        return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "index": [pickle.dumps(index)]})

    built = save(often.withColumn("shard", F.pmod(F.shiftrightunsigned("line", 32), F.lit(shards)).cast("int"))
                 .groupBy("shard").applyInPandas(build, "shard int, index binary"), "line-shards")

    def finder(first: int):
        """Looks up lines in the shards from `first` on, as many as are broadcast at once."""
        some = built.where(F.col("shard").between(first, first + SHARDS_AT_ONCE - 1)).collect()
        shared = docs.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["index"]) for r in some})
        loaded: dict[int, LineShard] = {}

        def dropped(lines: np.ndarray, chars: np.ndarray, ids: np.ndarray) -> np.ndarray:
            import pickle

            if not loaded:
                loaded.update((k, pickle.loads(v)) for k, v in shared.value.items())
            out = np.zeros(len(lines), bool)
            long = np.flatnonzero(chars >= min_chars)
            shard = ((lines[long] >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
            for k, index in loaded.items():
                own = long[shard == k]
                place = index.find(lines[own])
                own, place = own[place >= 0], place[place >= 0]
                out[own] = index.keepers[place] != ids[own]
            return out
        return dropped

    def mark(find):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).fill_null(lowest).to_numpy(zero_copy_only=False)
                for chunk in text_chunks(batch.column(1)):
                    _, _, bounds, lines, chars = split_lines(chunk)
                    gone = find(lines, chars, np.repeat(ids[chunk.first:chunk.first + len(chunk)], np.diff(bounds)))
                    rows = [(i, np.flatnonzero(gone[bounds[i]:bounds[i + 1]])) for i in range(len(chunk))]
                    rows = [(i + chunk.first, at) for i, at in rows if len(at)]
                    take = pa.array([i for i, _ in rows], pa.int64())
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(2).take(take),
                                                      pa.array([at for _, at in rows], pa.list_(pa.int64()))], ["id", "tie", "gone"])
        return run

    def finish(find):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).fill_null(lowest).to_numpy(zero_copy_only=False)
                for chunk in text_chunks(batch.column(1)):
                    starts, ends, bounds, lines, chars = split_lines(chunk)
                    gone = find(lines, chars, np.repeat(ids[chunk.first:chunk.first + len(chunk)], np.diff(bounds)))
                    for i, before in enumerate(batch.column(2).slice(chunk.first, len(chunk)).to_pylist()):
                        gone[bounds[i] + np.array(before or [], np.int64)] = True
                    drops = np.add.reduceat(gone, bounds[:-1], dtype=np.int64)
                    blob, texts = chunk.data.tobytes(), []
                    for i in range(len(chunk)):
                        if drops[i]:
                            keep = bounds[i] + np.flatnonzero(~gone[bounds[i]:bounds[i + 1]])
                            texts.append(b"\n".join([blob[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]))
                        else:
                            texts.append(blob[chunk.bounds[i]:chunk.bounds[i + 1]])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(bounds)),
                                                      pa.array(drops), pa.array(texts, pa.binary()).cast(pa.string())],
                                                     ["doc_id", "n_lines", "n_dropped", "text"])
        return run

    # All shards usually fit one broadcast.  Beyond that, each further pass notes its drops by row.
    firsts = range(0, shards, SHARDS_AT_ONCE)
    tied = docs.withColumn("tie", F.xxhash64("text"))
    marked = [tied.mapInArrow(mark(finder(first)), "id long, tie long, gone array<long>") for first in firsts[:-1]]
    rows = docs.withColumn("gone", F.lit(None).cast("array<long>"))
    if marked:
        notes = marked[0]
        for more in marked[1:]:
            notes = notes.union(more)
        notes = (notes.distinct().groupBy("id", "tie").agg(F.flatten(F.collect_list("gone")).alias("gone"))
                 .withColumnsRenamed({"id": "of", "tie": "of_tie"}))
        rows = tied.join(notes, (F.col("tie") == F.col("of_tie")) & F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "gone")
    return rows.mapInArrow(finish(finder(firsts[-1])), "doc_id long, n_lines long, n_dropped long, text string")
