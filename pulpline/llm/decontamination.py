"""Documents that contain test items, also in pieces and in another order.

Greedy string tiling covers an item with the longest passages that it shares
with a document, each word used once, until no shared passage is left.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.llm.pieces import HashIndex
from pulpline.llm.textarrays import running_hash, shingles, span_hash, text_chunks, words

#: Bytes of item texts that one pass over the documents looks for.
PASS_BYTES = 16 << 20


class ItemIndex:
    """Places of all runs of `size` words in the items, found by the runs' hashes.

    An item with fewer words has one run, all its words; `sizes` lists the
    lengths of run that occur.
    """

    def __init__(self, ids: list, texts: list[str], size: int):
        none = np.zeros(0, np.int64)
        runs, hashes, items, places, lengths = [none.astype(np.uint64)], [none.astype(np.uint64)], [none], [none], [none]
        n_words = 0
        for chunk in text_chunks(pa.array(texts, pa.string())):
            found = words(chunk, marks=False)
            keys, bounds = shingles(found, size)
            owner = np.repeat(np.arange(len(chunk)), np.diff(bounds))
            runs.append(keys)
            hashes.append(found.hashes)
            items.append(chunk.first + owner)
            places.append(n_words + found.bounds[owner] + np.arange(len(keys)) - bounds[owner])
            lengths.append(np.diff(found.bounds))
            n_words += len(found.hashes)
        runs, items, places = np.concatenate(runs), np.concatenate(items), np.concatenate(places)
        order = np.argsort(runs, kind="stable")
        self.ids, self.items, self.places = ids, items[order], places[order]
        self.lengths, self.sums = np.concatenate(lengths), running_hash(np.concatenate(hashes))
        self.sizes = np.unique(np.minimum(self.lengths[self.lengths > 0], size)).tolist()
        keys, self.first, self.count = np.unique(runs[order], return_index=True, return_counts=True)
        self.table = HashIndex()
        self.table.add(keys, np.arange(len(keys), dtype=np.int32))

    def candidates(self, shared: np.ndarray, size: int, coverage: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Items of which the distinct `shared` runs touch enough words: item, places of these runs, and which run each is."""
        count = self.count[shared]
        at = np.repeat(self.first[shared] - np.cumsum(count) + count, count) + np.arange(count.sum())
        order = np.argsort(self.places[at])
        at, run = at[order], np.repeat(shared, count)[order]
        places, items = self.places[at], self.items[at]
        cuts = np.flatnonzero(np.diff(items, prepend=-1))
        touched = np.add.reduceat(np.minimum(np.diff(places, append=places[-1] + size), size), cuts)
        ends = np.append(cuts[1:], len(items))
        for k in np.flatnonzero(touched >= coverage * self.lengths[items[cuts]]).tolist():
            own = slice(cuts[k], ends[k])
            yield int(items[cuts[k]]), places[own], run[own]


def _unbroken(at: np.ndarray) -> np.ndarray:
    """For each of the ascending places, how many follow one another from it on."""
    last = np.flatnonzero(np.diff(at, append=-1) != 1)
    return last[np.searchsorted(last, np.arange(len(at)))] - np.arange(len(at)) + 1


def _outside(at: np.ndarray, tiles_at: list[int], length: int, size: int) -> np.ndarray:
    """The places whose runs of `size` words touch none of the new tiles."""
    starts = np.sort(np.asarray(tiles_at))
    before = np.searchsorted(starts, at + size) - 1  # the last tile that begins before the run ends
    return at[(before < 0) | (starts[before] + length <= at)]


def tiles(doc_sums: np.ndarray, doc_at: np.ndarray, item_sums: np.ndarray, item_at: np.ndarray,
          size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of the words at which shared runs of `size` words begin (both ascending).

    Hashes of all spans of one length are read off the running sums, the longest
    length with a common span is found by halving, and its spans are marked.
    Marked words are used up.  Memory grows with the words, not with the pairs
    of equal ones.

    Returns (document word, item word, words) of each tile, longest first; of
    equal ones the first in the item, then in the document.
    """
    out = []
    while len(doc_at) and len(item_at):
        doc_room, item_room = _unbroken(doc_at) + size - 1, _unbroken(item_at) + size - 1

        def spans(length: int) -> tuple[np.ndarray, ...]:
            d, i = doc_at[doc_room >= length], item_at[item_room >= length]
            return d, span_hash(doc_sums, d, d + length), i, span_hash(item_sums, i, i + length)

        low, high = size - 1, int(min(doc_room.max(), item_room.max()))
        length = high  # whole copies are found at once
        while low < high:
            _, in_doc, _, in_item = spans(length)
            if np.isin(in_item, in_doc).any():
                low = length
            else:
                high = length - 1
            length = (low + high + 1) // 2
        if low < size:
            break
        d, in_doc, i, in_item = spans(low)
        order = np.argsort(in_doc, kind="stable")
        d, in_doc = d[order], in_doc[order]
        begin, end = np.searchsorted(in_doc, in_item), np.searchsorted(in_doc, in_item, "right")
        common = np.flatnonzero(begin < end)
        new, used, free_from, item_end = [], [], {}, 0
        for place, lo, hi in zip(i[common].tolist(), begin[common].tolist(), end[common].tolist()):
            if place < item_end:
                continue
            at = free_from.get(lo, lo)
            while at < hi:
                k = bisect.bisect_left(used, int(d[at]) + low) - 1
                if k < 0 or used[k] + low <= d[at]:
                    break
                at += int(np.searchsorted(d[at:hi], used[k] + low))
            free_from[lo] = at
            if at < hi:
                bisect.insort(used, int(d[at]))
                new.append((int(d[at]), place, low))
                item_end = place + low
        out += new
        doc_at = _outside(doc_at, used, low, size)
        item_at = _outside(item_at, [i for _, i, _ in new], low, size)
    return out


def _one_case(text: Column) -> Column:
    """Text in which upper- and lower-cased copies are equal, in all letters; upper case last, as ß has the capitals SS."""
    return F.upper(F.lower(text.cast("string")))


def contaminated(docs: DataFrame, items: DataFrame, size: int = 5, coverage: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a test item at least `coverage` of whose words lie in shared tiles.

    Tiles have `size` words or more; case, blanks and ASCII punctuation do
    not matter.  Returns doc_id, text_key (a hash of the document's text),
    item_id, coverage, n_tiles and longest (words).  Null and empty texts match
    nothing; an item with fewer words than `size` matches where all its words
    stand in a row.  Repeated rows and items are reported each time.

    The items are searched for in passes of bounded size, whatever their number.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("id"), _one_case(F.col(item_text_col)).alias("text"))
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    docs = docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), _one_case(F.col(text_col)))

    def matches(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index: ItemIndex = shared.value
            for batch in batches:
                rows = []
                for chunk in text_chunks(batch.column(2)):
                    found = words(chunk, marks=False)
                    sums = running_hash(found.hashes)
                    for run_words in index.sizes:
                        runs, bounds = shingles(found, run_words)
                        entry = index.table.find(runs)
                        hits = np.flatnonzero(entry >= 0)
                        owner = np.searchsorted(bounds, hits, "right") - 1
                        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                        for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(hits)]):
                            row, some = int(owner[lo]), entry[hits[lo:hi]]
                            doc_at = hits[lo:hi] - bounds[row] + found.bounds[row]
                            for item, item_at, shared_runs in index.candidates(np.unique(some), run_words, coverage):
                                tiled = tiles(sums, doc_at[np.isin(some, shared_runs)], index.sums, item_at, run_words)
                                share = sum(n for _, _, n in tiled) / int(index.lengths[item])
                                if tiled and share >= coverage:
                                    rows.append((chunk.first + row, index.ids[item], share, len(tiled), tiled[0][2]))
                at, ids, share, n, longest = zip(*rows) if rows else ([],) * 5
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(ids, pa.string()), pa.array(share, pa.float64()),
                     pa.array(n, pa.int32()), pa.array(longest, pa.int32())],
                    ["doc_id", "text_key", "item_id", "coverage", "n_tiles", "longest"])
        return run

    out = None
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in some], [r[1] for r in some], size))
        found = docs.mapInArrow(matches(shared), "doc_id long, text_key long, item_id string, coverage double, n_tiles int, longest int")
        out = found if out is None else out.union(found)
    return out


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` without the rows that `contaminated` reports (its options apply)."""
    found = contaminated(docs, items, id_col=id_col, text_col=text_col, **options)
    found = found.select(F.struct(F.col("doc_id").alias("id"), "text_key").alias("_found")).distinct()
    key = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"))
    return docs.join(found, key.eqNullSafe(found["_found"]), "left_anti")
