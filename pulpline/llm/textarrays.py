"""Whole Arrow text columns as NumPy arrays: bytes, words and span hashes.

Texts stay UTF-8 bytes.  A column is cut into chunks of bounded size (one text
is never divided), and every helper works on all bytes of a chunk at once, so
no Python object is made per word.  A span's hash is a polynomial over its
bytes, read off running sums, which makes any number of overlapping spans cost
the same as one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; about 60 times as much memory is in use.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def is_blank(data: np.ndarray) -> np.ndarray:
    """Which bytes are 0x20 or 0x09 to 0x0D; these part words."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned to a-z."""
    return data + np.uint8(32) * (data - np.uint8(65) < 26)


@dataclass
class Chunk:
    """Consecutive texts: `data` holds their bytes, text i is data[bounds[i]:bounds[i + 1]]."""
    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's texts in chunks of at most `limit` bytes or one text; a null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), n)
        yield Chunk(first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the base, or of its inverse modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hash` reads the hash of any span of `values`."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power("up", len(values)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal spans have equal hashes."""
    raw = (sums[ends] - sums[starts]) * _power("down", len(sums))[starts]
    return mix(raw ^ ((ends - starts).astype(np.uint64) << np.uint64(40)))


@dataclass
class Words:
    """Words of a chunk: byte spans, hashes, and text i's words as bounds[i]:bounds[i + 1]."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(chunk: Chunk, marks: bool = True) -> Words:
    """Runs of bytes other than blanks, lower-cased in A-Z, of every text of the chunk.

    Without `marks`, ASCII punctuation and control characters part words too.
    """
    data = chunk.data
    inside = np.zeros(len(data) + 2, bool)
    if marks:
        inside[1:-1] = ~is_blank(data)
    else:
        inside[1:-1] = (data >= 0x80) | ((data | np.uint8(32)) - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = chunk.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges + 1]
    stops[edges - 1] |= inside[edges]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    hashes = span_hash(running_hash(lower(data)), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, chunk.bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and where each text's runs begin.

    A text with fewer words, but at least one, has one run: all its words.
    """
    n = len(found.hashes)
    counts = np.diff(found.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    starts = found.bounds[:-1][owner] + np.arange(bounds[-1]) - bounds[:-1][owner]
    ends = np.minimum(starts + size, found.bounds[1:][owner])
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        at = starts + k
        inside = at < ends
        word = found.hashes[np.minimum(at, n - 1)] if n else total
        total = np.where(inside, mix(total * np.uint64(_BASE) + word), total)
    return total, bounds
