"""Exact token ids and counts of whole texts, encoding each distinct piece once.

A tokenizer first parts a text into pieces that it then encodes one by one.
Texts are cut here only where every supported tokenizer parts them: around
blanks, and between an ASCII letter and a punctuation mark.  So the tokens of
a text are those of its pieces in a row, and a piece met before is looked up by
its hash instead of being encoded again.  The few texts where a cut could
matter (special strings, other Unicode blanks before a blank) go to the
tokenizer whole.
"""

from __future__ import annotations

import numpy as np

from pulpline.llm.textarrays import Chunk, is_blank, running_hash, span_hash

#: Distinct pieces a worker remembers before it starts anew.
REMEMBERED = 3_000_000


class HashIndex:
    """Open-addressing table from 64-bit hashes to int32 values, looked up by whole arrays."""

    def __init__(self, slots: int = 1 << 16):
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.zeros(slots, np.int32)
        self.count = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Values of the hashes, -1 where one is absent."""
        mask = np.uint64(len(self.keys) - 1)
        at = (hashes & mask).astype(np.int64)
        held = self.keys[at]
        out = np.where(held == hashes, self.values[at], -1)
        left = np.flatnonzero((held != hashes) & (held != 0))
        at = at[left]
        while len(left):
            at = (at + 1) & int(mask)
            held = self.keys[at]
            hit = held == hashes[left]
            out[left[hit]] = self.values[at[hit]]
            on = ~hit & (held != 0)
            left, at = left[on], at[on]
        return out

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Store hashes that are distinct and absent."""
        if 2 * (self.count + len(hashes)) > len(self.keys):
            old, held = self.keys != 0, self
            slots = len(self.keys)
            while slots < 4 * (self.count + len(hashes)):
                slots *= 2
            keys, kept = held.keys[old], held.values[old]
            self.__init__(slots)
            self._place(keys, kept)
        self._place(hashes, values)

    def _place(self, hashes: np.ndarray, values: np.ndarray) -> None:
        self.count += len(hashes)
        mask = len(self.keys) - 1
        at = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            won = self.keys[at] == hashes
            self.values[at[won]] = values[won]
            hashes, values, at = hashes[~won], values[~won], (at[~won] + 1) & mask


def cut(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces of a chunk, ended by its length, and each text's pieces as bounds."""
    data = chunk.data
    at = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        blank = is_blank(data)
        opens = ~blank[:-1] & blank[1:]
        closes = blank[:-1] & ~blank[1:]
        inner = chunk.bounds[(chunk.bounds > 0) & (chunk.bounds < len(data))]
        closes[inner - 1] = False  # blanks that end a text stay together
        letter = (data | np.uint8(32)) - np.uint8(97) < 26
        mark = (data - np.uint8(33) < 94) & ~letter & (data - np.uint8(48) >= 10) & (data != ord("'"))
        at[1:-1] |= opens | (closes & (data[:-1] != 0x20)) | (letter[:-1] & mark[1:])
        at[:-2] |= closes
    at[chunk.bounds] = True
    starts = np.flatnonzero(at)
    return starts, np.searchsorted(starts, chunk.bounds)


class PieceEncoder:
    """Encodes chunks of texts with the tokenizer in the file `path`."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A text between pieces whose single token shows where one piece ends.
        self.between, self.mark = next(
            ((text, ids[0]) for text in ("\n", " \x01 ") if len(ids := self._ids([text])[0]) == 1
             and self._ids([f"a{text}a"])[0].count(ids[0]) == 1), (None, -1))
        self.frequent = HashIndex()
        self._forget()

    def prefer(self, frequent: tuple[np.ndarray, np.ndarray]) -> None:
        """Hashes and token counts of common pieces, tried first by `count`."""
        self.frequent = HashIndex()
        self.frequent.add(*frequent)

    def lengths(self, pieces: list[bytes]) -> np.ndarray:
        """Token counts of single pieces."""
        return self._single(pieces)[1]

    def _forget(self) -> None:
        self.index = HashIndex()
        self.begins = np.zeros(1, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces in a row and how many each has, from long texts with a mark between pieces."""
        between = self.between.encode()
        texts = [between.join(pieces[lo:lo + 500]).decode() for lo in range(0, len(pieces), 500)]
        ids = np.array([i for found in self._ids(texts) for i in (*found, self.mark)], np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) != len(pieces):
            return self._single(pieces)
        return ids[ids != self.mark], np.diff(ends, prepend=-1) - 1

    def _single(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self._ids([p.decode() for p in pieces])
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode and remember new pieces."""
        hashes, at = np.unique(hashes, return_index=True)
        starts, ends, blob = starts[at], ends[at], data.tobytes()
        last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
        alone = is_blank(last) | (last == 0x85) | (last == 0xA0) & (before == 0xC2) | np.isin(before, (0x80, 0x81, 0x9A))
        if self.between is None or (self.between.strip(" ").encode() in blob and self.between != "\n"):
            alone[:] = True
        for some, encode in ((~alone, self._joined), (alone, self._single)):
            pieces = [blob[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist())]
            if pieces:
                self._remember(hashes[some], *encode(pieces))

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        first, base = len(self.begins) - 1, int(self.begins[-1])
        while base + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[base:base + len(ids)] = ids
        self.begins = np.concatenate([self.begins, base + np.cumsum(counts)])
        self.index.add(hashes, np.arange(first, first + len(hashes), dtype=np.int32))

    def _whole(self, chunk: Chunk) -> dict[int, np.ndarray]:
        """Ids of the texts that must not be cut."""
        data, found = chunk.data, []
        blob = data.tobytes() if self.special else b""
        for text in self.special:
            at = blob.find(text)
            while at >= 0:
                found.append(at)
                at = blob.find(text, at + 1)
        # C2 85, C2 A0, E1 9A 80, E2 80 80-AF, E2 81 9F, E3 80 80 next to a blank.
        at = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) < 3))
        if len(at):
            near = np.concatenate([data, np.zeros(3, np.uint8)])
            a, b, c = near[at], near[at + 1], near[at + 2]
            wide = (((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | ((a == 0xE1) & (b == 0x9A) & (c == 0x80))
                    | ((a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)))
                    | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80)))
            wide &= is_blank(near[at - 1]) & (at > 0) | is_blank(near[at + np.where(a == 0xC2, 2, 3)])
            found += at[wide].tolist()
        rows = np.unique(np.searchsorted(chunk.bounds, found, "right") - 1).tolist() if found else []
        return {i: np.array(self._ids([data[chunk.bounds[i]:chunk.bounds[i + 1]].tobytes().decode()])[0], np.uint32)
                for i in rows}

    def _known(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Entries of the pieces; new ones are encoded first."""
        entry = self.index.find(hashes)
        new = entry < 0
        if new.any():
            self._learn(data, starts[new], ends[new], hashes[new])
            entry[new] = self.index.find(hashes[new])
        return entry

    def _cut(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if self.index.count > REMEMBERED:
            self._forget()
        starts, bounds = cut(chunk)
        return starts[:-1], starts[1:], span_hash(running_hash(chunk.data), starts[:-1], starts[1:]), bounds

    def count(self, chunk: Chunk) -> np.ndarray:
        """Tokens of each text."""
        starts, ends, hashes, bounds = self._cut(chunk)
        counts = self.frequent.find(hashes).astype(np.int64)
        rare = np.flatnonzero(counts < 0)
        entry = self._known(chunk.data, starts[rare], ends[rare], hashes[rare])
        counts[rare] = self.begins[entry + 1] - self.begins[entry]
        sums = np.concatenate([[0], np.cumsum(counts)])
        out = sums[bounds[1:]] - sums[bounds[:-1]]
        for i, ids in self._whole(chunk).items():
            out[i] = len(ids)
        return out

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and text i's ids as bounds[i]:bounds[i + 1]."""
        starts, ends, hashes, bounds = self._cut(chunk)
        entry = self._known(chunk.data, starts, ends, hashes)
        begins = self.begins[entry]
        sums = np.concatenate([[0], np.cumsum(self.begins[entry + 1] - begins)])
        ids = self.ids[np.repeat(begins - sums[:-1], np.diff(sums)) + np.arange(sums[-1])]
        cuts = sums[bounds]
        whole = self._whole(chunk)
        if whole:
            parts = [whole.get(i, ids[cuts[i]:cuts[i + 1]]) for i in range(len(chunk))]
            cuts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            ids = np.concatenate(parts)
        return ids, cuts


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; what it has learned serves later tasks too."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
