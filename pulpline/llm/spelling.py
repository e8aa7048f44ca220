"""How probable words are as sequences of subword pieces, over all ways to split them.

The pieces come from a public tokenizer file.  A word begins with an opening
piece (one with a word mark), goes on with inner pieces and ends with a stop.
All splits of a word form a lattice of byte positions joined by pieces; a
forward pass over it adds up the probabilities of all paths.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from pulpline.llm.pieces import HashIndex
from pulpline.llm.textarrays import running_hash, span_hash

WORD_MARK = "▁"
#: Weight of the file's scores, in pieces, against what is counted in the corpus.
PRIOR = 100.0


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings in a row, and string i as bounds[i]:bounds[i + 1]."""
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


class PieceTable:
    """Looks up pieces by hash, for one length at a time."""

    def __init__(self, texts: list[bytes], numbers: np.ndarray):
        data, bounds = joined(texts)
        self.lengths = np.unique(np.diff(bounds)).tolist()
        self.index = HashIndex()
        self.index.add(span_hash(running_hash(data), bounds[:-1], bounds[1:]), numbers.astype(np.int32))


@dataclass
class Lattice:
    """Pieces that fit into words, as arcs between byte positions.

    Each word has a node before every byte and one at its end.  An arc from
    node -1 is an opening piece.  `step` is the arc's end, counted in its word.
    """
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    step: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class Spelling:
    """Log probabilities of pieces: opening ones add up to 1, inner ones and the stop (last) as well.

    The empty opening piece is a word mark alone, after which inner pieces spell the whole word.
    """
    texts: list[bytes]
    opening: np.ndarray
    logs: np.ndarray

    def __post_init__(self):
        full = np.array([len(t) > 0 for t in self.texts])
        self.tables = [PieceTable([self.texts[i] for i in np.flatnonzero(some)], np.flatnonzero(some))
                       for some in (self.opening[:-1] & full, ~self.opening[:-1] & full)]
        self.mark = self.texts.index(b"")

    def __getstate__(self):
        return self.texts, self.opening, self.logs

    def __setstate__(self, state):
        self.texts, self.opening, self.logs = state
        self.__post_init__()

    def lattice(self, data: np.ndarray, bounds: np.ndarray) -> Lattice:
        sizes = np.diff(bounds)
        word = np.repeat(np.arange(len(sizes)), sizes)
        left = bounds[1:][word] - np.arange(len(data))
        sums = running_hash(data)
        arcs = []
        for table, places in zip(self.tables, (bounds[:-1], np.arange(len(data)))):
            for length in table.lengths:
                places = places[left[places] >= length]
                if not len(places):
                    break
                piece = table.index.find(span_hash(sums, places, places + length))
                hit = piece >= 0
                at = places[hit]
                source = np.full(len(at), -1) if table is self.tables[0] else at + word[at]
                arcs.append((source, at + word[at] + length, piece[hit], at + length - bounds[:-1][word[at]]))
        source, target, piece, step = (np.concatenate(x) for x in zip(*arcs))
        order = np.lexsort((target, step))
        count = np.arange(len(sizes))
        return Lattice(source[order], target[order], piece[order], step[order], bounds[:-1] + count, bounds[1:] + count)

    def forward(self, paths: Lattice) -> np.ndarray:
        """Log probability of all paths from a word's begin to each node; 0 for node -1."""
        alpha = np.full(int(paths.ends[-1]) + 2, -np.inf)
        alpha[paths.starts], alpha[-1] = self.logs[self.mark], 0.0
        weight = self.logs[paths.piece]
        cuts = np.flatnonzero(np.diff(paths.step, prepend=0, append=0))
        for lo, hi in zip(cuts, cuts[1:]):
            target = paths.target[lo:hi]
            first = np.flatnonzero(np.diff(target, prepend=-1))
            alpha[target[first]] = np.logaddexp.reduceat(alpha[paths.source[lo:hi]] + weight[lo:hi], first)
        return alpha

    def log_probability(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability, over all of its splits."""
        if len(bounds) < 2:
            return np.zeros(0)
        paths = self.lattice(data, bounds)
        return self.forward(paths)[paths.ends] + self.logs[-1]

    def expected(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How often each piece, and the stop, is used in the words on average over their splits."""
        if len(bounds) < 2:
            return np.zeros(len(self.logs))
        paths = self.lattice(data, bounds)
        alpha = self.forward(paths)
        total = alpha[paths.ends] + self.logs[-1]
        beta = np.full(len(alpha), -np.inf)
        beta[paths.ends] = self.logs[-1]
        # From the last nodes back: arcs that leave the same node are neighbours.
        inner = np.flatnonzero(paths.source >= 0)
        word = np.searchsorted(paths.starts, paths.source[inner], "right") - 1
        begin = paths.source[inner] - paths.starts[word]
        order = np.lexsort((paths.source[inner], -begin))
        inner, begin = inner[order], begin[order]
        cuts = np.flatnonzero(np.diff(begin, prepend=-1, append=-1))
        for lo, hi in zip(cuts, cuts[1:]):
            arcs = inner[lo:hi]
            source = paths.source[arcs]
            first = np.flatnonzero(np.diff(source, prepend=-1))
            beta[source[first]] = np.logaddexp.reduceat(self.logs[paths.piece[arcs]] + beta[paths.target[arcs]], first)
        word = np.searchsorted(paths.starts, paths.target, "right") - 1
        share = np.exp(alpha[paths.source] + self.logs[paths.piece] + beta[paths.target] - total[word])
        out = np.bincount(paths.piece, share, len(self.logs))
        out[self.mark] = np.exp(alpha[paths.starts] + beta[paths.starts] - total).sum()
        out[-1] = len(total)
        return out

    def counted(self, uses: np.ndarray) -> Spelling:
        """Probabilities in proportion to `uses`, with the present ones as a weak prior."""
        weights = uses + PRIOR * np.exp(self.logs)
        sums = np.where(self.opening, weights[self.opening].sum(), weights[~self.opening].sum())
        return replace(self, logs=np.log(weights / sums))


def spelling(texts: list[bytes], opening: list[bool], weights: list[float]) -> Spelling:
    """Pieces with relative weights; the stop gets the mean share of a third of all inner pieces used."""
    marks, shares = np.array([*opening, False]), np.array([*weights, 0.0])
    shares[-1] = shares[~marks].sum() / 2
    sums = np.where(marks, shares[marks].sum(), shares[~marks].sum())
    return Spelling(texts, marks, np.log(shares / sums))


def read_vocabulary(path: str) -> Spelling:
    """Pieces of a sentencepiece file, weighted by its scores.

    The scores of such a file fall from 0 with the rank of a piece; the weight
    is one by the rank, as word frequencies go.  Pieces with A-Z are left out,
    as words are lower-cased, and every single byte is an inner piece, so any
    word can be spelled.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    scores = {(bytes([b]), False): float(-file.get_piece_size()) for b in range(256)}
    scores[b"", True] = 0.0
    for i in range(file.get_piece_size()):
        piece = file.id_to_piece(i)
        text = piece.removeprefix(WORD_MARK)
        if file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or WORD_MARK in text or text.lower() != text:
            continue
        key = text.encode(), piece != text
        scores[key] = max(scores.get(key, -np.inf), file.get_score(i))
    return spelling([t for t, _ in scores], [o for _, o in scores], [1 / (2 - s) for s in scores.values()])
