"""Toxicity scores from a small recurrent network over words and characters.

A word enters as its own embedding, if the training texts held it often
enough, beside the mean embedding of its character triples.  A bidirectional
gated recurrent network reads windows of words, attention pools each window,
and a text scores as its most toxic window.  Windows overlap by half and cover
every text as a whole.  Training, gradients included, is plain NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pulpline.llm.pieces import HashIndex
from pulpline.llm.storage import save
from pulpline.llm.textarrays import Chunk, Words, lower, text_chunks, words

WINDOW = 24
WORD_DIMS = CHAR_DIMS = HIDDEN = 8
TRIPLES = 4096
#: Training texts of each label, and the longest text among them in bytes.
SAMPLE_TEXTS = {1: 800, 0: 1600}
SAMPLE_BYTES = 20_000
#: Score from which a text is called toxic.
TOXIC_FROM = 0.3
#: Distinct words whose input a worker remembers before it starts anew.
REMEMBERED = 800_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows (-1 beyond a short text), and the text of each window.

    Every text has a window, an empty one a window without words.
    """
    counts = np.diff(found.bounds)
    each = np.maximum(-(-(counts - WINDOW) // (WINDOW // 2)), 0) + 1
    row = np.repeat(np.arange(len(counts)), each)
    number = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    start = np.minimum(number * (WINDOW // 2), np.maximum(counts[row] - WINDOW, 0))
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < counts[row][:, None], at + found.bounds[:-1][row][:, None], -1), row


def triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the character triples of words, a blank at both ends, and how many each word has."""
    size = ends - starts
    at = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
    first, last = np.zeros(len(at), bool), np.zeros(len(at), bool)
    first[np.cumsum(size) - size] = last[np.cumsum(size) - 1] = True
    mid = data[at].astype(np.uint32)
    before = np.where(first, 32, data[np.maximum(at - 1, 0)])
    after = np.where(last, 32, data[np.minimum(at + 1, len(data) - 1)])
    code = (before.astype(np.uint32) * 65599 + mid) * 65599 + after
    return ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64) % TRIPLES, size


class Network:
    """Parameters `p`, known words, and the calibration of a text's highest output."""

    def __init__(self, known: np.ndarray, start: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        near = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        width = WORD_DIMS + CHAR_DIMS
        self.known = known
        self.p = {"word": 0.1 * near(len(known) + 1, WORD_DIMS) * np.sqrt(len(known) + 1).astype(np.float32), "char": 6 * near(TRIPLES, CHAR_DIMS),
                  "A": near(2 * HIDDEN, HIDDEN), "v": near(HIDDEN, 1), "w": near(2 * HIDDEN, 1), "b": np.zeros(1, np.float32)}
        self.p["word"][0] = 0
        self.p["word"][1:, 0] = start
        for side in ("f", "r"):
            self.p |= {f"W{side}": near(width, 3 * HIDDEN), f"U{side}": near(HIDDEN, 3 * HIDDEN), f"b{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def embed(self, word: np.ndarray, codes: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Inputs of words given as numbers of known words (0: none) and character triples."""
        if not len(word):
            return np.zeros((0, WORD_DIMS + CHAR_DIMS), np.float32)
        chars = np.add.reduceat(self.p["char"][codes], np.cumsum(size) - size) / size[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][word], chars], axis=1)

    def forward(self, x: np.ndarray, filled: np.ndarray, keep: bool = False):
        """Output of each window from its inputs [window, word, input]; with `keep` all that `backward` needs."""
        n, p = len(x), self.p
        states, steps = np.empty((n, WINDOW, 2 * HIDDEN), np.float32), {"f": [], "r": []}
        for side, order in (("f", range(WINDOW)), ("r", range(WINDOW - 1, -1, -1))):
            gates = (x.reshape(-1, x.shape[2]) @ p[f"W{side}"] + p[f"b{side}"]).reshape(n, WINDOW, -1)
            h = np.zeros((n, HIDDEN), np.float32)
            for t in order:
                u = h @ p[f"U{side}"]
                zr = _sigmoid(gates[:, t, :2 * HIDDEN] + u[:, :2 * HIDDEN])
                z, r, q = zr[:, :HIDDEN], zr[:, HIDDEN:], u[:, 2 * HIDDEN:]
                new = np.tanh(gates[:, t, 2 * HIDDEN:] + r * q)
                if keep:
                    steps[side].append((t, h, z, r, q, new))
                h = new + z * (h - new)
                states[:, t, (0 if side == "f" else HIDDEN):(HIDDEN if side == "f" else 2 * HIDDEN)] = h
        hidden = np.tanh(states @ p["A"])
        energy = np.where(filled, (hidden @ p["v"])[:, :, 0], -1e9)
        weight = np.exp(energy - energy.max(axis=1, keepdims=True)) * filled
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nth->nh", weight, states)
        out = (pooled @ p["w"])[:, 0] + p["b"]
        return (out, (x, states, steps, hidden, weight, pooled)) if keep else out

    def backward(self, error: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the parameters and of the inputs from those of the outputs."""
        x, states, steps, hidden, weight, pooled = kept
        p, g = self.p, {"w": pooled.T @ error[:, None], "b": error.sum(keepdims=True)}
        into = error[:, None] * p["w"][:, 0]
        share = np.einsum("nth,nh->nt", states, into)
        energy = weight * (share - (weight * share).sum(axis=1, keepdims=True))
        g["v"] = np.einsum("nth,nt->h", hidden, energy)[:, None]
        inner = energy[:, :, None] * p["v"][:, 0] * (1 - hidden ** 2)
        g["A"] = np.einsum("nti,ntj->ij", states, inner)
        above = weight[:, :, None] * into[:, None] + inner @ p["A"].T
        back = np.zeros_like(x)
        for k, side in enumerate(("f", "r")):
            g[f"U{side}"] = np.zeros_like(p[f"U{side}"])
            gates = np.zeros((len(x), WINDOW, 3 * HIDDEN), np.float32)
            dh = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, z, r, q, new in reversed(steps[side]):
                dh = dh + above[:, t, k * HIDDEN:(k + 1) * HIDDEN]
                dz = dh * (h - new) * z * (1 - z)
                dn = dh * (1 - z) * (1 - new ** 2)
                dr = dn * q * r * (1 - r)
                gates[:, t] = np.concatenate([dz, dr, dn], axis=1)
                du = np.concatenate([dz, dr, dn * r], axis=1)
                g[f"U{side}"] += h.T @ du
                dh = dh * z + du @ p[f"U{side}"].T
            flat = gates.reshape(-1, 3 * HIDDEN)
            g[f"W{side}"], g[f"b{side}"] = x.reshape(-1, x.shape[2]).T @ flat, flat.sum(axis=0)
            back += (flat @ p[f"W{side}"].T).reshape(x.shape)
        return g, back


def untrained(seed: int = 0) -> Network:
    """A network that has learned nothing and so holds no text for toxic: every score is 0."""
    net = Network(np.zeros(0, np.uint64), np.zeros(0, np.float32), seed)
    net.scale, net.shift = 0.0, -np.inf
    return net


class Texts:
    """Training texts as distinct words and windows over them."""

    def __init__(self, texts: list[str], known: np.ndarray | None = None):
        hashes, codes, sizes, at, rows, base = [], [], [], [], [], 0
        for chunk in text_chunks(pa.array(texts, pa.string())):
            found, data = words(chunk, marks=False), lower(chunk.data)
            code, size = triples(data, found.starts, found.ends)
            grid, row = windows(found)
            at.append(np.where(grid >= 0, grid + base, -1))
            rows.append(chunk.first + row)
            hashes.append(found.hashes), codes.append(code), sizes.append(size)
            base += len(found.hashes)
        hashes, codes, sizes = (np.concatenate(x) for x in (hashes, codes, sizes))
        self.hashes, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        begin, self.size = (np.cumsum(sizes) - sizes)[first], sizes[first]
        self.codes = codes[np.repeat(begin - np.cumsum(self.size) + self.size, self.size) + np.arange(self.size.sum())]
        self.begin = np.cumsum(self.size) - self.size
        grid = np.concatenate(at)
        self.grid = np.where(grid >= 0, inverse[grid], -1)
        self.row = np.concatenate(rows)


def train(texts: list[str], labels: np.ndarray, base_rate: float, seed: int = 0, rounds: int = 6,
          steps: int = 70) -> Network:
    """Fit the network on whole texts whose label is that of their most toxic window.

    Every round scores all windows and learns in `steps` steps from the highest
    of each text.  A word is known if texts of one label hold it clearly oftener.  A
    quarter of the texts is kept aside to turn outputs into probabilities at
    the labels' `base_rate`.
    """
    rng = np.random.default_rng(seed)
    held = Texts(texts)
    aside = rng.random(len(labels)) < 0.25
    for label in (0, 1):  # at least one text of each label is learned from
        own = np.flatnonzero(labels == label)
        aside[own[0]] &= not aside[own].all()
    # Word embeddings start from how much oftener toxic texts hold the word.
    pairs = np.unique(np.stack([held.row.repeat(WINDOW), held.grid.ravel()])[:, held.grid.ravel() >= 0], axis=1)
    pairs = pairs[:, ~aside[pairs[0]]]
    toxic = np.bincount(pairs[1], labels[pairs[0]], len(held.hashes)) + 0.5
    other = np.bincount(pairs[1], 1 - labels[pairs[0]], len(held.hashes)) + 0.5
    n1, n0 = labels[~aside].sum() + 1, (1 - labels[~aside]).sum() + 1
    lean = (np.log(toxic / n1) - np.log(other / n0)) / np.sqrt(1 / toxic + 1 / other)
    often = np.flatnonzero((toxic + other >= 5) & (np.abs(lean) >= 2.5))
    net = Network(held.hashes[often], np.clip(lean[often], -4, 4).astype(np.float32) / 2, seed)
    word = np.zeros(len(held.hashes), np.int64)
    word[often] = np.arange(len(often)) + 1

    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0

    def outputs(some: np.ndarray) -> np.ndarray:
        inputs = np.concatenate([net.embed(word, held.codes, held.size), np.zeros((1, WORD_DIMS + CHAR_DIMS), np.float32)])
        return np.concatenate([net.forward(inputs[held.grid[part]], held.grid[part] >= 0)
                               for part in np.array_split(some, len(some) // 4096 + 1)])

    learned, tested = np.flatnonzero(~aside[held.row]), np.flatnonzero(aside[held.row])
    for epoch in range(rounds):
        # Before the first round, the words' own leaning stands in for the network.
        out = outputs(learned) if epoch else np.append(np.where(word > 0, lean, 0), 0)[held.grid[learned]].max(axis=1)
        row = held.row[learned]
        order = np.lexsort((-out, row))
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        # The top window of a toxic text, the top three of any other.
        toxic_row = labels[row[order]] == 1
        tops, others = (learned[order[(rank < n) & (toxic_row == kind)]] for n, kind in ((1, True), (3, False)))
        for _ in range(steps):
            some = np.concatenate([rng.choice(tops, 48), rng.choice(others, 96)])
            grid, target = held.grid[some], labels[held.row[some]]
            filled = grid >= 0
            own, back = np.unique(grid[filled], return_inverse=True)
            size = held.size[own]
            codes = held.codes[np.repeat(held.begin[own] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            x = np.zeros((*grid.shape, WORD_DIMS + CHAR_DIMS), np.float32)
            x[filled] = net.embed(word[own], codes, size)[back]
            found, kept = net.forward(x, filled, keep=True)
            grads, into = net.backward(((_sigmoid(found) - target) / len(some)).astype(np.float32), kept)
            each = np.zeros((len(own), into.shape[2]), np.float32)
            np.add.at(each, back, into[filled])
            grads["word"], grads["char"] = np.zeros_like(net.p["word"]), np.zeros_like(net.p["char"])
            np.add.at(grads["word"], word[own], each[:, :WORD_DIMS])
            grads["word"][0] = 0
            np.add.at(grads["char"], codes, np.repeat(each[:, WORD_DIMS:] / size[:, None], size, axis=0))
            step += 1
            for k, grad in grads.items():  # Adam
                m, v = moments[k]
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                net.p[k] -= (0.01 * (1 - 0.9 ** step) ** -1 * m / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    best = np.full(len(labels), -np.inf)
    np.maximum.at(best, held.row[tested], outputs(tested))
    net.scale, net.shift = calibrate(best[aside], labels[aside], base_rate)
    return net


def calibrate(out: np.ndarray, labels: np.ndarray, base_rate: float) -> tuple[float, float]:
    """Scale and shift that make sigmoid(scale * out + shift) the probability of label 1."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    weight = np.where(labels == 1, base_rate / labels.mean(), (1 - base_rate) / (1 - labels.mean()))
    a, b = 1.0, 0.0
    x = np.stack([out, np.ones_like(out)])
    for _ in range(50):  # Newton steps with a small pull towards scale 1
        p = _sigmoid(a * out + b)
        slope = x @ (weight * (p - labels)) + [0.5 * (a - 1), 0]
        curve = (x * (weight * p * (1 - p))) @ x.T + np.diag([0.5, 1e-3])
        move = np.linalg.solve(curve, slope)
        a, b = max(a - np.clip(move[0], -0.5, 0.5), 0.05), b - np.clip(move[1], -1, 1)
    return float(a), float(b)


class Scorer:
    """Scores chunks of texts and remembers the inputs of words it has met."""

    def __init__(self, net: Network):
        self.net, self.known = net, HashIndex()
        self.known.add(net.known, np.arange(1, len(net.known) + 1, dtype=np.int32))
        self._forget()

    def _forget(self) -> None:
        self.index, self.inputs, self.used = HashIndex(), np.zeros((1 << 14, WORD_DIMS + CHAR_DIMS), np.float32), 1

    def score(self, chunk: Chunk) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.index.count > REMEMBERED:
            self._forget()
        found = words(chunk, marks=False)
        entry = self.index.find(found.hashes)
        new = np.flatnonzero(entry < 0)
        if len(new):
            hashes, at = np.unique(found.hashes[new], return_index=True)
            at = new[at]
            while self.used + len(at) > len(self.inputs):
                self.inputs = np.concatenate([self.inputs, np.zeros_like(self.inputs)])
            self.inputs[self.used:self.used + len(at)] = self.net.embed(
                np.maximum(self.known.find(hashes), 0), *triples(lower(chunk.data), found.starts[at], found.ends[at]))
            self.index.add(hashes, np.arange(self.used, self.used + len(at), dtype=np.int32))
            self.used += len(at)
            entry[new] = self.index.find(found.hashes[new])
        grid, row = windows(found)
        entry = np.append(entry, 0)  # input 0 is all zeros
        best = np.full(len(chunk), -np.inf)
        for a in range(0, len(grid), 4096):
            some = grid[a:a + 4096]
            np.maximum.at(best, row[a:a + 4096], self.net.forward(self.inputs[entry[some]], some >= 0))
        return _sigmoid(self.net.scale * best + self.net.shift)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", seed: int = 0) -> Network:
    """Train on a bounded sample of labelled rows: `SAMPLE_TEXTS` of each label, none above `SAMPLE_BYTES`.

    Ids are drawn from `labels` first, twice as many as needed, so that only
    their texts are gathered from `docs`.  Rows without an id, a label or a word
    are left out.  Without rows of both labels there is nothing to learn, and
    the network scores every text 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1) AND id IS NOT NULL")
    counts = dict(labels.groupBy("label").count().collect())
    if len(counts) < 2:
        return untrained(seed)
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("label") == 1, min(1.0, 2 * SAMPLE_TEXTS[1] / counts[1])).otherwise(min(1.0, 2 * SAMPLE_TEXTS[0] / counts[0]))
    drawn = labels.where(draw < share).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    texts = save(texts.join(F.broadcast(drawn), "id").withColumn("dice", F.xxhash64(F.lit(seed), "id", "text")), "labelled-texts")
    rows = [r for label, n in SAMPLE_TEXTS.items() for r in texts.where(F.col("label") == label).orderBy("dice").limit(n).collect()]
    rows = [r for r in rows if r["text"].strip(" \t\n\v\f\r")]
    held = np.array([r["label"] for r in rows], np.float64)
    if len(np.unique(held)) < 2:
        return untrained(seed)
    return train([r["text"] for r in rows], held, counts[1] / (counts[0] + counts[1]), seed)


def score_toxicity(docs: DataFrame, net: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with a score from 0 to 1, higher where toxic is likelier; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    names = [c for c in docs.columns if c != score_col]
    place = names.index(text_col)
    # Plain names inside, as dots or clashes in the caller's names must not matter.
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(chunk) for chunk in text_chunks(batch.column(place))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=[*batch.schema.names, "score"])

    return plain.mapInArrow(run, StructType([*plain.schema.fields, StructField("score", DoubleType())])).toDF(*names, score_col)
