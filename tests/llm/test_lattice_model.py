"""The lattice model against plain sums over all splits and plain word counts."""

from __future__ import annotations

import collections
import functools
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pulpline.llm import queries
from pulpline.llm.spelling import joined, read_vocabulary, spelling
from pulpline.llm.textarrays import words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, word string, n int"


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spelled(model, word: bytes) -> float:
    """Probability of a word as the sum over all splits, by plain recursion over its prefixes."""
    of = {(t, o): math.exp(w) for t, o, w in zip(model.texts, model.opening, model.logs)}
    prefix = [of[b"", True]] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        prefix[end] = of.get((word[:end], True), 0.0) + sum(prefix[k] * of.get((word[k:end], False), 0.0) for k in range(end))
    return prefix[-1] * math.exp(model.logs[-1])


def test_all_words_of_a_small_vocabulary_add_up_to_one():
    toy = spelling([b"", b"a", b"ab", b"a", b"b", b"ba"], [True, True, True, False, False, False], [1, 2, 3, 1, 1, 2])
    parts = [bytes(w) for n in range(1, 15) for w in itertools.product(b"ab", repeat=n)]
    total = np.exp(toy.log_probability(*joined(parts))).sum()
    # The mark alone, followed by the stop, is no word.
    assert 0.97 < total + math.exp(toy.logs[0] + toy.logs[-1]) <= 1 + 1e-9


def test_forward_pass_and_expected_uses():
    model = read_vocabulary(vocabulary_file())
    parts = [w.encode() for w in ("the", "thtion", "é", "x", "l'été", "日本", "a" * 300, "\x00!")]
    logs = model.log_probability(*joined(parts))
    assert np.allclose(logs[np.arange(8) != 6], [math.log(spelled(model, w)) for w in parts if len(w) < 300])
    # Expected uses are the derivative of the log probability by the log weight of a piece.
    uses = model.expected(*joined(parts[:5]))
    for piece in [*np.argsort(-uses[:-1])[:8], model.mark]:
        model.logs[piece] += 1e-5
        up = model.log_probability(*joined(parts[:5])).sum()
        model.logs[piece] -= 2e-5
        down = model.log_probability(*joined(parts[:5])).sum()
        model.logs[piece] += 1e-5
        assert (up - down) / 2e-5 == pytest.approx(uses[piece], rel=1e-4, abs=1e-6)


def build_rows() -> list[tuple]:
    """Made-up texts of common and rare words, with odd rows."""
    rng = random.Random(4)
    parts = ["th", "er", "ing", "on", "ré", "st", "A"]
    common = ["".join(rng.choices(parts, k=3)) for _ in range(60)]
    rows = [" ".join(rng.choice(common) if rng.random() < .8 else "".join(rng.choices(parts, k=rng.randint(2, 5)))
                     for _ in range(rng.randint(1, 120))) for _ in range(150)]
    rows += [None, "", " \n", "new\x0bWord", "w" * 3000, rows[1], rows[1], " ".join(common * 300)]
    return [(i, t, "x", 1) for i, t in enumerate(rows)] + [(None, rows[2], None, None), (3, rows[3], "x", 1)]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
