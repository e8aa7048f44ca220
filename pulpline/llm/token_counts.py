"""Exact token counts of texts through two tiers of piece lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.llm.pieces import PieceEncoder, cut, encoder
from pulpline.llm.textarrays import running_hash, span_hash, text_chunks

#: Rows from which the frequent pieces are learned, and how many pieces are kept (12 bytes each).
SAMPLE_ROWS = 5_000
FREQUENT_PIECES = 100_000


def frequent_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts of the pieces met most often in a bounded sample of rows.

    The sample only decides which pieces are looked up soonest; it has no
    influence on any count.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                starts, _ = cut(chunk)
                hashes = span_hash(running_hash(chunk.data), starts[:-1], starts[1:])
                hashes, at, seen = np.unique(hashes, return_index=True, return_counts=True)
                often = seen > 1
                blob = chunk.data.tobytes()
                pieces = [blob[a:b] for a, b in zip(starts[at[often]].tolist(), starts[at[often] + 1].tolist())]
                counts = encoder(tokenizer_path).lengths(pieces)
                yield pa.RecordBatch.from_pydict({"piece": hashes[often].view(np.int64), "seen": seen[often], "tokens": counts})

    rows = docs.count()
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    some = docs.select(F.col(text_col).cast("string")).sample(min(1.0, SAMPLE_ROWS / rows), 17)
    top = (some.mapInArrow(tally, "piece long, seen long, tokens long").groupBy("piece")
           .agg(F.sum("seen").alias("seen"), F.max("tokens").cast("int").alias("tokens"))
           .orderBy(F.desc("seen"), "piece").limit(FREQUENT_PIECES).select("piece", "tokens").toArrow())
    return top["piece"].to_numpy().view(np.uint64), top["tokens"].to_numpy()


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes, n_tokens, over_limit (more than `limit` tokens).

    A compact table of frequent pieces is broadcast; a piece that is not in it
    is encoded once per worker and remembered there, so neither texts nor
    pieces are shuffled.  Counts equal those of the tokenizer over the whole
    text, without added begin, end or padding tokens.  Null texts are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, tokenizer_path, text_col))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: PieceEncoder = encoder(tokenizer_path)
        pieces.prefer(shared.value)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                n = pieces.count(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(chunk.bounds)), pa.array(n),
                     pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
