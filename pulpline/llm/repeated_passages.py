"""Long passages that stand in several documents, found with sparse suffix arrays.

A full suffix array would hold a suffix for every word.  Here only suffixes
that begin at minimisers stay: the runs of words whose hash is the smallest in
some stretch.  Equal passages choose equal minimisers, so each long enough
repeat keeps a suffix in both texts.  The suffixes are sorted by the hash of
their first words, which brings equal beginnings together, and neighbours are
compared.  Around every shared beginning the match is then extended to the
left and the right, to the full length asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.storage import save
from pulpline.llm.textarrays import Words, running_hash, span_hash, text_chunks, words

_NONE = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) of values[i:i + width] for every i that has so many."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - (width - reach)], values[width - reach:])


def beginnings(found: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Hashes of all runs of half of `length` words, the smallest of each stretch of `length` words
    (0 where it would leave its text), the running sums behind them, and how many runs a stretch has."""
    size = length // 2
    stretch = length - size + 1
    sums = running_hash(found.hashes)
    n = len(found.hashes)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), sums, stretch
    at = np.arange(n - size + 1)
    runs = span_hash(sums, at, at + size)
    least = _sliding(runs, stretch, np.minimum)
    ends = np.repeat(found.bounds[1:], np.diff(found.bounds))
    least[np.arange(len(least)) + length > ends[:len(least)]] = 0
    return runs, least, sums, stretch


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of documents every `min_words` words of which stand in another document too.

    Words are runs of characters other than blanks, A-Z lower-cased.  Returns
    one row per stretch: doc_id, text_key (a hash of the text), first_word
    (from 0) and n_words; stretches of one document that overlap or touch are
    one.  Repeats within a document do not count, nor do repeats in rows with
    the same id; rows with a null id count as one document.  Null, empty and
    short texts have none.
    """
    lowest = -(1 << 63)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("id"), F.xxhash64(text_col).alias("key"),
                       F.col(text_col).cast("string").alias("text"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                found = words(chunk)
                runs, least, _, stretch = beginnings(found, min_words)
                if not len(least):
                    continue
                # A run is a minimiser if it equals the smallest of any stretch that holds it.
                padded = np.concatenate([np.zeros(stretch - 1, np.uint64), least, np.zeros(stretch - 1, np.uint64)])
                at = np.flatnonzero(_sliding(padded, stretch, np.maximum) == runs)
                row = np.searchsorted(found.bounds, at, "right") - 1
                take = pa.array(chunk.first + row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[at].view(np.int64)), batch.column(0).take(take), batch.column(1).take(take),
                     pa.array((at - found.bounds[row]).astype(np.int32))], ["start", "id", "key", "word"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted suffixes whose beginning stands in two documents.  A beginning that may go on in
        the next batch or task is kept as well: whether a match is long enough is tested later."""
        for batch in batches:
            if batch.num_rows:
                start, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                first = np.flatnonzero(np.concatenate([[True], start[1:] != start[:-1]]))
                several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
                several[[0, -1]] = True
                keep = np.repeat(several, np.diff(first, append=len(start)))
                yield batch.select([1, 2, 3]).filter(pa.array(keep))

    ordered = docs.mapInArrow(suffixes, "start long, id long, key long, word int")
    ordered = ordered.repartitionByRange("start", "id").sortWithinPartitions("start")
    shared = save(ordered.mapInArrow(neighbours, "id long, key long, word int"), "shared-suffixes")
    places = shared.groupBy("id", "key").agg(F.collect_set("word").alias("words"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of all stretches of full length around the shared beginnings."""
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                found = words(chunk)
                runs, least, sums, stretch = beginnings(found, min_words)
                if not len(least):
                    continue
                lists = batch.column(3).slice(chunk.first, len(chunk))
                at = lists.flatten().to_numpy() + np.repeat(found.bounds[:-1], lists.value_lengths().to_numpy())
                known = np.full(len(runs), _NONE)
                known[at] = runs[at]
                begin = np.flatnonzero((_sliding(known, stretch, np.minimum) == least) & (least != 0))
                row = np.searchsorted(found.bounds, begin, "right") - 1
                take = pa.array(chunk.first + row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hash(sums, begin, begin + min_words).view(np.int64)), batch.column(0).take(take),
                     batch.column(1).take(take), pa.array((begin - found.bounds[row]).astype(np.int32))], ["passage", "id", "key", "word"])

    passages = save(docs.join(places, ["id", "key"]).select("id", "key", "text", "words")
                    .mapInArrow(extend, "passage long, id long, key long, word int"), "long-passages")
    groups = (passages.groupBy("passage").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
              .where("a <> b"))
    # A passage that makes up over a thousandth of all rows would fill one task of the join.  Fewer than
    # a thousand can, so they are broadcast and their rows stay where they are.
    hot = F.col("n") > F.lit(passages.count() / 1000)
    common = F.broadcast(groups.where(hot).select("passage"))
    rare = passages.join(common, "passage", "left_anti").join(groups.where(~hot).select("passage"), "passage")
    along = Window.partitionBy("id", "key").orderBy("word")
    marked = (passages.join(common, "passage").unionByName(rare).select("id", "key", "word").distinct()
              .withColumn("opens", F.coalesce(F.col("word") - F.lag("word").over(along) > min_words, F.lit(True)))
              .withColumn("span", F.sum(F.col("opens").cast("int")).over(along)))
    return (marked.groupBy("id", "key", "span")
            .agg(F.min("word").alias("first_word"), (F.max("word") - F.min("word") + min_words).alias("n_words"))
            .select(F.when(F.col("id") != lowest, F.col("id")).alias("doc_id"), F.col("key").alias("text_key"), "first_word", "n_words"))
