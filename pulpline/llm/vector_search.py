"""Nearest vectors by cosine: inverted lists scanned dimension block by block.

Vectors are dealt to the list of their nearest centre.  A query visits the
lists nearest to it and compares rotated coordinates block by block.  After a
rotation the distance over some coordinates estimates the whole distance, so a
statistical test abandons most candidates early; the few that stay are scored
exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.storage import save

#: Vectors from which the centres are learned, and the most lists there are.
SAMPLE_VECTORS = 20_000
MOST_LISTS = 1024
#: Coordinates compared at a time, and how many standard errors a candidate may seem too far.
BLOCK = 16
DOUBT = 3.0
#: A list with more vectors or queries is scanned in parts.
PART_VECTORS = 20_000
PART_QUERIES = 5_000


@dataclass
class Lists:
    """A rotation and the unit centres of the lists."""
    rotation: np.ndarray
    centres: np.ndarray

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n nearest lists of each vector, in no order."""
        close = _unit(vectors) @ self.centres.T
        return np.argpartition(-close, min(n, close.shape[1]) - 1, axis=1)[:, :n]


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers finite
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_lists(sample: np.ndarray, lists: int, seed: int = 0, rounds: int = 10) -> Lists:
    """Spherical k-means on a sample of vectors, and a random rotation."""
    rng = np.random.default_rng(seed)
    points = _unit(sample)
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    centres = np.unique(points, axis=0)
    centres = centres[rng.permutation(len(centres))[:lists]]
    for _ in range(rounds):
        own = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return Lists(rotation, centres)


def probes_needed(lists: Lists, sample: np.ndarray, k: int, recall: float, queries: int = 400) -> int:
    """How many lists a query must visit to meet `recall` of its k nearest in the sample, by brute force.

    The sample is thinner than the whole, so its neighbours lie farther apart
    and the number errs on the safe side.
    """
    points = _unit(sample)
    some = points[:queries]
    close = some @ points.T
    close[np.arange(len(some)), np.arange(len(some))] = -2
    nearest = np.argpartition(-close, min(k, len(points) - 1), axis=1)[:, :k]
    order = np.argsort(-(some @ lists.centres.T), axis=1)
    rank = np.argsort(order, axis=1)
    visits = np.take_along_axis(rank, np.argmax(points @ lists.centres.T, axis=1)[nearest], axis=1)
    return int(np.quantile(visits, recall, method="higher")) + 1


def scan(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, rotation: np.ndarray,
         k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k best candidates among `vectors`, itself left out, as (query id, ids, cosines)."""
    dims = vectors.shape[1]
    units, asked = _unit(vectors), _unit(queries)
    turned, sought = units @ rotation, asked @ rotation
    blocks = [np.ascontiguousarray(turned[:, at:at + BLOCK]) for at in range(0, dims, BLOCK)]
    for q in range(len(queries)):
        left = np.flatnonzero(ids != query_ids[q])
        part = np.zeros(len(left))
        for b, block in enumerate(blocks):
            seen = min((b + 1) * BLOCK, dims)
            gap = block[left] - sought[q, b * BLOCK:seen]
            part = part + np.einsum("ij,ij->i", gap, gap)
            if len(left) <= 4 * k or seen == dims:
                continue
            if b == 0:  # whole distances of the likeliest set the limit
                likely = left[np.argpartition(part, 2 * k)[:2 * k]]
                gap = turned[likely] - sought[q]
                limit = np.sort(np.einsum("ij,ij->i", gap, gap))[k - 1]
            near = np.flatnonzero(part * dims / seen <= limit * (1 + DOUBT / np.sqrt(seen)) ** 2 + 1e-9)
            if len(near) < k:  # never abandon so many that fewer than k stay
                near = np.argpartition(part, k)[:k]
            left, part = left[near], part[near]
        score = (units[left] * asked[q]).sum(axis=1)
        best = np.lexsort((ids[left], -score))[:k]
        yield int(query_ids[q]), ids[left][best], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97, seed: int = 0,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors of each query by cosine: query_id, rank (from 1), vec_id, score.

    Ties go to the smaller id; a candidate with the query's own id is left out.
    Vectors that are null, zero, of an unusual length or that hold a null or
    non-finite number take no part, nor do null ids; of several vectors with
    one id the smallest counts.  Centres are learned from at most
    `SAMPLE_VECTORS` rows, but every vector is in a list.  A query visits as
    many lists as it takes to find `recall` of the neighbours in that sample; if
    these hold fewer than k candidates, it is compared with all vectors.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        df = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        return (df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) "
                         "AND exists(vector, x -> x <> 0)").groupBy("id").agg(F.min("vector").alias("vector")))

    pool = save(usable(vectors), "vectors")
    lengths = pool.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    result = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], result)
    dims, total = lengths
    pool = pool.where(F.size("vector") == dims)
    asked = usable(queries).where(F.size("vector") == dims)
    sample = pool.sample(min(1.0, SAMPLE_VECTORS / total), seed).limit(2 * SAMPLE_VECTORS).select("vector").toArrow()
    if not len(sample):
        sample = pool.limit(1000).select("vector").toArrow()
    sample = _matrix(sample["vector"].combine_chunks())
    lists = fit_lists(sample, max(1, min(MOST_LISTS, int(total ** 0.5 / 2))), seed)
    probes = probes_needed(lists, sample, k, recall)
    shared = spark.sparkContext.broadcast(lists)

    def deal(n: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists = shared.value.nearest(_matrix(batch.column(1)), n)
                    take = pa.array(np.repeat(np.arange(len(lists)), lists.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(lists.ravel().astype(np.int32)), batch.column(0).take(take),
                                                      batch.column(1).take(take)], ["list", "id", "vector"])
        return run

    schema = "list int, id long, vector array<double>"
    held = save(pool.mapInArrow(deal(1), schema), "listed-vectors")
    wanted = save(asked.mapInArrow(deal(probes), schema), "listed-queries")
    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(others):
            found = list(scan(_matrix(some["vector"].combine_chunks()), some["id"].to_numpy(), _matrix(others["vector"].combine_chunks()),
                              others["id"].to_numpy(), shared.value.rotation, k))
        return pa.table({"query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                         "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(i for _, i, _ in found)]), pa.int64()),
                         "score": pa.array(np.concatenate([np.zeros(0), *(s for _, _, s in found)]), pa.float64())})

    def search(held: DataFrame, wanted: DataFrame) -> DataFrame:
        """The k best candidates of each query in all lists that it is dealt to."""
        # One row per list: how many parts its vectors and its queries are in.
        sizes = (held.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts"))
                 .join(wanted.groupBy("list").agg(F.ceil(F.count("*") / PART_QUERIES).alias("shifts")), "list"))
        sizes = F.broadcast(sizes)
        own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        left = held.join(sizes, "list").select("list", own("parts").alias("part"), every("shifts").alias("shift"), "id", "vector")
        right = wanted.join(sizes, "list").select("list", every("parts").alias("part"), own("shifts").alias("shift"), "id", "vector")
        keys = ["list", "part", "shift"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = save(search(held, wanted), "neighbours")
    # Small lists can leave a query short of neighbours; such queries look through one list of all vectors.
    full = found.where(F.col("rank") == min(k, total)).select(F.col("query_id").alias("id"))
    short = save(asked.join(full, "id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    whole = F.lit(0).alias("list")
    again = search(pool.select(whole, "id", "vector"), short.select(whole, "id", "vector"))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(*found.columns).union(again)
