"""Documents whose sets of word runs overlap enough, found with signature trees.

Every distinct set is sent to the groups of its smallest run hashes, its
sketch.  Inside a group a signature tree holds, in each node, the combined
token bitmap and the size range of the sets below it.  Walking the tree against
itself drops every pair of nodes whose largest possible overlap is too small.
A first walk over the sketches alone leaves out sets without a likely partner,
so whole sets travel only where they are needed; a second walk over whole sets
is followed by an exact count.

Two sets with a Jaccard similarity of 0.8 share fewer than 7 of their 24
smallest hashes with a probability of about 1e-8, so no link is lost in practice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.llm.components import connected_components
from pulpline.llm.storage import save
from pulpline.llm.textarrays import shingles, text_chunks, words

#: Smallest run hashes of a set that make up its sketch, and how many of them linked sets share at least.
SKETCH = 24
SHARED = 7
#: A group with more sets is compared in parts of about this many.
PART_SETS = 2000
FANOUT = 16


def run_sets(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, n, k1, k2, routes, sketch, tokens) per row of `docs`.

    n is the number of distinct runs of `size` words, (k1, k2) identify the
    set, routes are its smallest hashes, sketch their upper halves, and tokens
    the lower halves of all.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                runs, bounds = shingles(words(chunk), size)
                rows = {"n": [], "k1": [], "k2": [], "routes": [], "sketch": [], "tokens": []}
                for i in range(len(chunk)):
                    own = np.unique(runs[bounds[i]:bounds[i + 1]])
                    rows["n"].append(len(own))
                    rows["k1"].append(int(own.sum(dtype=np.uint64).view(np.int64)))
                    rows["k2"].append(int(np.bitwise_xor.reduce(own * (own | np.uint64(1))).view(np.int64)) if len(own) else 0)
                    rows["routes"].append(own[:SKETCH].view(np.int64))
                    rows["sketch"].append((own[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
                    rows["tokens"].append(np.sort(own.astype(np.uint32)).tobytes())
                ids, keys = (batch.column(i).slice(chunk.first, len(chunk)) for i in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [ids, keys, pa.array(rows["n"], pa.int64()), pa.array(rows["k1"], pa.int64()),
                     pa.array(rows["k2"], pa.int64()), pa.array(rows["routes"], pa.list_(pa.int64())), pa.array(rows["sketch"], pa.binary()),
                     pa.array(rows["tokens"], pa.binary())], ["id", "text_key", "n", "k1", "k2", "routes", "sketch", "tokens"])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.xxhash64(text_col)).mapInArrow(
        build, "id long, text_key long, n long, k1 long, k2 long, routes array<long>, sketch binary, tokens binary")


class SignatureTree:
    """Levels of nodes over token arrays in order of `sizes`; level 0 holds the sets themselves.

    Each node has the OR of the bitmaps below it, the smallest and largest
    size, and the most tokens of one set that share a bit with another of its
    tokens.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        width, lengths = 64, np.array([len(s) for s in sets])
        while width < 4 * np.median(lengths) and width < 1 << 14:
            width *= 2
        bits = np.zeros((len(sets), width), bool)
        bits[np.repeat(np.arange(len(sets)), lengths), np.concatenate(sets) % width] = True
        spare = lengths - bits.sum(axis=1)
        packed = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [(packed, sizes, sizes, spare)]
        while len(packed) > 1:
            at = np.arange(0, len(packed), FANOUT)
            packed, low, high, spare = self.levels[-1]
            packed = np.bitwise_or.reduceat(packed, at)
            self.levels.append((packed, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(spare, at)))

    def _below(self, depth: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of nodes of level `depth` under pairs of nodes of the level above."""
        step = np.arange(FANOUT)
        left = (left[:, None] * FANOUT + np.repeat(step, FANOUT)).ravel()
        right = (right[:, None] * FANOUT + np.tile(step, FANOUT)).ravel()
        keep = (left <= right) & (right < len(self.levels[depth][0]))
        return left[keep], right[keep]

    def _fitting(self, depth: int, left: np.ndarray, right: np.ndarray, fits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits, low, high, spare = self.levels[depth]
        kept, rows = [(left[:0], right[:0], left[:0])], min(1 << 15, (1 << 21) // bits.shape[1])
        for at in range(0, len(left), rows):  # bounded working memory
            a, b = left[at:at + rows], right[at:at + rows]
            most = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            ok = fits(most, low[a], high[a], low[b], high[b])
            kept.append((a[ok], b[ok], most[ok]))
        return tuple(np.concatenate(x) for x in zip(*kept))

    def pairs(self, fits, wanted) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of pairs i < j with their largest possible overlap, as far as `fits` accepts the nodes above them.

        fits(most, low, high, other low, other high) tells whether sets of such
        sizes that share at most so many tokens may link.  wanted(i, j) tells
        which pairs still matter after the blocks before.
        """
        left = right = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, 0, -1):
            if depth < len(self.levels) - 1:
                left, right = self._below(depth, left, right)
            left, right, _ = self._fitting(depth, left, right, fits)
        for at in range(0, len(left), 128):
            a, b = self._below(0, left[at:at + 128], right[at:at + 128])
            open_pairs = (a < b) & wanted(a, b)
            yield self._fitting(0, a[open_pairs], b[open_pairs], fits)


def promising(route: int, sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a group have a likely partner whose smallest common hash is the group's `route`.

    Sketches hold the upper halves of the hashes, as does `route`.

    Partners that share a smaller hash meet in that hash's group.
    """
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    smaller = np.concatenate([sketches[i][sketches[i] < route] for i in order])
    owner = np.repeat(np.arange(len(order)), [np.count_nonzero(sketches[i] < route) for i in order])
    values, place, count = np.unique(smaller, return_inverse=True, return_counts=True)
    often = np.flatnonzero(count > 1)
    bits = np.zeros((len(order), 1), np.uint64)
    if 0 < len(often) <= 4096:  # one bit for each smaller hash that several sets hold
        number = np.full(len(values), -1)
        number[often] = np.arange(len(often))
        held = number[place] >= 0
        bits = np.zeros((len(order), -(-len(often) // 64) * 64), bool)
        bits[owner[held], number[place[held]]] = True
        bits = np.packbits(bits, axis=1).view(np.uint64)
    good = np.zeros(len(order), bool)
    for a, b, _ in SignatureTree([sketches[i] for i in order], sizes).pairs(
            lambda most, low, high, low2, high2: (
                (most >= np.minimum(SHARED, np.ceil(np.minimum(low, low2) * percent / 100)))
                & (100 * high >= percent * low2) & (100 * high2 >= percent * low)),
            lambda a, b: ~(good[a] & good[b])):
        first = ~(bits[a] & bits[b]).any(axis=1)
        good[a[first]] = good[b[first]] = True
    out = np.zeros(len(order), bool)
    out[order] = good
    return out


def _root(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first position of its component among sets whose similarity reaches `percent`."""
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    parent = np.arange(len(sets))
    blocks = [(np.array([0]), np.array([1]), np.array([0]))]
    if len(sets) > 2:
        # An overlap o of sets of sizes x and y links them if 100 o >= percent (x + y - o).
        blocks = SignatureTree([sets[i] for i in order], sizes[order]).pairs(
            lambda most, low, high, low2, high2: (100 + percent) * np.minimum(most, np.minimum(high, high2)) >= percent * (low + low2),
            lambda a, b: parent[order[a]] != parent[order[b]])  # sets already joined need no further count
    for a, b, most in blocks:
        a, b = order[a], order[b]
        likely = np.argsort(-most / (sizes[a] + sizes[b]), kind="stable")
        a, b = a[likely], b[likely]
        batch = 32
        while len(a):
            for i, j in zip(a[:batch].tolist(), b[:batch].tolist()):
                x, y = (sets[i], sets[j]) if len(sets[i]) <= len(sets[j]) else (sets[j], sets[i])
                at = np.searchsorted(y, x)
                same = int(np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x))
                if 100 * same >= percent * (len(x) + len(y) - same):
                    while parent[i] != i:
                        i = parent[i]
                    while parent[j] != j:
                        j = parent[j]
                    parent[max(i, j)] = min(i, j)
            parent = _root(parent)
            a, b = a[batch:], b[batch:]
            apart = parent[a] != parent[b]
            a, b = a[apart], b[apart]
            batch = min(4 * batch, 2048)
    return parent


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """Consecutive rows with one (route, part), also across batches; single rows are left out."""
    key, held = None, []
    for batch in batches:
        route, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        cuts = np.flatnonzero((np.diff(route) != 0) | (np.diff(part) != 0)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(route)]):
            if hi > lo and key != (route[lo], part[lo]):
                if sum(map(len, held)) > 1:
                    yield *key, pa.Table.from_batches(held).combine_chunks()
                key, held = (int(route[lo]), int(part[lo])), []
            held.append(batch.slice(lo, hi - lo))
    if sum(map(len, held)) > 1:
        yield *key, pa.Table.from_batches(held).combine_chunks()


def _choose(percent: int):
    """Rows (route, part, node) of the sets worth comparing, from (route, part, node, n, sketch)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for route, _, rows in _groups(batches):
            sketches = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["sketch"]]
            good = promising((route >> 32) % (1 << 32), sketches, rows["n"].to_numpy(), percent)
            if good.any():
                kept.append(rows.select(["route", "part", "node"]).filter(pa.array(good)))
                size += len(kept[-1])
            if size > 10_000:
                yield from pa.concat_tables(kept).combine_chunks().to_batches()
                kept, size = [], 0
        if kept:
            yield from pa.concat_tables(kept).combine_chunks().to_batches()
    return run


def _search(percent: int):
    """Links (a, b) from (route, part, node, tokens)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, rows in _groups(batches):
            nodes = rows["node"].to_numpy()
            parent = linked([np.frombuffer(x.as_buffer(), np.uint32) for x in rows["tokens"]], percent)
            joined = np.flatnonzero(parent != np.arange(len(parent)))
            if len(joined):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[parent[joined]])], ["a", "b"])
    return run


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by similar sets of word runs.

    Words are runs of characters other than blanks, A-Z lower-cased; a
    document's set holds its distinct runs of `size` words, or all its words
    as one run if there are fewer.  Two documents link when the shared part is
    at least `percent` hundredths of the union.

    Returns one row per row of `docs`: doc_id, n_shingles, component_id (the
    smallest id reachable by links).  A null or empty text has no runs and
    links with nothing; rows with a null id take part in no link and are their
    own component (null).  Repeated rows each keep their row.  text_key is a
    hash of the row's text and group_key one of its component, null without links.
    """
    sets = run_sets(docs, size, id_col, text_col).withColumn("node", F.xxhash64("k1", "k2"))
    sets = save(sets, "run-sets")
    # Equal sets are one node; only its row with the smallest id carries the set on.
    nodes = sets.where("n > 0 AND id IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("id", "text_key", "n", "routes", "sketch")).alias("row")).select("node", "row.*")
    nodes = save(nodes, "run-nodes")
    routes = nodes.select("node", "n", "sketch", F.explode("routes").alias("route"))
    shared = (nodes.select(F.explode("routes").alias("route")).groupBy("route").agg(F.count("*").alias("members"))
              .where("members > 1"))
    # Linked sets differ in size by the threshold's ratio at most: a large group is cut into size
    # bands, where each set meets its own band and the next one, and only a large band into parts.
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(float(np.log(100 / percent)) + 1e-9))
    bands = (routes.join(shared.where(F.col("members") > PART_SETS), "route").groupBy("route", band.alias("band")).count()
             .groupBy("route").agg(F.map_from_entries(F.collect_list(F.struct("band", "count"))).alias("bands")))
    rows = routes.join(shared.join(bands, "route", "left"), "route").withColumn("band", band)
    held = lambda s: F.coalesce(F.try_element_at("bands", s), F.lit(0))

    def parts(s: Column) -> Column:
        n = F.ceil((held(s) + held(s - 1)) / F.lit(PART_SETS))
        own = F.pmod(F.xxhash64("node", "route"), n)
        return F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda p: F.xxhash64(s, F.least(p, own), F.greatest(p, own)))

    cells = F.when(F.col("bands").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.concat(parts(F.col("band")), parts(F.col("band") + 1)))
    rows = rows.select("route", F.explode(cells).alias("part"), "node", "n", "sketch")
    likely = (rows.repartition("route", "part").sortWithinPartitions("route", "part")
              .mapInArrow(_choose(percent), "route long, part long, node long"))
    likely = save(likely, "likely-sets").join(nodes.select("node", "id", "text_key"), "node")
    found = (likely.join(sets.select("node", "id", "text_key", "tokens"), ["node", "id", "text_key"])
             .select("route", "part", "node", "tokens").repartition("route", "part").sortWithinPartitions("route", "part")
             .mapInArrow(_search(percent), "a long, b long"))
    parts = connected_components(found)
    named = nodes.select("node", "id").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id", F.col("component").alias("group_key"))
    return (sets.join(named, "node", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
                    "text_key", F.when(F.col("id").isNotNull(), F.col("group_key")).alias("group_key")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without near duplicates: of every group of linked rows the one with the smallest id stays.

    Rows equal in id and text are one row.  Rows that link with nothing (no
    words, or a null id) stay.
    """
    found = similar_documents(docs, size, percent, id_col, text_col)
    lone = found.where("group_key IS NULL").select("doc_id", "text_key")
    first = found.where("doc_id = component_id AND group_key IS NOT NULL").groupBy("group_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("row")).select("row.*")
    stay = lone.union(first).distinct().select(F.struct(F.col("doc_id").alias("id"), "text_key").alias("_stay"))
    key = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), key.alias("_key"))
    return rows.join(stay, F.col("_key").eqNullSafe(F.col("_stay")), "left_semi").dropDuplicates(["_key"]).select("_row.*")
