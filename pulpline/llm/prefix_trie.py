"""Shared beginnings of conversations, as nodes of a trie cut into double arrays.

Conversations are sorted by their turns, so those with a common beginning are
neighbours, and dealt in ranges to shards.  Each shard packs its part of the
trie into two arrays: the child of node s by the turn numbered c stands at slot
BASE[s] + c, and CHECK of that slot is s.  Only the nodes on the path of a
shard's first or last conversation can reach into another shard; their counts
are added up over all shards.  A beginning shared by very many conversations
thus spreads over as many shards as it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.storage import save
from pulpline.llm.textarrays import running_hash, span_hash
from pulpline.operators.lookup import sized_broadcast

#: Turns that a shard holds on average; about 200 bytes of memory each.
SHARD_TURNS = 1_000_000


class DoubleArray:
    """A trie over codes from 0; node 0 is its root."""

    def __init__(self):
        self.base, self.check = np.zeros(64, np.int64), np.full(64, -1)
        self.free = self.end = 1  # all slots before `free` are taken, none from `end` on

    def _put(self, parents: np.ndarray, codes: np.ndarray, bases: np.ndarray) -> None:
        slots = bases + codes
        self._make_room(int(slots.max()))
        self.base[parents], self.check[slots] = bases, parents
        self.end = max(self.end, int(slots.max()) + 1)

    def _make_room(self, slot: int) -> None:
        if slot >= len(self.check):
            more = max(slot + 1 - len(self.check), len(self.check))
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def _next_free(self, count: int) -> np.ndarray:
        """So many free slots: gaps near the first one, then those behind the last taken one."""
        near = self.check[self.free:min(self.free + 4 * count + 64, self.end)] < 0
        gaps = np.flatnonzero(near)
        self.free += int(gaps[0]) if len(gaps) else len(near)
        gaps = gaps[:count] - (gaps[0] if len(gaps) else 0) + self.free
        return np.append(gaps, np.arange(count - len(gaps)) + self.end)

    def _fits(self, slots: np.ndarray) -> bool:
        self._make_room(int(slots.max()))
        return slots.min() > 0 and not (self.check[slots] >= 0).any()

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give nodes without children all of theirs; a node's codes are distinct and stand together."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        for at, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = codes[at:at + size]
            least = own.min()
            base = next((b for b in self._next_free(8) - least if self._fits(b + own)), self.end - least)
            self._put(parents[at:at + size], own, np.full(size, base))
        single = first[sizes == 1]
        if len(single):
            self._put(parents[single], codes[single], self._next_free(len(single)) - codes[single])

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Children of the nodes by the codes, -1 where there is none."""
        slots = self.base[nodes] + codes
        inside = (slots > 0) & (slots < self.end)
        return np.where(inside & (self.check[slots * inside] == nodes), slots, -1)


@dataclass
class Paths:
    """Distinct sequences of turn keys in sorted order; path i is keys[bounds[i]:bounds[i + 1]]."""
    keys: np.ndarray
    chars: np.ndarray
    bounds: np.ndarray
    copies: np.ndarray
    first: np.ndarray


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def shard_nodes(paths: Paths, before: np.ndarray | None, after: np.ndarray | None) -> dict[str, np.ndarray]:
    """Nodes of one shard's trie, with sums that add up over shards.

    `before` and `after` are the paths next to the shard's; the turns that
    they share with its first and last path tell which nodes other shards hold
    too.  Such a node is counted as a child by the first shard that has it.
    """
    lengths, trie = np.diff(paths.bounds), DoubleArray()
    codes = np.unique(paths.keys, return_inverse=True)[1]
    edges = []  # (path, turns shared with the neighbour, hashes of its beginnings)
    for at, other in ((0, before), (len(lengths) - 1, after)):
        own = paths.keys[paths.bounds[at]:paths.bounds[at + 1]]
        sums = running_hash(own.view(np.uint64))
        ends = np.arange(len(sums))
        edges.append((at, -1 if other is None else common(own, other), span_hash(sums, np.zeros_like(ends), ends).view(np.int64)))
    (_, from_before, _), (_, into_after, _) = edges

    levels, alive = [], np.arange(len(lengths))
    nodes, groups, depth = np.zeros(len(lengths), np.int64), np.zeros(1, np.int64), 0
    parents = np.full(1, -1)
    while len(alive):
        # One row for each node of this depth; its paths are neighbours.
        size = len(groups)
        level = {"node": nodes[groups], "parent": parents, "depth": np.full(size, depth), "n_convs": np.add.reduceat(paths.copies[alive], groups),
                 "conv_id": np.minimum.reduceat(paths.first[alive], groups), "fresh": np.ones(size, np.int64),
                 "chars": paths.chars[paths.bounds[alive[groups]] + depth - 1] if depth else np.zeros(1, np.int64),
                 "ends": np.where(lengths[alive[groups]] == depth, alive[groups], -1),
                 "key": np.zeros(size, np.int64), "shared": np.zeros(size, bool)}
        for row, (at, reach, hashes) in zip((0, -1), edges):
            if alive[row] == at and depth <= reach:
                level["shared"][row], level["key"][row] = True, hashes[depth]
        if alive[0] == 0 and depth <= from_before:
            level["fresh"][0] = 0
        levels.append(level)
        going = lengths[alive] > depth
        alive, nodes = alive[going], nodes[going]
        if not len(alive):
            break
        code = codes[paths.bounds[alive] + depth]
        groups = np.flatnonzero((np.diff(nodes, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
        parents = nodes[groups]
        trie.add(parents, code[groups])
        nodes, depth = trie.step(nodes, code), depth + 1

    slots = len(trie.check)
    children, leaves, saved = np.zeros(slots, np.int64), np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    has_child = np.zeros(slots, bool)
    for level in reversed(levels):
        node, parent = level["node"], level["parent"]
        leaf = ~has_child[node]
        if leaf[-1] and level["ends"][-1] == len(lengths) - 1 and into_after == level["depth"][-1]:
            leaf[-1] = False  # the next shard goes on from it
        leaves[node] += leaf
        saved[node] += (level["n_convs"] - level["fresh"]) * level["chars"]
        level |= {"n_children": children[node], "n_leaves": leaves[node], "saved_chars": saved[node]}
        if parent[0] >= 0:
            has_child[parent] = True
            for sums, own in ((children, level["fresh"]), (leaves, leaves[node]), (saved, saved[node])):
                np.add.at(sums, parent, own)
    out = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    # A parent's smallest conversation and, where other shards hold the parent too, its key.
    row = np.zeros(slots, np.int64)
    row[out["node"]] = np.arange(len(out["node"]))
    top = row[out["parent"]]
    return out | {"parent_conv_id": out["conv_id"][top], "parent_key": out["key"][top],
                  "inner": out["parent"] >= 0, "parent_shared": out["shared"][top] & (out["parent"] >= 0)}


def _array(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _nodes_of_shard(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    side = table["side"].to_numpy()
    near = {s: np.array(table["path"][int(i)].as_py(), np.int64) for s in (-1, 1) for i in np.flatnonzero(side == s)}
    table = table.filter(pa.array(side == 0))
    path, chars = _array(table["path"]), _array(table["chars"])
    sizes = path.value_lengths().to_numpy()
    found = shard_nodes(Paths(path.flatten().to_numpy(), chars.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]),
                              table["copies"].to_numpy(), table["first"].to_numpy()), near.get(-1), near.get(1))
    ends = found["ends"]
    keys = table["path_key"].to_numpy()[np.maximum(ends, 0)]
    return pa.table({
        "key": pa.array(found["key"], mask=~found["shared"]), "parent_key": pa.array(found["parent_key"], mask=~found["parent_shared"]),
        "conv_id": found["conv_id"], "depth": found["depth"],
        "parent_conv_id": pa.array(found["parent_conv_id"], mask=~found["inner"]),
        **{name: found[name] for name in ("n_convs", "n_children", "n_leaves", "saved_chars")}, "path_key": pa.array(keys, mask=ends < 0)})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie over all conversations' turns, and where each conversation ends in it.

    `turns` has conv_id, turn, role and text.  A conversation's turns are
    ordered by turn, nulls first, and equal numbers by a hash of their content;
    a null role or text is an empty one.  Rows without a conv_id belong to no
    conversation.  `conversations` (conv_id) may name more conversations, which
    have no turns and end at the root.  Other columns are ignored.

    The first table has one row for each distinct beginning of a conversation:
    conv_id (the smallest conversation that begins so), depth (its turns),
    parent_conv_id (null for the root), n_convs (conversations that begin so),
    n_children, n_leaves (childless nodes below it or itself), saved_chars
    (characters that need not be stored or computed again if each node of the
    subtree is kept once) and path_key, by which the second table (conv_id,
    path_key) names the conversations that end there; null if none do.  Without
    conversations there is no row.

    Of a conversation's turns only a hash and a length are gathered, 12 bytes each.
    """
    session = turns.sparkSession
    content = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", content.alias("key"), F.coalesce(F.char_length("text"), F.lit(0)).alias("chars")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["item"].dataType).alias("item")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    whole = whole.select("conv_id", F.col("items.key").alias("path"), F.col("items.chars").alias("chars"))
    whole = save(whole.withColumn("path_key", F.xxhash64("path")), "conversation-paths")

    distinct = whole.groupBy("path", "chars", "path_key").agg(F.min("conv_id").alias("first"), F.count("*").alias("copies"))
    total = whole.agg(F.coalesce(F.sum(F.size("path")), F.lit(0))).first()[0]
    shards = max(int(session.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TURNS)
    ordered = distinct.repartitionByRange(shards, "path").sortWithinPartitions("path").withColumn("place", F.monotonically_increasing_id())
    ordered = save(ordered.withColumn("shard", F.spark_partition_id()), "sorted-paths")
    # The last path of the shard before and the first of the one after; one row for each shard.
    edges = ordered.groupBy("shard").agg(F.min_by("path", "place").alias("low"), F.max_by("path", "place").alias("high"))
    along = Window.orderBy("shard")
    edges = edges.select("shard", F.lag("high").over(along).alias("before"), F.lead("low").over(along).alias("after"))
    sides = [edges.where(F.col(c).isNotNull()).select("shard", F.lit(side).alias("side"), F.col(c).alias("path")) for c, side in (("before", -1), ("after", 1))]
    parts = ordered.withColumn("side", F.lit(0)).unionByName(sides[0].unionByName(sides[1]), allowMissingColumns=True)
    nodes = save(parts.groupBy("shard").applyInArrow(
        _nodes_of_shard, "key long, parent_key long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                         "n_leaves long, saved_chars long, path_key long"), "trie-nodes")

    shared = nodes.where("key is not null").groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")), F.max("path_key").alias("path_key"))
    shared = save(shared, "shared-nodes")
    above = sized_broadcast(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    merged = nodes.where("key is null").unionByName(shared).join(above, "parent_key", "left")
    return merged.select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                         "n_leaves", "saved_chars", "path_key"), whole.select("conv_id", "path_key")
