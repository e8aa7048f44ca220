"""Shards that all match the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.storage import save

#: About how many rows one block of an ordering holds.
BLOCK_ROWS = 20_000


def positions(df: DataFrame, keys: list[str], block: Column, order: list[Column], name: str) -> DataFrame:
    """Add `name`: each row's position from 0 within `keys` by (block, order), and `name`_total, the keys' rows.

    `block` is a number that rises with the order and spreads a key's rows
    evenly.  Rows are numbered inside their block and shifted by the sizes of
    the blocks before it, so no key is ever in one task as a whole.
    """
    df = df.withColumn("_block", block)
    sizes = df.groupBy(*keys, "_block").agg(F.count("*").alias("_rows"))
    along = Window.partitionBy(*keys).orderBy("_block")
    sizes = (sizes.withColumn("_before", F.sum("_rows").over(along) - F.col("_rows"))
             .withColumn(f"{name}_total", F.sum("_rows").over(Window.partitionBy(*keys))).drop("_rows"))
    sizes = sizes.withColumnsRenamed({k: f"{k}_of" for k in [*keys, "_block"]})
    match = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in [*keys, "_block"]]
    joined = df.join(sizes, match).select(*df.columns, "_before", f"{name}_total")
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    return joined.withColumn(name, F.row_number().over(within) - 1 + F.col("_before")).drop("_before", "_block")


def mixture_shards(docs: DataFrame, shards: int, seed: int = 0, source_col: str = "source",
                   id_col: str = "doc_id") -> DataFrame:
    """Deal rows into shards that differ by one row at most and each hold every source in proportion.

    Every source is shuffled by a seeded hash; a row's rank in its source, plus
    a seeded fraction for the source, divided by the source's size, places it in
    one common order, which is cut into equal runs.  Adds `shard` (from 0) and `slot` (gapless from 0 in each
    shard).  A null source is a source of its own; repeated rows are dealt like
    any others.  The input's columns stay, whatever their names (but for the
    two added and names that start with an underscore).
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
                       F.col(source_col).alias("_source"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("_dice"))
    rows = save(rows.withColumn("_tie", F.xxhash64("_row", "_dice")), "shuffled-rows")
    total = rows.count()
    blocks = total // BLOCK_ROWS + 1
    # The hash is uniform over 64 bits: its upper part names the block.
    block = F.floor((F.col("_dice") / F.lit(2.0 ** 64) + 0.5) * blocks)
    ranked = positions(rows, ["_source"], block, [F.col("_dice"), F.col("_tie")], "_rank")
    # Each source starts at a place of its own; else all that have a single row would meet in the middle.
    start = F.xxhash64(F.lit(seed), F.lit("start"), F.col("_source")) / F.lit(2.0 ** 64) + 0.5
    share = F.least((F.col("_rank") + start) / F.col("_rank_total"), F.lit(1 - 1e-12))
    ranked = save(ranked.withColumn("_share", share).drop("_rank", "_rank_total").withColumn("_all", F.lit(0)), "ranked-rows")
    order = [F.col(c) for c in ("_share", "_source", "_dice", "_tie")]
    placed = positions(ranked, ["_all"], F.floor(F.col("_share") * blocks), order, "_place")
    # Shard s holds places ceil(s * total / shards) to ceil((s + 1) * total / shards) - 1.
    shard = F.expr(f"(_place * {shards}L) div {max(total, 1)}L").cast("int")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).select("_row.*", "shard", "slot")
