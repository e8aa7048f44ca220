"""Select documents so that their tokens follow target weights on a tree of groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.storage import save

#: About how many rows share one block of a group's shuffled order.
BLOCK_ROWS = 20_000


def share_out(children: DataFrame, parent: list[str], weight: str, room: str, budget: str) -> DataFrame:
    """Divide each parent's `budget` among its children by weight, none above its `room`; adds `given`.

    What a full child leaves over goes to its siblings in proportion to their
    weights.  Children are sorted by room per weight: a child is full when the
    level that the rest could still reach lies above its own.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col(room) / F.col(weight), *[c for c in children.columns if c not in (weight, room, budget)])
    before = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.col(room) * rest <= (F.col(budget) - before) * F.col(weight)
    marked = children.withColumn("_full", full)
    used = F.coalesce(F.sum(F.when(F.col("_full"), F.col(room))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col(weight))).over(siblings)
    given = F.when(F.col("_full"), F.col(room)).otherwise((F.col(budget) - used) * F.col(weight) / open_weight)
    return marked.withColumn("given", F.greatest(given, F.lit(0.0))).drop("_full")


def crossing(drawn: DataFrame, keys: list[str], blocks: int) -> DataFrame:
    """The row of each group with which its tokens, in the order of `_dice`, pass `_left`.

    Returns the keys with `_cross` (its dice), `_step` (its tokens) and `_before`
    (those of the rows before it).  Only the block of the order that holds it is
    looked at row by row.
    """
    drawn = drawn.withColumn("_block", F.floor((F.col("_dice") / F.lit(2.0 ** 64) + 0.5) * blocks))
    along = Window.partitionBy(*keys).orderBy("_block")
    sums = drawn.groupBy(*keys, "_block", "_left").agg(F.sum("_size").alias("_held")).withColumn("_upto", F.sum("_held").over(along))
    edge = (sums.where("_upto > _left").groupBy(*keys)
            .agg(F.min_by(F.struct("_block", (F.col("_upto") - F.col("_held")).alias("_ahead")), "_block").alias("_edge"))
            .select(*keys, "_edge.*"))
    fine = (drawn.join(edge, [*keys, "_block"]).groupBy(*keys, "_dice", "_left", "_ahead").agg(F.sum("_size").alias("_step"))
            .withColumn("_upto", F.col("_ahead") + F.sum("_step").over(Window.partitionBy(*keys).orderBy("_dice"))))
    row = F.struct(F.col("_dice").alias("_cross"), "_step", (F.col("_upto") - F.col("_step")).alias("_before"))
    return fine.where("_upto > _left").groupBy(*keys).agg(F.min_by(row, "_dice").alias("_row")).select(*keys, "_row.*")


def mix_to_weights(docs: DataFrame, levels: dict[str, tuple[str, dict[str, float]]], budget: int | None = None,
                   max_epochs: int = 4, seed: int = 0, tokens: Column | None = None, id_col: str = "doc_id",
                   with_counts: bool = True) -> DataFrame:
    """Rows of `docs` chosen so that the tokens of every group match its weight.

    levels: from the root down, each level's name, its SQL expression and the weights
    of its values among siblings (1 for a value not listed, 0 leaves it out).
    budget: tokens to select, by default as many as there are.  tokens: tokens
    of a row, by default the words of `text`.

    The budget runs down the tree.  A group can give its own tokens up to
    `max_epochs` times; what it lacks is made up by its siblings and, only when
    they are used up, by the siblings of its ancestors.  A leaf repeats all its
    rows for every whole epoch in its budget, then takes rows in seeded order up
    to what remains; every epoch has an order of its own, and rows with one id
    are taken together.  Where a row crosses the end, the leaf takes or leaves
    it, whichever lets the other rows come nearer to the budget, and these then
    fill up the rest, ending at the row boundary nearest to it.

    Returns the columns of `docs` with `epoch` (from 0) and `row_tokens`, which
    replace columns of these names; without `with_counts` just those of `docs`.  Null
    group values form a group named "" with weight 1; null texts have no tokens
    and come with whole epochs only.
    """
    names = list(levels)
    size = tokens if tokens is not None else F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != ""))
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")
    added = ["epoch", "row_tokens"] if with_counts else []
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("_row"),
                       F.xxhash64(id_col).alias("_id"), size.alias("_size"),
                       *[F.coalesce(F.expr(value).cast("string"), F.lit("")).alias(f"_{n}") for n, (value, _) in levels.items()])
    keys = [f"_{n}" for n in names]
    rows = save(held.select("_id", "_size", *keys), "mixing-sizes")
    totals = rows.agg(F.count("*"), F.sum("_size")).first()
    blocks = totals[0] // BLOCK_ROWS + 1
    budget = float(totals[1] or 0) if budget is None else float(budget)

    # Room of every group: sums of its leaves. Budgets: from the root down.
    leaves = rows.groupBy(*keys).agg(F.sum("_size").cast("double").alias("_tokens"))
    given = leaves.sparkSession.range(1).select(F.lit(budget).alias("_budget"))
    for depth, name in enumerate(names):
        above, own = keys[:depth], keys[:depth + 1]
        weights = levels[name][1]
        weight = F.lit(1.0)
        for value, w in weights.items():
            weight = F.when(F.col(keys[depth]) == value, F.lit(float(w))).otherwise(weight)
        groups = (leaves.groupBy(*own).agg((F.sum("_tokens") * max_epochs).alias("_room"))
                  .withColumn("_weight", weight).where("_weight > 0"))
        groups = groups.join(given, above) if above else groups.crossJoin(F.broadcast(given))
        given = share_out(groups, above, "_weight", "_room", "_budget").select(*own, F.col("given").alias("_budget"))
    plan = leaves.join(given, keys).select(
        *keys, "_tokens", F.when(F.col("_tokens") > 0, F.floor(F.col("_budget") / F.col("_tokens") + 1e-9)).otherwise(1).alias("_whole"),
        F.when(F.col("_tokens") > 0, F.col("_budget") - F.floor(F.col("_budget") / F.col("_tokens") + 1e-9) * F.col("_tokens"))
        .otherwise(0.0).alias("_left"))
    plan = save(plan, "mixing-plan")

    dice = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_id"))
    # The row that crosses the end may be very long, so it is decided on first; the others then fill what it leaves.
    first = crossing(rows.join(plan, keys).withColumn("_dice", dice), keys, blocks)
    over = F.greatest(F.col("_step") - F.col("_left"), F.lit(0.0))
    short = F.greatest(F.col("_left") - (F.col("_tokens") - F.col("_step")), F.lit(0.0))
    nearer = F.col("_before") + F.col("_step") / 2 <= F.col("_left")
    plan = plan.join(first, keys, "left").withColumn("_taken", F.coalesce((over < short) | ((over == short) & nearer), F.lit(False)))
    plan = plan.select(*keys, "_whole", F.col("_cross").alias("_first"), "_taken", (F.col("_left") > 0).alias("_partial"),
                       (F.col("_left") - F.when(F.col("_taken"), F.col("_step")).otherwise(0)).alias("_left"))
    plan = save(plan, "mixing-crossings")
    others = rows.join(plan.where("_partial"), keys).withColumn("_dice", dice).where("_dice <> _first")
    plan = save(plan.join(crossing(others, keys, blocks), keys, "left"), "mixing-cuts")

    # Without a crossing row all the others fit.
    fits = (F.when(dice == F.col("_first"), F.col("_taken")).when(F.col("_cross").isNull() | (dice < F.col("_cross")), True)
            .otherwise((dice == F.col("_cross")) & nearer))
    epochs = F.col("_whole") + F.when(F.col("_partial") & F.col("_first").isNotNull() & fits, 1).otherwise(0)
    chosen = held.join(plan, keys).withColumn("_epochs", epochs.cast("int")).where("_epochs > 0")
    taken = chosen.select("_row", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)).alias("epoch"), F.col("_size").alias("row_tokens"))
    return taken.select("_row.*", *added)
