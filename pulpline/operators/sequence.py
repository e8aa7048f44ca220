"""Dense positions over long ordered series, without one task per series.

A window ordered over a whole series runs in a single task.  Instead, rows
are cut into blocks of the leading order column (for example one hour of
time), each block is counted, a running sum over the small block table
gives every block its offset, and rows are numbered inside their block.
Every block is an independent task, so a site holding a third of the rows
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulpline.functions.timefn import int_div


def assign_positions(df: DataFrame, keys: list[str], order: list[Column | str],
                     block: Column, out: str = "position") -> DataFrame:
    """Add `out`, the 0-based rank of each row within keys by `order`.

    `block` must be non-decreasing in `order` (for example the hour of the
    first order column); rows of one block are numbered in one task.
    """
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(*keys, "_block").agg(F.count("*").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    inner = Window.partitionBy(*keys, "_block").orderBy(*order)
    numbered = blocked.withColumn("_rn", F.row_number().over(inner))
    return (numbered.join(offsets.select(*keys, "_block", "_offset"), keys + ["_block"], "inner")
            .withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
            .drop("_block", "_rn", "_offset"))


def time_block(time_micros: Column, width_seconds: int = 3600) -> Column:
    """Block number of a microsecond epoch value."""
    return int_div(time_micros, width_seconds * 1_000_000)


def series_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def split_parts(position: Column, n: Column, rows: int | None = None,
                parts: int | None = None) -> Column:
    """Part number of a 0-based position.

    With `rows`, part = position div rows.  With `parts`, the first parts-1
    parts get n div parts rows each and the last part takes the rest.
    """
    if rows is not None:
        return int_div(position, rows).cast("int")
    if parts is None:
        raise ValueError("give rows or parts")
    size = F.call_function("div", n, F.lit(parts))
    part = F.when(size == 0, F.lit(parts - 1)).otherwise(
        F.least(F.call_function("div", position, F.greatest(size, F.lit(1))), F.lit(parts - 1)))
    return part.cast("int")
