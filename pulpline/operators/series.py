"""Ordered-series operators: regular grids, gap filling and forward fill.

All of them work on blocks of a series (for example one day of a refiner)
so no window spans a whole series.  Each block is summarized by its first
and last valid sample per field; a window over that small block table
carries values across block edges, and the carry-in is joined back.
Forward-looking lookups use descending windows, never frames that end at
unboundedFollowing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _valid(pos: str, field: str) -> Column:
    return F.when(F.col(field).isNotNull(), F.struct(F.col(pos).alias("k"), F.col(field).alias("v")))


def neighbours(df: DataFrame, keys: list[str], block: str, pos: str, fields: list[str]) -> DataFrame:
    """Add `_prev_<f>` and `_next_<f>`: the nearest valid (k, v) at or before / after.

    Windows run per (keys, block); carry-in from other blocks comes from a
    per-block summary, so block size bounds the work of a task.  All window
    expressions share two window specs, so each block is sorted twice whatever
    the number of fields.
    """
    part = keys + [block]
    up = Window.partitionBy(*part).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*part).orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = df.select(
        "*",
        *[F.last(_valid(pos, f), ignorenulls=True).over(up).alias(f"_prev_{f}") for f in fields],
        *[F.last(_valid(pos, f), ignorenulls=True).over(down).alias(f"_next_{f}") for f in fields])
    summary = df.groupBy(*part).agg(
        *[F.max(_valid(pos, f)).alias(f"_blast_{f}") for f in fields],
        *[F.min(_valid(pos, f)).alias(f"_bfirst_{f}") for f in fields])
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col(block).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[F.last(F.col(f"_blast_{f}"), ignorenulls=True).over(earlier).alias(f"_cprev_{f}") for f in fields],
        *[F.last(F.col(f"_bfirst_{f}"), ignorenulls=True).over(later).alias(f"_cnext_{f}") for f in fields])
    out = out.join(carry, part, "left")
    keep = [c for c in out.columns if not c.startswith(("_prev_", "_next_", "_cprev_", "_cnext_"))]
    return out.select(
        *keep,
        *[F.coalesce(F.col(f"_prev_{f}"), F.col(f"_cprev_{f}")).alias(f"_prev_{f}") for f in fields],
        *[F.coalesce(F.col(f"_next_{f}"), F.col(f"_cnext_{f}")).alias(f"_next_{f}") for f in fields])


def filled_value(f: str, pos: str) -> Column:
    """Value of field `f` at `pos` from its neighbour columns.

    The valid value at the position itself, else the linear value between
    the neighbours, else (trailing gap) the last valid value, else null.
    """
    prev, nxt = F.col(f"_prev_{f}"), F.col(f"_next_{f}")
    slope = (nxt["v"] - prev["v"]) * (F.col(pos) - prev["k"]) / (nxt["k"] - prev["k"])
    return (F.when(prev["k"] == F.col(pos), prev["v"])
            .when(prev.isNotNull() & nxt.isNotNull(), prev["v"] + slope)
            .when(prev.isNotNull(), prev["v"]))


def interpolate_linear(df: DataFrame, keys: list[str], block: str, pos: str,
                       fields: list[str], int_cols: list[str] | None = None) -> DataFrame:
    """Fill nulls linearly by position between neighbouring valid values.

    Leading nulls stay null; trailing nulls repeat the last valid value.
    `int_cols` are truncated toward zero afterwards (null stays null).
    """
    out = neighbours(df, keys, block, pos, fields)
    ints = set(int_cols or [])
    filled = []
    for f in fields:
        value = filled_value(f, pos)
        filled.append((truncate_toward_zero(value) if f in ints else value).alias(f))
    rest = [c for c in df.columns if c not in fields]
    return out.select(*rest, *filled)


def until_next(df: DataFrame, keys: list[str], block: str, pos: str, fields: list[str]) -> DataFrame:
    """Add `_until`, the position of the next row, and each field's nearest valid (k, v) around the gap before it.

    `_prev_<f>` is at or before the row and `_next_<f>` after it.  So a row
    tells all there is to know about the positions up to the next row, and a
    regular grid can be filled from its samples alone.  Rows have distinct
    positions; windows run per (keys, block) with carry-in from other blocks.
    """
    part = keys + [block]
    up = Window.partitionBy(*part).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*part).orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.select("*", F.min(pos).over(down).alias("_until"),
                       *[F.last(_valid(pos, f), ignorenulls=True).over(up).alias(f"_prev_{f}") for f in fields],
                       *[F.last(_valid(pos, f), ignorenulls=True).over(down).alias(f"_next_{f}") for f in fields])
    ends = df.groupBy(*part).agg(F.min(pos).alias("_first"), *[F.max(_valid(pos, f)).alias(f"_blast_{f}") for f in fields],
                                 *[F.min(_valid(pos, f)).alias(f"_bfirst_{f}") for f in fields])
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col(block).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*part, F.min("_first").over(later).alias("_cuntil"),
                        *[F.last(f"_blast_{f}", ignorenulls=True).over(earlier).alias(f"_cprev_{f}") for f in fields],
                        *[F.last(f"_bfirst_{f}", ignorenulls=True).over(later).alias(f"_cnext_{f}") for f in fields])
    added = ["until", *[f"{side}_{f}" for side in ("prev", "next") for f in fields]]
    return inside.join(carry, part).select(*df.columns, *[F.coalesce(f"_{c}", f"_c{c}").alias(f"_{c}") for c in added])


def truncate_toward_zero(col: Column) -> Column:
    """Drop the fraction of a double, keeping the double type."""
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("double")


def forward_fill(df: DataFrame, keys: list[str], block: str, pos: str,
                 fields: list[str]) -> DataFrame:
    """Replace each null by the latest earlier valid value of its series."""
    out = neighbours_before(df, keys, block, pos, fields)
    for f in fields:
        out = out.withColumn(f, F.coalesce(F.col(f), F.col(f"_prev_{f}")["v"])).drop(f"_prev_{f}")
    return out


def neighbours_before(df: DataFrame, keys: list[str], block: str, pos: str,
                      fields: list[str]) -> DataFrame:
    """Add `_prev_<f>`: the nearest valid (k, v) at or before each row."""
    part = keys + [block]
    up = Window.partitionBy(*part).orderBy(F.col(pos)).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for f in fields:
        out = out.withColumn(f"_prev_{f}", F.last(_valid(pos, f), ignorenulls=True).over(up))
    summary = df.groupBy(*part).agg(*[F.max(_valid(pos, f)).alias(f"_blast_{f}") for f in fields])
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[F.last(F.col(f"_blast_{f}"), ignorenulls=True).over(earlier).alias(f"_cprev_{f}") for f in fields])
    out = out.join(carry, part, "left")
    for f in fields:
        out = (out.withColumn(f"_prev_{f}", F.coalesce(F.col(f"_prev_{f}"), F.col(f"_cprev_{f}")))
               .drop(f"_cprev_{f}"))
    return out


def previous_row(df: DataFrame, keys: list[str], block: str, pos: str, fields: list[str]) -> DataFrame:
    """Add `_before`: `pos` and `fields` of the row before each one in its series, null for the first.

    Rows are ordered inside blocks; a block's first row takes the last one of the
    block before it.  Null keys form a series of their own.
    """
    row, part = F.struct(pos, *fields), [*keys, block]
    inside = df.withColumn("_inside", F.lag(row).over(Window.partitionBy(*part).orderBy(pos)))
    ends = df.groupBy(*part).agg(F.max(row).alias("_end"))
    carried = ends.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(part)],
                          F.lag("_end").over(Window.partitionBy(*keys).orderBy(block)).alias("_carried"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(part)])
    return inside.join(carried, same, "left").select(*df.columns, F.coalesce("_inside", "_carried").alias("_before"))
