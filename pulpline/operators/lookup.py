"""Joins against small dictionary tables (tag maps, refiner routes).

Dictionaries are broadcast only after their size is checked; a dictionary
above the bound is joined the ordinary way, so the plan never ships an
unbounded table to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_MAX_ROWS = 200_000


def sized_broadcast(lookup: DataFrame, max_rows: int = DICTIONARY_MAX_ROWS) -> DataFrame:
    """Mark `lookup` for broadcast when it has at most `max_rows` rows."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def small_values(lookup: DataFrame, column: str, max_values: int = 10_000) -> list | None:
    """Distinct values of a dictionary column, or None when there are too many.

    Used to push a dictionary's keys into the scan of a large table as an
    IN filter, so Parquet skips row groups that hold none of them.
    """
    rows = lookup.select(column).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        return None
    return [r[0] for r in rows]
