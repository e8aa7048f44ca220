"""Wide per-second rows whose signals need no columns of their own.

A row's cells are one VARIANT object: tag -> {t, v}, the time (ns) and value of
the latest reading in the second.  A tag that turns up later is just another
member, so the stored table never changes its schema, and any tag name is kept
as it is: names that differ only in case or blanks stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.sources.sinks import path_exists

CELL = "struct<t: bigint, v: double>"
CELLS_SCHEMA = "site string, line string, time timestamp, slice long, cells variant"
KEYS = ["site", "line", "time"]


def second_cells(values: DataFrame) -> DataFrame:
    """One row per site, line and second with its `cells`; `values` has tag_id, ts_ns, time and num.

    Of several readings of a tag in one second the latest counts, then the
    larger value.  Readings without a tag have no cell.
    """
    second = F.date_trunc("second", F.col("time")).alias("time")
    latest = (values.where("tag_id is not null").groupBy("site", "line", second, "tag_id")
              .agg(F.max(F.struct(F.col("ts_ns").alias("t"), F.col("num").alias("v"))).alias("cell")))
    entries = F.map_from_entries(F.collect_list(F.struct("tag_id", "cell")))
    return latest.groupBy(*KEYS).agg(F.to_variant_object(entries).alias("cells"))


def append_cells(values: DataFrame, table: str, slice_no: int) -> None:
    """Add the readings of one slice to the stored table; repeating a slice replaces it."""
    (second_cells(values).withColumn("slice", F.lit(slice_no).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice").parquet(table))


def _later(a: Column, b: Column) -> Column:
    """Members of both objects; for a tag in both, the later reading, then the larger value."""
    return F.map_zip_with(a, b, lambda _, x, y: F.greatest(x, y))


def merged_cells(spark: SparkSession, table: str) -> DataFrame:
    """The stored table with one row per second: rows that slices added to one second are united."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], CELLS_SCHEMA).drop("slice")
    kind = f"map<string, {CELL}>"
    rows = spark.read.schema(CELLS_SCHEMA).parquet(table)
    # A second has one row for each slice with readings of it, so the lists stay short.
    parts = rows.groupBy(*KEYS).agg(F.collect_list(F.col("cells").cast(kind)).alias("parts"))
    united = F.aggregate(F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0)), _later)
    return parts.select(*KEYS, F.to_variant_object(united).alias("cells"))


def cell_value(tag: str, cells: str = "cells") -> Column:
    """The value of one tag as a double, null where the second has none."""
    if "'" not in tag:
        return F.variant_get(F.col(cells), f"$['{tag}'].v", "double")
    if '"' not in tag:
        return F.variant_get(F.col(cells), f'$["{tag}"].v', "double")
    return F.col(cells).cast(f"map<string, {CELL}>")[F.lit(tag)]["v"]


def stored_tags(rows: DataFrame) -> list[str]:
    """All tags with a cell, sorted; tags are a small dictionary."""
    tags = rows.select(F.explode(F.map_keys(F.col("cells").cast(f"map<string, {CELL}>"))).alias("tag")).distinct()
    return sorted(r["tag"] for r in tags.collect())


def tag_columns(rows: DataFrame, tags: list[str]) -> DataFrame:
    """The wide view: one double column per tag.

    Most stores tell columns apart without case.  Where tags differ only in
    case, or equal a key column, later ones get a number: `TAG`, `tag (2)`.
    """
    taken, columns = {k.lower() for k in KEYS}, []
    for tag in tags:
        name, number = tag, 2
        while name.lower() in taken:
            name, number = f"{tag} ({number})", number + 1
        taken.add(name.lower())
        columns.append(cell_value(tag).alias(name))
    return rows.select(*KEYS, *columns)
