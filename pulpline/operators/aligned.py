"""Measurements stored ready to be joined on their keys.

Rows are dealt into a fixed number of buckets by their keys when they are
written.  Tables with the same keys and number of buckets are then joined bucket
by bucket, as often as needed, without moving a row between machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUCKETS = 64


def store_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Write `df` to the new folder `path`, one sorted file per bucket, and name it `table` in the catalog."""
    (df.repartition(buckets, *keys).write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def open_bucketed(spark: SparkSession, table: str, path: str, schema: str, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Name a folder written by `store_bucketed` in a catalog that does not know it, such as that of another session."""
    by, place = ", ".join(keys), path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(table)


def align(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both measurements by equal keys; where one has no row, its columns are null."""
    return left.join(right, keys, "full_outer")
