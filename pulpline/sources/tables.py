"""Readers for the stored tables of a site folder.

Each table is one Parquet dataset `<folder>/<name>.parquet`.  Readers return
lazy DataFrames so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of `folder` by name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


TAG_READINGS_SCHEMA = T.StructType([
    T.StructField("rid", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("tag_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
])

METER_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
