"""Result sinks: measurements, headed CSV exports and scratch tables.

A measurement is a Parquet dataset `<store>/<name>` partitioned by UTC
date of its time column.  Writers append; a run that must not mix with an
earlier one writes to a folder of its own (`pulpline.session.run_folder`).
Nothing here ever writes over the path a job is reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Upper bound of rows per written file, so a hot partition value still
# lands in files of bounded size.
MAX_RECORDS_PER_FILE = 5_000_000


def measurement_path(store: str, name: str) -> str:
    return os.path.join(store, name)


def gathered(df: DataFrame, partition_cols: list[str] | None) -> DataFrame:
    """Bring the rows of one partition folder together before a write.

    Otherwise every task would add a small file to every folder.  A value with
    very many rows is still spread over several tasks.
    """
    return df.hint("rebalance", *[F.col(f"`{c}`") for c in partition_cols]) if partition_cols else df


def write_measurement(df: DataFrame, store: str, name: str,
                      time_col: str | None = "time", mode: str = "append",
                      partition_cols: list[str] | None = None) -> str:
    """Append `df` to the measurement `name` of `store`; returns its path."""
    path = measurement_path(store, name)
    out = df
    parts = list(partition_cols or [])
    if time_col is not None:
        out = out.withColumn("date", F.to_date(F.col(time_col)))
        parts.append("date")
    out = gathered(out, parts)
    writer = out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def read_measurement(spark: SparkSession, store: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a measurement with the columns and types that it was written with.

    Types read off folder names would turn a text such as 007 into a number.
    """
    return spark.read.schema(schema).parquet(measurement_path(store, name)).select(*schema.names)


def stored_measurement(df: DataFrame, store: str, name: str, time_col: str | None = "time",
                       partition_cols: list[str] | None = None) -> DataFrame:
    """Append `df` to a measurement and return the measurement."""
    write_measurement(df, store, name, time_col=time_col, partition_cols=partition_cols)
    return read_measurement(df.sparkSession, store, name, df.schema)


def write_csv(df: DataFrame, path: str, partition_cols: list[str] | None = None,
              single_file: bool = False) -> str:
    """Export `df` as headed CSV.

    `partition_cols` gives one folder (and file set) per value, e.g. one per
    site.  `single_file` funnels a report through one writer task and is
    only meant for bounded reports such as a ranked driver list.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", True)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.csv(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job adds to; empty as long as nothing has been written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [e.getPath().getName() for e in entries if e.isDirectory()]


def drop_measurement(spark: SparkSession, store: str, name: str) -> None:
    """Remove a scratch measurement this process wrote to `store`."""
    path = measurement_path(store, name)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def materialize(df: DataFrame, folder: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet to `folder` and return the table read back.

    Used for job results: the written table is the job's output, and the
    read-back cuts the lineage so later actions do not recompute the plan.
    """
    writer = gathered(df, partition_cols).write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(folder)
    spark = df.sparkSession
    back = spark.read.schema(df.schema).parquet(folder)  # a text partition value like 007 stays text
    return back.select(*df.columns)


def to_points(df: DataFrame, measurement: str, tags: list[str], fields: list[str],
              time: str | None = None) -> DataFrame:
    """Tagged points: measurement, a tag map, a field map without nulls, and time.

    A missing time column stamps the points with the time they are built.
    """
    tag_map = F.create_map(*[x for t in tags for x in (F.lit(t), F.col(f"`{t}`").cast("string"))])
    field_map = F.map_filter(
        F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f"`{f}`").cast("double"))]),
        lambda k, v: v.isNotNull())
    stamp = F.coalesce(F.col(time), F.current_timestamp()) if time else F.current_timestamp()
    return df.select(F.lit(measurement).alias("measurement"), tag_map.alias("tags"),
                     field_map.alias("fields"), stamp.alias("time"))
