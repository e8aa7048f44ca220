"""File readers: directory scans, text exports, headed and headerless CSV.

All readers return lazy DataFrames and run in parallel over files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulpline.functions.timefn import parse_time
from pulpline.functions.values import value_number
from pulpline.operators.lookup import sized_broadcast
from pulpline.session import reuse


def scan_directory(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Files of `folder` ending in `suffix`: path, name and stem, in name order.

    The stem (file name without the suffix) can name a measurement.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
             .option("recursiveFileLookup", "true").load(folder).select("path", "length"))
    name = F.substring_index(F.col("path"), "/", -1)
    stem = F.regexp_replace(name, re.escape(suffix) + "$", "")
    return files.select("path", name.alias("name"), stem.alias("stem"), "length").orderBy("name")


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text line: file_name, line_no (from 0) and the line.

    Lines end with a line feed and keep a carriage return before it (CRLF
    exports).  A large file is split over many tasks: a first pass counts the
    lines of every byte range, and a line's number is the running sum of the
    counts before its range plus its place in it.  No line is shuffled.
    """
    place = F.monotonically_increasing_id()  # grows with the lines of a range, which one task reads in order
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"), place.alias("place"), F.col("value").alias("line"))
    ranges = reuse(lines.groupBy("file_name", "start").agg(F.count("*").alias("n"), F.min("place").alias("first")))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file_name", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(sized_broadcast(ranges), ["file_name", "start"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first")).cast("int").alias("line_no"), "line")


def read_csv_series(spark: SparkSession, paths: str | list[str], time_col: str, fmt: str,
                    tz: str = "UTC") -> DataFrame:
    """Headed CSV as strings, time parsed and every other column cleaned to double."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    values = [value_number(F.col(f"`{c}`")).alias(c) for c in raw.columns if c != time_col]
    return raw.select(parse_time(F.col(time_col), fmt, tz).alias("time"), *values)


EPOCH_MATRIX_SCHEMA = T.StructType(
    [T.StructField("epoch_s", T.LongType())] + [T.StructField(f"d{k}", T.DoubleType()) for k in range(10)])


def read_epoch_matrix(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless CSV of epoch seconds and ten values, with its file name."""
    return (spark.read.schema(EPOCH_MATRIX_SCHEMA).option("header", False).csv(paths)
            .withColumn("file_name", F.col("_metadata.file_name")))
