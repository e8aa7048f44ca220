"""Jobs over the benchmark epoch matrix (epoch seconds and ten series).

* `epoch_matrix_load` — ten named series keyed by time; a repeated second
  keeps the later line.
* `epoch_matrix_chunks` — each series packed into chunks of consecutive
  seconds, one record per chunk mapping epoch to value.
* `synthetic_time_sequence` — a dense position and a synthetic time that
  continues from file to file.
* `analysis_load_job` — the timed analysis job: earliest rows, row sum,
  exact seeded sample, written to a scratch table that is then dropped.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulpline.functions.values import row_sum
from pulpline.operators.sequence import assign_positions
from pulpline.session import run_folder
from pulpline.sources.sinks import drop_measurement, materialize, write_measurement
from pulpline.sources.tables import read_table

SERIES = [f"d{k}" for k in range(10)]
SERIES_PREFIX = "dataSet_"
CHUNK_SECONDS = 2000
SEQUENCE_START = 1462028400
ROW_BLOCK = 1 << 16

EPOCH_MATRIX_LOAD_SQL = """
WITH latest AS (
  SELECT * FROM epoch_matrix QUALIFY row_number() OVER (PARTITION BY file_name, epoch_s ORDER BY row_no DESC) = 1
)
SELECT file_name, 'dataSet_' || substr(series, 2) AS series, make_timestamp(epoch_s * 1000000) AS time, value
FROM latest UNPIVOT (value FOR series IN (d0, d1, d2, d3, d4, d5, d6, d7, d8, d9))
"""

SYNTHETIC_TIME_SEQUENCE_SQL = """
SELECT file_name, row_no, row_number() OVER (ORDER BY file_name, row_no) - 1 AS position,
       make_timestamp((1462028400 + row_number() OVER (ORDER BY file_name, row_no) - 1) * 1000000) AS time
FROM epoch_matrix
"""


def series_points(matrix: DataFrame) -> DataFrame:
    """file_name, series, epoch_s, time, value; the largest row_no wins a second."""
    latest = (matrix.groupBy("file_name", "epoch_s")
              .agg(*[F.max_by(c, "row_no").alias(c) for c in SERIES]))
    long = latest.unpivot(["file_name", "epoch_s"], SERIES, "column", "value")
    return (long.where(F.col("value").isNotNull())
            .select("file_name",
                    F.concat(F.lit(SERIES_PREFIX), F.substring("column", 2, 2)).alias("series"),
                    "epoch_s", F.timestamp_seconds("epoch_s").alias("time"), "value"))


def epoch_matrix_load(spark: SparkSession, folder: str) -> DataFrame:
    return series_points(read_table(spark, folder, "epoch_matrix")).drop("epoch_s")


def pack_chunks(points: DataFrame, size: int = CHUNK_SECONDS) -> DataFrame:
    """One record per (file_name, series, chunk) with its points as JSON.

    A chunk holds at most `size` seconds, so the collected list is bounded.
    """
    first = points.groupBy("file_name").agg(F.min("epoch_s").alias("e0"))
    chunked = (points.join(first, ["file_name"], "inner")
               .withColumn("chunk", F.call_function("div", F.col("epoch_s") - F.col("e0"), F.lit(size))))
    entry = F.struct(F.col("epoch_s").cast("string").alias("k"), F.col("value").alias("v"))
    return (chunked.groupBy("file_name", "series", "chunk")
            .agg(F.count("*").alias("points"), F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"),
                 F.to_json(F.map_from_entries(F.sort_array(F.collect_list(entry)))).alias("payload")))


def epoch_matrix_chunks(spark: SparkSession, folder: str, size: int = CHUNK_SECONDS) -> DataFrame:
    """Chunk records, written to the store table."""
    chunks = pack_chunks(series_points(read_table(spark, folder, "epoch_matrix")), size)
    out = os.path.join(run_folder(spark, "epoch_matrix_chunks"), "chunks")
    return materialize(chunks, out, partition_cols=["series"]).select(*chunks.columns)


def synthetic_sequence(matrix: DataFrame, start: int = SEQUENCE_START, step: int = 1) -> DataFrame:
    """Dense position over all files (byte order of file_name, then row_no)."""
    block = F.struct("file_name", F.call_function("div", F.col("row_no"), F.lit(ROW_BLOCK)))
    ranked = assign_positions(matrix.select("file_name", "row_no"), [], ["file_name", "row_no"], block)
    return ranked.select("file_name", "row_no", "position",
                         F.timestamp_seconds(F.lit(start) + F.col("position") * F.lit(step)).alias("time"))


def synthetic_time_sequence(spark: SparkSession, folder: str, start: int = SEQUENCE_START,
                            step: int = 1) -> DataFrame:
    return synthetic_sequence(read_table(spark, folder, "epoch_matrix"), start, step)


def earliest_rows(matrix: DataFrame, limit: int) -> DataFrame:
    """Per file, the first `limit` rows by (epoch_s, row_no)."""
    block = F.call_function("div", F.col("epoch_s"), F.lit(ROW_BLOCK))
    ranked = assign_positions(matrix, ["file_name"], ["epoch_s", "row_no"], block)
    return ranked.where(F.col("position") < limit)


def seeded_sample(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows per file, drawn without replacement.

    Rows are ordered by a seeded hash of their identity and the first n are
    taken, so every row is equally likely and a seed reproduces the draw.
    The ranked set per file is bounded by the row limit of the job.
    """
    key = F.xxhash64(F.lit(seed), F.col("file_name"), F.col("row_no"))
    order = Window.partitionBy("file_name").orderBy(key, F.col("row_no"))
    return rows.withColumn("_draw", F.row_number().over(order)).where(F.col("_draw") <= n).drop("_draw")


def analysis_job(matrix: DataFrame, limit: int = 150_000, sample: int = 1000, seed: int = 7) -> DataFrame:
    kept = earliest_rows(matrix, limit).withColumn("total", row_sum(F.col("d0"), F.col("d1")))
    drawn = seeded_sample(kept, sample, seed)
    return drawn.select("file_name", "row_no", F.timestamp_seconds("epoch_s").alias("time"), "d0", "d1", "total")


def analysis_load_job(spark: SparkSession, folder: str, limit: int = 150_000, sample: int = 1000,
                      seed: int = 7) -> DataFrame:
    """Run the analysis job, time it, write the sample to a scratch table and drop it.

    The drawn rows are kept as the job's result; elapsed seconds per file
    (one Spark job serves every file) go to a report table.
    """
    started = time.time()
    matrix = read_table(spark, folder, "epoch_matrix")
    out = run_folder(spark, "analysis_load_job")
    result = materialize(analysis_job(matrix, limit, sample, seed), os.path.join(out, "result"))
    scratch = os.path.join(out, "scratch")
    write_measurement(result, scratch, "analysis_sample", time_col="time")
    drop_measurement(spark, scratch, "analysis_sample")
    elapsed = time.time() - started
    (result.groupBy("file_name").agg(F.count("*").alias("rows"))
     .withColumn("elapsed_seconds", F.lit(elapsed)).write.parquet(os.path.join(out, "timing")))
    return result
