"""Hourly energy per ton kept up to date from a stream of historian readings.

Readings arrive in store order.  The stream

1. takes event time from ts_ns and allows `lateness` for late readings;
2. keeps only readings of power and production tags (broadcast join with
   the tag map, a stream-static join);
3. folds readings into stored points in state, keyed by the point
   identity, so a copy stored again in a later batch replaces rather than
   adds (the largest rid wins), and emits each point once the watermark
   passes its time;
4. averages valid point values per (site, hour) and emits each hour once
   it is closed, appending it to the result table.

The file sink and the checkpoint make the result exactly-once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulpline.functions.kpi import energy_intensity
from pulpline.functions.timefn import from_epoch
from pulpline.functions.values import OK, value_number, value_status
from pulpline.operators.points import mapped_readings
from pulpline.plans.energy import POWER, PRODUCTION
from pulpline.sources.tables import TAG_READINGS_SCHEMA


def read_reading_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TAG_READINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def energy_per_ton_stream(readings: DataFrame, tag_map: DataFrame, lateness: str = "7 hours") -> DataFrame:
    """Streaming hourly power, production and kWh per ton, append mode."""
    timed = (readings.withColumn("time", from_epoch(F.col("ts_ns"), "ns"))
             .withWatermark("time", lateness))
    mapped = mapped_readings(timed.select("rid", "site", "line", "tag_id", "ts_ns", "time", "value"),
                             tag_map, names=[POWER, PRODUCTION], scan_filter=False)
    cleaned = (mapped.withColumn("status_code", value_status(F.col("value")))
               .withColumn("num", value_number(F.col("value"))))
    points = (cleaned.groupBy("site", "line", "tag_id", "name", "ts_ns", "time")
              .agg(F.max_by("num", "rid").alias("num"), F.max_by("status_code", "rid").alias("status_code")))
    valid = points.where(F.col("status_code") == OK)
    hourly = (valid.groupBy("site", F.window("time", "1 hour").alias("window"))
              .agg(F.avg(F.when(F.col("name") == POWER, F.col("num"))).alias("power"),
                   F.avg(F.when(F.col("name") == PRODUCTION, F.col("num"))).alias("production")))
    return (hourly.where(F.col("power").isNotNull())
            .select("site", F.col("window.start").alias("hour"), "power", "production",
                    energy_intensity(F.col("power"), F.col("production")).alias("kwh_per_ton")))


def start_energy_stream(stream: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append closed hours to the Parquet result table at `out`."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
