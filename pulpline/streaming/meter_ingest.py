"""Streaming ingest of meter notifications.

Messages are read as a stream with a declared schema.  Every micro-batch
is parsed with the batch rules (`pulpline.sources.messages`) and written
in this order:

1. accepted readings appended to the point table, partitioned by
   (batch_id, date);
2. rejected messages with their raw text;
3. acknowledgements to the outbox, only after the points are stored.

Each write replaces only the partitions of its own batch id, so a batch
replayed after a failure or restart neither loses nor repeats rows.  A
point (device, load, time) written again is replaced on read: the latest
received message wins, ties by the larger rqi.

`hourly_load_stream` keeps hourly means per load with a watermark: points
are de-duplicated in state until their time is past the allowed lateness,
then folded into hourly windows, each emitted once when it closes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulpline.sources.messages import acknowledgements, latest_points, parse_notifications
from pulpline.sources.sinks import stored_table
from pulpline.sources.tables import METER_MESSAGES_SCHEMA

POINTS, REJECTS, OUTBOX = "points", "rejects", "outbox"
POINTS_SCHEMA = ("rqi string, site string, device string, load string, time timestamp, current double, power double, "
                 "received_at timestamp")


def read_message_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving message files (Parquet) as a streaming DataFrame."""
    reader = spark.readStream.schema(METER_MESSAGES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _write_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    parsed = parse_notifications(batch).persist()
    try:
        accepted = parsed.where(F.col("outcome") == "accepted")
        points = accepted.select("rqi", "site", "device", "load", "time", "current", "power", "received_at")
        (points.withColumn("batch_id", F.lit(batch_id)).withColumn("date", F.to_date("time"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "date").parquet(os.path.join(out, POINTS)))
        (parsed.where(F.col("outcome") == "rejected")
         .select("topic", "payload", "received_at", "reason").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(out, REJECTS)))
        # Reached only once the points are stored.
        (acknowledgements(points).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(out, OUTBOX)))
    finally:
        parsed.unpersist()


def start_ingest(messages: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a message stream into point, reject and outbox tables."""
    writer = (messages.writeStream.foreachBatch(lambda df, bid: _write_batch(df, bid, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_points(spark: SparkSession, out: str) -> DataFrame:
    """Current points: one per (device, load, time), latest received wins."""
    return latest_points(stored_table(spark, os.path.join(out, POINTS), POINTS_SCHEMA))


def hourly_load_stream(messages: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Hourly (site, device, load) means of de-duplicated points, in append mode."""
    # The watermark sees every message with a time, so the stream's clock
    # advances even on messages that are then ignored.
    timed = (parse_notifications(messages).withWatermark("time", lateness)
             .where(F.col("outcome") == "accepted"))
    order = F.struct("received_at", "rqi")
    points = (timed.groupBy("device", "load", "time")
              .agg(F.max_by(F.struct("site", "current", "power"), order).alias("w")))
    hourly = (points.groupBy(F.col("w.site").alias("site"), "device", "load",
                             F.window("time", "1 hour").alias("window"))
              .agg(F.count("*").alias("points"), F.avg("w.current").alias("mean_current"),
                   F.avg("w.power").alias("mean_power")))
    return hourly.select("site", "device", "load", F.col("window.start").alias("hour"),
                         "points", "mean_current", "mean_power")
