"""Polling cycles of meter readings, kept up to date on a stream.

A load whose name starts with the marker opens a cycle; every following
message of the site belongs to the latest opened cycle.  Messages arrive out of
order, so each waits until the stream's clock, the newest message's time less the
lateness, has passed it.  The messages that are due are then taken in
(time, load, rqi) order: a marker closes the open cycle and opens the next.
A cycle also closes once its site has been silent for long enough, so the last
cycle of a site is reported without another message from it.  Redelivered
messages are dropped by request id within the watermark.

Each micro-batch applies the rule to all due messages at once, in blocks of an
hour with the carry-in from earlier blocks, so a busy site is worked on by many
tasks.  What a batch leaves behind (waiting messages and a row per open cycle) is a
stored table, from which the next batch goes on.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.series import neighbours_before, previous_row
from pulpline.sources.messages import parse_notifications
from pulpline.sources.sinks import folder_names, stored_table

CYCLE_SCHEMA = ("site string, cycle_start timestamp, messages long, loads long, last_time timestamp, "
                "span_seconds double, complete boolean")
MESSAGE_SCHEMA = "site string, load string, time timestamp, rqi string"
OPEN_SCHEMA = ("site string, opener struct<time: timestamp, load: string, rqi: string>, messages long, "
               "loads array<string>, last_time timestamp")
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MINUTE_MS = 60_000
BLOCK_SECONDS = 3600
STEPS = "_steps"  # readers of the result table pass over names with an underscore


@dataclass
class CycleStream:
    """Accepted messages, each request id once, and the rule that cuts them into cycles."""
    messages: DataFrame
    marker: str
    expected: int
    lateness: str
    silence_ms: int

    def silent_from(self, last: Column) -> Column:
        """The first full minute, in ms, at which a site without a message since `last` counts as silent."""
        return F.ceil((F.unix_millis(last) + self.silence_ms) / MINUTE_MS) * MINUTE_MS


def poll_cycle_stream(messages: DataFrame, marker: str = "31HT-MAIN", expected: int = 66, lateness: str = "6 hours",
                      silence_hours: float = 24) -> CycleStream:
    """Polling cycles per site, to be started with `start_poll_cycles`.

    A cycle closes with the site's next marker, or once the clock is
    `silence_hours` past its last message.
    """
    parsed = parse_notifications(messages).withWatermark("time", lateness)
    accepted = (parsed.where(F.col("outcome") == "accepted")
                .dropDuplicatesWithinWatermark(["rqi"])
                .select("site", "load", "time", "rqi"))
    return CycleStream(accepted, marker, expected, lateness, int(silence_hours * 3_600_000))


def extend_cycles(due: DataFrame, opened: DataFrame, rule: CycleStream) -> DataFrame:
    """The open cycles with the due messages added, and the cycles that these open.

    A message after a silence belongs to no cycle until the next marker.  Such
    messages form groups of their own, with `real` false.
    """
    at, none = F.struct("time", "load", "rqi"), F.lit(None).cast("string")
    fresh = due.select("site", at.alias("at"), F.when(F.col("load").startswith(rule.marker), at).alias("opener"), F.lit(1).alias("n"))
    carried = opened.select("site", F.struct(F.col("last_time").alias("time"), none.alias("load"), none.alias("rqi")).alias("at"),
                            "opener", F.lit(0).alias("n"))
    # A struct is never null, so messages without a site form a series like any other.
    events = (fresh.unionByName(carried).withColumn("series", F.struct("site"))
              .withColumn("block", F.call_function("div", F.unix_seconds("at.time"), F.lit(BLOCK_SECONDS))))
    events = previous_row(events, ["series"], "block", "at", [])
    silence = F.unix_millis("at.time") >= rule.silent_from(F.col("_before.at.time"))
    events = events.withColumn("starts", F.when(F.col("opener").isNotNull(), F.struct("opener", F.lit(True).alias("real")))
                               .when(silence, F.struct(F.col("at").alias("opener"), F.lit(False).alias("real"))))
    member = neighbours_before(events, ["series"], "block", "at", ["starts"]).where("_prev_starts is not null")
    groups = (member.groupBy("site", "_prev_starts.v.opener", "_prev_starts.v.real")
              .agg(F.sum("n").alias("messages"), F.collect_set("at.load").alias("loads"), F.max("at.time").alias("last_time")))
    return (groups.unionByName(opened.withColumn("real", F.lit(True))).groupBy("site", "opener", "real")
            .agg(F.sum("messages").alias("messages"), F.array_distinct(F.flatten(F.collect_list("loads"))).alias("loads"),
                 F.max("last_time").alias("last_time")))


def start_poll_cycles(cycles: CycleStream, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed cycles to the Parquet table `out`, each once."""
    def take(batch: DataFrame, batch_id: int) -> None:
        spark, steps = batch.sparkSession, os.path.join(out, STEPS)

        def keep(df: DataFrame, *name: str) -> DataFrame:
            path = os.path.join(steps, *name)
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        arrived = keep(batch, "arrived", str(batch_id))
        clock = F.expr(f"unix_millis(max(time) - INTERVAL '{cycles.lateness}')")
        newest = arrived.agg(clock).first()[0]
        if newest is None:
            return
        done = [int(name) for name in folder_names(spark, os.path.join(steps, "open"))]
        earlier = str(max((number for number in done if number < batch_id), default="none"))
        waiting = stored_table(spark, os.path.join(steps, "waiting", earlier), MESSAGE_SCHEMA)
        opened = stored_table(spark, os.path.join(steps, "open", earlier), OPEN_SCHEMA)
        # The newest message always waits, so the clock before this batch can be told from those waiting.
        before = waiting.agg(clock).first()[0]
        now = newest if before is None else max(before, newest)
        time = F.unix_millis("time")
        messages = waiting.unionByName(arrived if before is None else arrived.where(time >= before))

        groups = keep(extend_cycles(messages.where(time < now), opened, cycles), "cycles", str(batch_id))
        latest = sized_broadcast(groups.groupBy(F.struct("site").alias("series")).agg(F.max("opener").alias("latest")))
        ends = (F.col("opener") < F.col("latest")) | (cycles.silent_from(F.col("last_time")) <= now)
        known = groups.where("real").withColumn("series", F.struct("site")).join(latest, "series").withColumn("closed", ends)
        start = F.col("opener.time")
        (known.where("closed")
         .select("site", start.alias("cycle_start"), "messages", F.size("loads").cast("long").alias("loads"), "last_time",
                 ((F.unix_micros("last_time") - F.unix_micros(start)) / 1e6).alias("span_seconds"),
                 (F.size("loads") == cycles.expected).alias("complete"))
         .write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}")))
        keep(messages.where(time >= now), "waiting", str(batch_id))
        keep(known.where("not closed").select(*opened.columns), "open", str(batch_id))

    spark = cycles.messages.sparkSession
    before = spark.conf.get(STATE_STORE_CONF)
    writer = cycles.messages.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)  # a query takes the session's settings when it starts
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def closed_cycles(spark: SparkSession, out: str) -> DataFrame:
    """The cycles that `start_poll_cycles` has written; empty as long as none is."""
    columns = [c.split()[0] for c in CYCLE_SCHEMA.split(", ")]
    return stored_table(spark, out, CYCLE_SCHEMA).select(*columns)
