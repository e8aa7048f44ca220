"""Continuous long-to-wide merge of arriving historian readings.

Per (site, line) the readings are taken in rid order with a cursor c (the
last written second) and the newest second m of a valid reading.  A reading
at or before c is late and dropped.  A point stored again while its second is
pending replaces the earlier copy.  After each reading every pending second
strictly before m - delay that has a valid value is written with its cells,
and never changes again.

Each micro-batch applies the rule to all of its readings at once, with
aggregates and prefix maxima over blocks of seconds or rids:

* a second falls due at the first valid reading of a second later than its own
  plus the delay;
* it is written then, or at its first valid reading after that, if no earlier
  written second overtook it;
* the cursor before a reading is the newest second written before it.

So a busy site and line is worked on by many tasks.  What a batch leaves behind
(m, c and the valid points of pending seconds) is a small stored table, from
which the next batch goes on.  Results do not depend on how readings are split
into batches, and a repeated batch replaces what it wrote before.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulpline.functions.timefn import from_epoch
from pulpline.functions.values import OK, value_number, value_status
from pulpline.operators.lookup import sized_broadcast
from pulpline.operators.merge import RID_BLOCK, block_prefix_max
from pulpline.operators.points import mapped_readings
from pulpline.sources.sinks import folder_names, path_exists, stored_table

KEYS = ["site", "line"]
POINT_SCHEMA = "site string, line string, rid long, tag_id string, name string, ts_ns long, num double, ok boolean, sec long"
STATE_SCHEMA = "site string, line string, m long, c long"
#: The rid of points carried over from earlier batches: before any reading.
CARRIED = -(1 << 62)
BLOCK_SECONDS = 3600
LINES = "lines"


def merge_stream(readings: DataFrame, tag_map: DataFrame, line: str | None = "onp", keep_unmapped: bool = False) -> DataFrame:
    """The stream's readings as points with signal names, values and seconds.

    Without a `line`, every line is merged.  With `keep_unmapped`, a tag that the
    tag map lacks keeps its own name instead of being left out.
    """
    wanted = readings.select("rid", "site", "line", "ts_ns", "tag_id", "value")
    if line is not None:
        wanted = wanted.where(F.col("line") == line)
    if keep_unmapped:
        names = sized_broadcast(tag_map.select("line", F.col("raw_tag").alias("tag_id"), "name"))
        mapped = wanted.join(names, ["line", "tag_id"], "left").withColumn("name", F.coalesce("name", "tag_id"))
    else:
        mapped = mapped_readings(wanted, tag_map, lines=None if line is None else [line], scan_filter=False)
    return mapped.select("site", "line", "rid", "tag_id", "name", "ts_ns", value_number(F.col("value")).alias("num"),
                         (value_status(F.col("value")) == OK).alias("ok"), F.unix_seconds(from_epoch(F.col("ts_ns"), "ns")).alias("sec"))


@dataclass
class Step:
    """What one batch of points leads to."""
    written: DataFrame  # site, line, time and cells (name -> value)
    late: DataFrame     # rid, site, line, tag_id, time, cursor, lag_seconds
    state: DataFrame    # site, line, m, c
    pending: DataFrame  # valid points of seconds that are not due


def due_seconds(points: DataFrame, state: DataFrame, delay: int) -> DataFrame:
    """Per second with points: `due`, the rid at which it falls due, null if this batch does not get there."""
    seconds = points.groupBy(*KEYS, "sec").agg(F.min(F.when(F.col("ok") & (F.col("rid") > CARRIED), F.col("rid"))).alias("first"))
    # In falling order of time, a second comes after all valid readings later than itself plus the delay.
    asked = seconds.select(*KEYS, "sec", (-2 * (F.col("sec") + delay)).alias("place"), F.lit(None).cast("long").alias("early"))
    valid = seconds.where("first is not null").select(*KEYS, F.lit(None).cast("long").alias("sec"), (1 - 2 * F.col("sec")).alias("place"), (-F.col("first")).alias("early"))
    ordered = asked.unionByName(valid).withColumn("block", F.floor(F.col("place") / (2 * BLOCK_SECONDS)))
    found = block_prefix_max(ordered, KEYS, "block", "early", "due", "place").where("sec is not null")
    overdue = F.coalesce(F.col("m") > F.col("sec") + delay, F.lit(False))
    return found.join(state, KEYS, "left").select(*KEYS, "sec", "c", F.when(overdue, F.lit(CARRIED)).otherwise(-F.col("due")).alias("due"))


def advance(points: DataFrame, state: DataFrame, delay: int, keep: Callable[[DataFrame, str], DataFrame]) -> Step:
    """Apply the rule to the points of a batch and those carried over.  `keep` stores an intermediate table."""
    due = due_seconds(points, state, delay)
    one = [*KEYS, "sec", "c", "due", "tag_id", "ts_ns"]
    upto = F.col("due").isNull() | (F.col("rid") <= F.col("due"))
    # Of each point the last copy by the time its second is due, and the first valid one after that.
    copies = points.join(due, [*KEYS, "sec"]).groupBy(*one).agg(
        F.max_by(F.struct("ok", "num", "name"), F.when(upto, F.col("rid"))).alias("last"), F.min(F.when(~upto & F.col("ok"), F.col("rid"))).alias("after"))
    copies = keep(copies, "copies")
    pending = copies.where("due is null and last.ok").select(*KEYS, F.lit(CARRIED).alias("rid"), "tag_id", "last.name", "ts_ns", "last.num", F.lit(True).alias("ok"), "sec")

    closing = (copies.where("due is not null").groupBy(*KEYS, "sec", "c", "due").agg(F.coalesce(F.max("last.ok"), F.lit(False)).alias("ready"), F.min("after").alias("after"))
               .select(*KEYS, "sec", "c", F.when(F.col("ready"), F.col("due")).otherwise(F.col("after")).alias("at")).where("at is not null"))
    # Seconds written at one reading do not overtake each other: the earlier ones come first.
    closing = closing.withColumn("order", F.struct("at", "sec")).withColumn("block", F.floor(F.col("at") / RID_BLOCK))
    closing = block_prefix_max(closing, KEYS, "block", "sec", "before", "order")
    written = keep(closing.where(F.col("sec") > F.coalesce(F.greatest("before", "c"), F.lit(CARRIED))).select(*KEYS, "sec", "at"), "written")

    last = F.max_by(F.struct("ok", "num"), F.when(F.col("rid") <= F.col("at"), F.col("rid"))).alias("last")
    cells = points.join(written, [*KEYS, "sec"]).groupBy(*KEYS, "sec", "name", "tag_id", "ts_ns").agg(last).where("last.ok")
    cells = cells.groupBy(*KEYS, "sec", "name").agg(F.max(F.struct("ts_ns", "last.num"))["num"].alias("value"))
    rows = cells.groupBy(*KEYS, F.timestamp_seconds("sec").alias("time")).agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("cells"))

    fresh = points.where(F.col("rid") > CARRIED)
    events = fresh.select(*KEYS, "rid", "tag_id", "ts_ns", "sec", F.lit(0).alias("after"), F.lit(None).cast("long").alias("reached")).unionByName(
        written.select(*KEYS, F.col("at").alias("rid"), F.lit(1).alias("after"), F.col("sec").alias("reached")), allowMissingColumns=True)
    events = events.withColumn("order", F.struct("rid", "after")).withColumn("block", F.floor(F.col("rid") / RID_BLOCK))
    seen = block_prefix_max(events, KEYS, "block", "reached", "before", "order").where("after = 0").join(state.select(*KEYS, "c"), KEYS, "left")
    late = seen.withColumn("cursor", F.greatest("before", "c")).where("sec <= cursor").select(
        "rid", *KEYS, "tag_id", from_epoch(F.col("ts_ns"), "ns").alias("time"), F.timestamp_seconds("cursor").alias("cursor"), (F.col("cursor") - F.col("sec")).alias("lag_seconds"))

    none = F.lit(None).cast("long")
    reached = (state.unionByName(fresh.where("ok").select(*KEYS, F.col("sec").alias("m"), none.alias("c")))
               .unionByName(written.select(*KEYS, none.alias("m"), F.col("sec").alias("c"))))
    return Step(rows, late, reached.groupBy(*KEYS).agg(F.max("m").alias("m"), F.max("c").alias("c")), pending)


def _start(readings: DataFrame, out: str, checkpoint: str, delay: int, available_now: bool, write: Callable[[Step, int], None]) -> StreamingQuery:
    """Take every batch one step on from the state that the batch before it left in `out`."""
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def keep(df: DataFrame, name: str) -> DataFrame:
            path = os.path.join(out, "steps", str(batch_id), name)
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        earlier = max((int(name) for name in folder_names(spark, os.path.join(out, "steps")) if int(name) < batch_id), default=None)

        def left(name: str, schema: str) -> DataFrame:
            if earlier is None:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(os.path.join(out, "steps", str(earlier), name))

        points = keep(batch.select(*left("pending", POINT_SCHEMA).columns).unionByName(left("pending", POINT_SCHEMA)), "points")
        step = advance(points, left("state", STATE_SCHEMA), delay, keep)
        write(step, batch_id)
        keep(step.pending, "pending")
        keep(step.state, "state")

    writer = readings.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    return writer.start()


def start_merge_stream(readings: DataFrame, names: list[str], out: str, checkpoint: str, delay_seconds: int = 0,
                       available_now: bool = True) -> StreamingQuery:
    """Append written seconds (`wide`) and late readings (`late`) to tables in `out`, each batch exactly once."""
    def write(step: Step, batch_id: int) -> None:
        wide = step.written.select(*KEYS, "time", *[F.col("cells")[n].alias(n) for n in names])
        for name, frame in (("wide", wide), ("late", step.late)):
            (frame.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(os.path.join(out, name)))

    return _start(readings, out, checkpoint, delay_seconds, available_now, write)


def merged_seconds(spark: SparkSession, names: list[str], out: str) -> DataFrame:
    """The wide table that `start_merge_stream` writes; empty as long as no second is written."""
    schema = "site string, line string, time timestamp, " + ", ".join(f"{quoted(n)} double" for n in names)
    return stored_table(spark, os.path.join(out, "wide"), schema).select(*KEYS, "time", *[quoted(n) for n in names])


@contextmanager
def exact_column_names(spark: SparkSession) -> Iterator[None]:
    """Tell columns apart by case while wide tables with raw tag names are written or read."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def start_growing_tables(readings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append written seconds to one wide table per line, whose columns grow with the signals seen.

    Each batch adds files with the columns it has values for; earlier files are
    never rewritten and read null in later columns.  A repeated batch replaces
    its own folder, so no second is lost or doubled.
    """
    def write(step: Step, batch_id: int) -> None:
        rows = step.written.persist()
        # Lines and their signals are small dictionaries.
        columns: dict[str, list[str]] = {}
        for r in rows.select("line", F.explode(F.map_keys("cells")).alias("name")).distinct().collect():
            columns.setdefault(r["line"], []).append(r["name"])
        with exact_column_names(rows.sparkSession):
            for line, names in columns.items():
                wide = rows.where(F.col("line") == line).select(
                    F.struct("site", "time").alias("row"),
                    F.struct(*[F.col("cells")[F.lit(n)].alias(n) for n in sorted(names)]).alias("signals"))
                wide.write.mode("overwrite").parquet(os.path.join(out, LINES, quote(line, safe=""), f"batch={batch_id}"))
        rows.unpersist()

    return _start(readings, out, checkpoint, 0, available_now, write)


def column_report(spark: SparkSession, out: str, lines: list[str], report: str) -> DataFrame:
    """Per site, line and column of the growing tables: cells, mean, first and last second."""
    with exact_column_names(spark):
        for line in lines:
            path = os.path.join(out, LINES, quote(line, safe=""))
            if not path_exists(spark, path):
                continue
            table = spark.read.option("mergeSchema", True).parquet(path)
            cells = F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"signals.{quoted(n)}").alias("value"))
                              for n in table.schema["signals"].dataType.names])
            long = table.select("row.site", "row.time", F.inline(cells)).where(F.col("value").isNotNull())
            (long.groupBy("site", F.lit(line).alias("line"), "column")
             .agg(F.count("*").alias("cells"), F.avg("value").alias("mean_value"),
                  F.min("time").alias("first_time"), F.max("time").alias("last_time"))
             .write.mode("append").parquet(report))
    schema = ("site string, line string, column string, cells long, mean_value double, "
              "first_time timestamp, last_time timestamp")
    return spark.read.schema(schema).parquet(report) if path_exists(spark, report) else spark.createDataFrame([], schema)
