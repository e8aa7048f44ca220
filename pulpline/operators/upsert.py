"""Field-level upserts on an append-only update log.

Every write appends rows (key..., one column per field, seq), where `seq`
is the write sequence number and a field the write does not carry is null.
Resolving the log keeps, per key and field, the value of the latest write
that carried a non-null value: a later null never erases an earlier value,
and re-appending the same updates resolves to the same table.  The resolve
is one grouped aggregate with fixed-width buffers.

A log that only grows would be resolved from its first write every time.
`compact_updates` stores the resolved table as a snapshot, from which resolving
goes on with the later writes alone.  It waits until these have grown to a share
of the snapshot, so each row is rewritten a few times at most while a log grows
many times over.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.sources.sinks import folder_names, path_exists


def to_updates(df: DataFrame, keys: list[str], fields: list[str], seq: int,
               all_fields: list[str] | None = None) -> DataFrame:
    """Rows of one write, with every field of `all_fields` (null when not carried)."""
    columns = all_fields or fields
    carried = set(fields)
    return df.select(*keys, *[(F.col(f) if f in carried else F.lit(None)).cast("double").alias(f)
                              for f in columns], F.lit(seq).cast("long").alias("seq"))


def resolve_fields(log: DataFrame, keys: list[str], fields: list[str], *more: Column) -> DataFrame:
    """One row per key present in the log; the latest non-null write per field, and any `more` aggregates."""
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f) for f in fields]
    return log.groupBy(*keys).agg(*aggs, *more)


def append_update(log: str, df: DataFrame, keys: list[str], fields: list[str], all_fields: list[str]) -> int:
    """Append one write of `fields` to the update log at `log`; returns its sequence number.

    Every write gets a folder and a number of its own, one above the last, so a
    later write wins.  Of two writers that take the same number at once, the
    second fails and can be run again.
    """
    spark = df.sparkSession
    last = read_updates(spark, log).agg(F.max("seq")).first()[0] if path_exists(spark, log) else None
    seq = 0 if last is None else last + 1
    updates = to_updates(df, keys, fields, seq, all_fields).drop("seq")
    updates.write.mode("errorifexists").parquet(os.path.join(log, f"seq={seq}"))
    return seq


def read_updates(spark: SparkSession, log: str) -> DataFrame:
    """All writes of an update log, each row with the number of its write."""
    return spark.read.parquet(log).withColumn("seq", F.col("seq").cast("long"))


#: Below the log; readers of its writes skip names with an underscore.
SNAPSHOTS = "_snapshots"


def latest_snapshot(spark: SparkSession, log: str) -> tuple[int, str] | None:
    """Number of the last write in the newest finished snapshot, and its folder."""
    top = os.path.join(log, SNAPSHOTS)
    found = [(int(name.split("-")[0]), os.path.join(top, name)) for name in folder_names(spark, top)]
    # A snapshot that was broken off has no success mark.
    return next((s for s in sorted(found, reverse=True) if path_exists(spark, os.path.join(s[1], "_SUCCESS"))), None)


def _parts(spark: SparkSession, log: str) -> tuple[DataFrame | None, DataFrame]:
    """The newest snapshot, as one write with the number of its last one, and the writes after it."""
    snapshot = latest_snapshot(spark, log)
    writes = read_updates(spark, log)
    if snapshot is None:
        return None, writes
    last, folder = snapshot
    return spark.read.parquet(folder).withColumn("seq", F.lit(last).cast("long")), writes.where(F.col("seq") > last)


def compact_updates(spark: SparkSession, log: str, keys: list[str], fields: list[str], share: float = 0.25) -> bool:
    """Store a new snapshot of the log if the writes after the last one have at least `share` of its rows.

    Nothing is changed or removed: a reader may go on with an older snapshot,
    and a compaction that is broken off leaves no trace in results.
    """
    snapshot, later = _parts(spark, log)
    last, rows = later.agg(F.max("seq"), F.count("*")).first()
    if last is None or (snapshot is not None and rows < share * snapshot.count()):
        return False
    table = resolve_fields(later if snapshot is None else snapshot.unionByName(later), keys, fields)
    table.write.mode("errorifexists").parquet(os.path.join(log, SNAPSHOTS, f"{last}-{uuid.uuid4().hex[:12]}"))
    return True


def resolved_updates(spark: SparkSession, log: str, keys: list[str], fields: list[str]) -> DataFrame:
    """The table that the log stands for, from its newest snapshot and the later writes."""
    snapshot, later = _parts(spark, log)
    if snapshot is None:
        return resolve_fields(later, keys, fields)
    if later.isEmpty():
        return snapshot.select(*keys, *fields)
    return resolve_fields(snapshot.unionByName(later), keys, fields)
