"""Jobs over meter notifications.

* `meter_notification_parse` — accepted notifications as load readings.
* `meter_rejects` — request messages that cannot be parsed, quarantined.
* `meter_acks` — one success acknowledgement per accepted message.
* `meter_poll_cycles` — readings grouped into polling cycles opened by the
  main incomer load, with each cycle's size, span and completeness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.operators.series import neighbours_before
from pulpline.session import run_folder
from pulpline.sources.messages import (REPLY_FROM, REPLY_TO, REPLY_TOPIC, acknowledgements, accepted_readings,
                                       rejected_messages)
from pulpline.sources.sinks import materialize
from pulpline.sources.tables import read_table

CYCLE_MARKER = "31HT-MAIN"
CYCLE_LOADS = 66

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_CIN = "$.pc.\"m2m:sgn\".nev.rep.\"m2m:cin\""
MESSAGES_SQL = f"""
valid AS (
  SELECT topic, payload, received_at, json(payload) AS doc
  FROM meter_messages WHERE coalesce(json_valid(payload), false)
),
fields AS (
  SELECT topic, payload, received_at, starts_with(topic, '/oneM2M/req/') AS request,
    json_type(doc) = 'OBJECT' AS is_object,
    CASE WHEN json_type(doc, '$.op') IN ('UBIGINT', 'BIGINT') THEN json_extract(doc, '$.op')::BIGINT END AS op,
    json_extract_string(doc, '$.rqi') AS rqi,
    json_extract_string(doc, '$.pc."m2m:sgn".sur') AS sur,
    json_extract_string(doc, '{_CIN}.rn') AS rn,
    json_extract_string(doc, '{_CIN}.con.C_I_3PM_AVG') AS cur,
    json_extract_string(doc, '{_CIN}.con.C_KW_TOT_AVG') AS pwr
  FROM valid
  UNION ALL
  SELECT topic, payload, received_at, starts_with(topic, '/oneM2M/req/'), false,
         NULL, NULL, NULL, NULL, NULL, NULL
  FROM meter_messages WHERE NOT coalesce(json_valid(payload), false)
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'payload is not a JSON object'
         WHEN sur IS NULL THEN 'missing sur' WHEN rn IS NULL THEN 'missing rn'
         WHEN cur IS NULL THEN 'missing C_I_3PM_AVG' WHEN pwr IS NULL THEN 'missing C_KW_TOT_AVG'
         WHEN NOT regexp_matches(trim(rn), '^[+-]?[0-9]+$') THEN 'rn is not a whole number'
         WHEN NOT regexp_matches(trim(cur), '{_NUM}') THEN 'C_I_3PM_AVG is not a finite number'
         WHEN NOT regexp_matches(trim(pwr), '{_NUM}') THEN 'C_KW_TOT_AVG is not a finite number'
    END AS reason,
    request AND (NOT is_object OR op = 5) AS candidate
  FROM fields
),
accepted AS (
  SELECT rqi, split_part(sur, '/', 3) AS site, split_part(sur, '/', 4) AS device,
         split_part(sur, '/', 5) AS load, make_timestamp(trim(rn)::BIGINT * 1000) AS time,
         trim(cur)::DOUBLE AS current, trim(pwr)::DOUBLE AS power, received_at
  FROM classified WHERE candidate AND reason IS NULL
)
"""

METER_NOTIFICATION_PARSE_SQL = "WITH " + MESSAGES_SQL + "SELECT * FROM accepted"
METER_REJECTS_SQL = ("WITH " + MESSAGES_SQL
                     + "SELECT topic, payload, received_at, reason FROM classified "
                       "WHERE candidate AND reason IS NOT NULL")

METER_ACKS_SQL = ("WITH " + MESSAGES_SQL + """
SELECT rqi, received_at, CAST(2001 AS INTEGER) AS rsc, '/oneM2M/resp/cse-site/energy-analyzer/json' AS topic,
       CAST(json_object('rsc', 2001, 'to', '/cse-site', 'fr', 'energy-analyzer', 'rqi', rqi, 'pc', '') AS VARCHAR)
         AS body
FROM accepted
""")

METER_POLL_CYCLES_SQL = "WITH " + MESSAGES_SQL + f"""
, firsts AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY rqi ORDER BY received_at) = 1),
ordered AS (
  SELECT *, sum(CASE WHEN starts_with(load, '{CYCLE_MARKER}') THEN 1 ELSE 0 END)
            OVER (PARTITION BY site ORDER BY time, load, rqi ROWS UNBOUNDED PRECEDING) AS cycle
  FROM firsts
)
SELECT site, min(time) FILTER (WHERE starts_with(load, '{CYCLE_MARKER}')) AS cycle_start,
       count(*) AS messages, count(DISTINCT load) AS loads, max(time) AS last_time,
       (epoch_us(max(time)) - epoch_us(min(time) FILTER (WHERE starts_with(load, '{CYCLE_MARKER}')))) / 1e6
         AS span_seconds,
       count(DISTINCT load) = {CYCLE_LOADS} AS complete
FROM ordered WHERE cycle > 0 GROUP BY site, cycle
"""


def meter_notification_parse(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_readings(read_table(spark, folder, "meter_messages"))


def meter_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages with their raw text, written to a quarantine table."""
    rejects = rejected_messages(read_table(spark, folder, "meter_messages"))
    path = os.path.join(run_folder(spark, "meter_rejects"), "rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def meter_acks(spark: SparkSession, folder: str, to: str = REPLY_TO, fr: str = REPLY_FROM,
               topic: str = REPLY_TOPIC) -> DataFrame:
    """Store the accepted readings, then write one acknowledgement for each to an outbox."""
    out = run_folder(spark, "meter_acks")
    stored = materialize(accepted_readings(read_table(spark, folder, "meter_messages")), os.path.join(out, "points"))
    return materialize(acknowledgements(stored, to, fr, topic), os.path.join(out, "outbox"))


def cycle_messages(readings: DataFrame, marker: str = CYCLE_MARKER, block_seconds: int = 3600) -> DataFrame:
    """Each message (a request id once) with the marker message that opened its cycle.

    Messages are in (time, load, rqi) order per site, and each takes the latest
    marker at or before it; the lookup runs in hourly blocks with the carry-in
    from earlier blocks, so no task orders a whole site.  Messages before a
    site's first marker are left out.
    """
    first = (readings.groupBy("rqi")
             .agg(F.min_by(F.struct("site", "device", "load", "time"), "received_at").alias("r"))
             .select("rqi", "r.site", "r.device", "r.load", "r.time"))
    ordered = first.withColumn("ord", F.struct("time", "load", "rqi"))
    ordered = ordered.withColumn("opens", F.when(F.col("load").startswith(marker), F.col("time")))
    ordered = ordered.withColumn("block", F.call_function(
        "div", F.unix_seconds(F.col("time")), F.lit(block_seconds)))
    tagged = neighbours_before(ordered, ["site"], "block", "ord", ["opens"])
    return tagged.withColumn("cycle", F.col("_prev_opens")["k"]).where(F.col("cycle").isNotNull())


def poll_cycles(readings: DataFrame, marker: str = CYCLE_MARKER,
                expected: int = CYCLE_LOADS, block_seconds: int = 3600) -> DataFrame:
    """Size, span and completeness of each site's cycles."""
    cycles = cycle_messages(readings, marker, block_seconds)
    return (cycles.groupBy("site", "cycle")
            .agg(F.count("*").alias("messages"), F.count_distinct("load").alias("loads"),
                 F.max("time").alias("last_time"))
            .select("site", F.col("cycle.time").alias("cycle_start"), "messages", "loads", "last_time",
                    ((F.unix_micros("last_time") - F.unix_micros(F.col("cycle.time"))) / 1e6)
                    .alias("span_seconds"),
                    (F.col("loads") == expected).alias("complete")))


def meter_poll_cycles(spark: SparkSession, folder: str, marker: str = CYCLE_MARKER,
                      expected: int = CYCLE_LOADS) -> DataFrame:
    return poll_cycles(accepted_readings(read_table(spark, folder, "meter_messages")), marker, expected)
