"""Meter notifications from the message broker.

Each message is (topic, payload JSON text, received_at).  A data
notification sits under a request topic, is a JSON object with `op` equal to
the number 5, and carries the subscription path `sur` (site, device and
load at pieces 2, 3 and 4 of the path) and a content instance with the
epoch-millisecond name `rn` and the load current and power in `con`.

`parse_notifications` classifies every message as accepted, ignored or
rejected in one projection with `from_json` against a declared schema; no
Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulpline.functions.values import NUMBER_PATTERN

REQUEST_PREFIX = "/oneM2M/req/"
DATA_OP = 5
SUCCESS_CODE = 2001
# Reply addressing of acknowledgements: platform, this service, reply topic.
REPLY_TO = "/cse-site"
REPLY_FROM = "energy-analyzer"
REPLY_TOPIC = "/oneM2M/resp/cse-site/energy-analyzer/json"

CON_SCHEMA = T.StructType([T.StructField("C_I_3PM_AVG", T.StringType()),
                           T.StructField("C_KW_TOT_AVG", T.StringType())])
CIN_SCHEMA = T.StructType([T.StructField("rn", T.StringType()), T.StructField("con", CON_SCHEMA)])
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("op", T.LongType()),
    T.StructField("rqi", T.StringType()),
    T.StructField("pc", T.StructType([T.StructField("m2m:sgn", T.StructType([
        T.StructField("sur", T.StringType()),
        T.StructField("nev", T.StructType([T.StructField("rep", T.StructType([
            T.StructField("m2m:cin", CIN_SCHEMA)]))])),
    ]))])),
])

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _finite_decimal(text: Column) -> Column:
    """A plain decimal number that a double can hold; 1e999 cannot."""
    return F.trim(text).rlike(NUMBER_PATTERN) & (F.abs(F.trim(text).try_cast("double")) < float("inf"))


def parse_notifications(messages: DataFrame) -> DataFrame:
    """Every message with `outcome` ('accepted', 'ignored', 'rejected'),
    `reason` for rejects, and the parsed reading columns.

    Columns: topic, payload, received_at, outcome, reason, rqi, site,
    device, load, time, current, power.
    """
    msg = F.from_json(F.col("payload"), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    # As the only element of an array, the text must parse to its end.
    whole = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    is_object = F.json_object_keys(F.col("payload")).isNotNull() & F.coalesce(whole, F.lit(False)) & F.col("payload").rlike(r"\}\s*$")
    parsed = messages.select("topic", "payload", "received_at", msg.alias("m"), is_object.alias("is_object"))
    sgn = F.col("m.pc")["m2m:sgn"]
    cin = sgn["nev"]["rep"]["m2m:cin"]
    sur, rn = sgn["sur"], cin["rn"]
    cur, pwr = cin["con"]["C_I_3PM_AVG"], cin["con"]["C_KW_TOT_AVG"]
    millis = F.trim(rn).try_cast("long")
    millis = F.when(millis.between(-62135596800000, 253402300799999), millis)
    request = F.col("topic").startswith(REQUEST_PREFIX)
    data_op = F.col("is_object") & F.coalesce(F.col("m.op") == DATA_OP, F.lit(False))
    reason = (F.when(~F.col("is_object"), "payload is not a JSON object")
              .when(sur.isNull(), "missing sur")
              .when(rn.isNull(), "missing rn")
              .when(cur.isNull(), "missing C_I_3PM_AVG")
              .when(pwr.isNull(), "missing C_KW_TOT_AVG")
              .when(~F.trim(rn).rlike(WHOLE_NUMBER), "rn is not a whole number")
              .when(millis.isNull(), "rn is out of range")
              .when(~_finite_decimal(cur), "C_I_3PM_AVG is not a finite number")
              .when(~_finite_decimal(pwr), "C_KW_TOT_AVG is not a finite number"))
    candidate = request & (~F.col("is_object") | data_op)
    outcome = (F.when(~candidate, "ignored")
               .when(reason.isNull(), "accepted")
               .otherwise("rejected"))
    pieces = F.split(sur, "/")
    return parsed.select(
        "topic", "payload", "received_at",
        outcome.alias("outcome"),
        F.when(candidate, reason).alias("reason"),
        F.col("m.rqi").alias("rqi"),
        F.get(pieces, 2).alias("site"), F.get(pieces, 3).alias("device"), F.get(pieces, 4).alias("load"),
        F.timestamp_millis(millis).alias("time"),
        F.trim(cur).try_cast("double").alias("current"),
        F.trim(pwr).try_cast("double").alias("power"))


def accepted_readings(messages: DataFrame) -> DataFrame:
    """Accepted notifications as load readings, redeliveries included."""
    parsed = parse_notifications(messages)
    return (parsed.where(F.col("outcome") == "accepted")
            .select("rqi", "site", "device", "load", "time", "current", "power", "received_at"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Request-topic messages that cannot be parsed, with the first failure."""
    parsed = parse_notifications(messages)
    return (parsed.where(F.col("outcome") == "rejected")
            .select("topic", "payload", "received_at", "reason"))


def acknowledgements(readings: DataFrame, to: str = REPLY_TO, fr: str = REPLY_FROM,
                     topic: str = REPLY_TOPIC) -> DataFrame:
    """One success response per accepted message row, echoing its request id."""
    body = F.to_json(F.struct(F.lit(SUCCESS_CODE).alias("rsc"), F.lit(to).alias("to"),
                              F.lit(fr).alias("fr"), F.col("rqi").alias("rqi"), F.lit("").alias("pc")))
    return readings.select("rqi", "received_at", F.lit(SUCCESS_CODE).cast("int").alias("rsc"),
                           F.lit(topic).alias("topic"), body.alias("body"))


def latest_points(readings: DataFrame) -> DataFrame:
    """One point per (device, load, time): the latest received message wins,
    ties by the larger rqi."""
    order = F.struct("received_at", "rqi")
    win = F.max_by(F.struct("site", "current", "power", "rqi"), order)
    return (readings.groupBy("device", "load", "time").agg(win.alias("w"))
            .select(F.col("w.site").alias("site"), "device", "load", "time",
                    F.col("w.current").alias("current"), F.col("w.power").alias("power"),
                    F.col("w.rqi").alias("rqi")))
