"""Historian readings: cleaning, stored points and named signal values.

A stored point is identified by (site, line, tag_id, ts_ns); when the store
holds several readings with that identity, the one written last (largest
rid) is the point.  Cleaning turns the reading text into a status and a
double (see `pulpline.functions.values`).  Signals are the valid values of
stored points whose raw tag is in the tag map of their line, named by the
map.

The point aggregation keeps only fixed-width buffers (rid, a double and a
status code), so Spark runs it as a hash aggregate with map-side partial
aggregation; the raw text is only carried where a job needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.functions.timefn import from_epoch
from pulpline.functions.values import OK, value_number, value_status
from pulpline.operators.lookup import sized_broadcast, small_values

POINT_KEY = ["site", "line", "tag_id", "ts_ns"]


def with_cleaned_value(readings: DataFrame) -> DataFrame:
    """Add `time` (from ts_ns), `status_code` and `num` to raw readings."""
    return (readings
            .withColumn("time", from_epoch(F.col("ts_ns"), "ns"))
            .withColumn("status_code", value_status(F.col("value")))
            .withColumn("num", value_number(F.col("value"))))


def stored_points(cleaned: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per stored point of cleaned readings; the largest rid wins.

    Returns the point key, any `extra_keys` (functions of the key, such as a
    tag-map name), rid, time, num and status_code.
    """
    keys = POINT_KEY + list(extra_keys or [])
    return (cleaned.groupBy(*keys)
            .agg(F.max("rid").alias("rid"),
                 F.max_by("num", "rid").alias("num"),
                 F.max_by("status_code", "rid").alias("status_code"))
            .withColumn("time", from_epoch(F.col("ts_ns"), "ns")))


def mapped_readings(readings: DataFrame, tag_map: DataFrame,
                    names: list[str] | None = None,
                    lines: list[str] | None = None,
                    scan_filter: bool = True) -> DataFrame:
    """Readings whose (line, tag_id) is in the tag map, with the mapped `name`.

    `names` and `lines` restrict the dictionary before the join, so only the
    readings of those signals are scanned onwards; with `scan_filter` their
    raw tags also filter the scan.  A stream turns that off, because its
    watermark must advance on every arriving reading.
    """
    dictionary = tag_map.select(F.col("line").alias("map_line"),
                                F.col("raw_tag"), F.col("name"))
    if names is not None:
        dictionary = dictionary.where(F.col("name").isin(list(names)))
    if lines is not None:
        dictionary = dictionary.where(F.col("map_line").isin(list(lines)))
    if scan_filter and (names is not None or lines is not None):
        # Only some signals are wanted: their raw tags go into the scan filter.
        tags = small_values(dictionary, "raw_tag")
        if tags is not None:
            readings = readings.where(F.col("tag_id").isin(tags))
    dictionary = sized_broadcast(dictionary)
    cond = (readings["line"] == dictionary["map_line"]) & (readings["tag_id"] == dictionary["raw_tag"])
    return readings.join(dictionary, cond, "inner").drop("map_line", "raw_tag")


def signal_values(readings: DataFrame, tag_map: DataFrame,
                  names: list[str] | None = None,
                  lines: list[str] | None = None) -> DataFrame:
    """Valid values of stored points with mapped tags.

    Columns: site, line, tag_id, ts_ns, name, rid, time, num.
    """
    raw = readings.select("rid", "site", "line", "ts_ns", "tag_id", "value")
    mapped = mapped_readings(raw, tag_map, names, lines)
    cleaned = with_cleaned_value(mapped)
    points = stored_points(cleaned, extra_keys=["name"])
    return points.where(F.col("status_code") == OK).drop("status_code")
