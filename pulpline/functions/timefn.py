"""Column functions for the time encodings found in mill data.

Epoch seconds, milliseconds and nanoseconds, spreadsheet serial days, and
local wall-clock text all become Spark timestamps (microseconds, UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Day zero of the spreadsheet date systems.
SERIAL_BASE_1900 = "1899-12-30 00:00:00"
SERIAL_BASE_1904 = "1904-01-01 00:00:00"


def int_div(col: Column, divisor: int) -> Column:
    """Exact integral division of a long column (no trip through double)."""
    return F.call_function("div", col, F.lit(divisor))


def from_epoch(col: Column, unit: str = "s") -> Column:
    """Epoch number in `unit` ('s', 'ms', 'us' or 'ns') to a timestamp."""
    if unit == "s":
        return F.timestamp_seconds(col)
    if unit == "ms":
        return F.timestamp_millis(col)
    if unit == "us":
        return F.timestamp_micros(col)
    if unit == "ns":
        return F.timestamp_micros(int_div(col, 1000))
    raise ValueError(f"unknown epoch unit {unit!r}")


def to_epoch(col: Column, unit: str = "s") -> Column:
    """Timestamp to an epoch number in `unit`."""
    micros = F.unix_micros(col)
    factor = {"s": 1_000_000, "ms": 1000, "us": 1}
    if unit == "ns":
        return micros * F.lit(1000)
    return int_div(micros - F.pmod(micros, F.lit(factor[unit])), factor[unit])


def to_second(col: Column) -> Column:
    """Cut a timestamp down to the whole second."""
    return F.date_trunc("second", col)


def serial_to_time(serial: Column, date1904: bool = False) -> Column:
    """Spreadsheet serial day number to a timestamp in whole seconds.

    Seconds are rounded half away from zero, as spreadsheet tools do.  A number
    outside the years 1 to 9999 gives null.
    """
    base = F.lit(SERIAL_BASE_1904 if date1904 else SERIAL_BASE_1900).cast("timestamp")
    seconds = F.unix_seconds(base) + F.round(serial * F.lit(SECONDS_PER_DAY), 0)
    return F.timestamp_seconds(F.when(seconds.between(-62135596800, 253402300799), seconds).try_cast("long"))


def parse_time(text: Column, fmt: str, tz: str = "UTC") -> Column:
    """Parse wall-clock text in zone `tz` to a UTC timestamp; bad text gives null."""
    local = F.try_to_timestamp(text, F.lit(fmt))
    if tz in ("UTC", "Z", "+00:00"):
        return local
    return F.to_utc_timestamp(local, tz)


def bucket_start(time: Column, every_seconds: int, origin_seconds: int = 0) -> Column:
    """Start of the `[b, b + every)` bucket holding `time`, anchored at `origin`.

    Works on microseconds so sub-second times fall into the right bucket and
    buckets before the origin floor correctly.
    """
    every = every_seconds * 1_000_000
    origin = origin_seconds * 1_000_000
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros - F.lit(origin), F.lit(every)))
