"""Column functions that turn dirty historian cell text into numbers.

The same rules apply to every text source (historian readings, workbook
cells, tab-separated exports): trim blanks, repair a doubled decimal point,
treat historian status words and non-finite numbers as missing, accept plain
decimal numbers and reject everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Historian status words that stand in a numeric cell instead of a value.
STATUS_WORDS = [
    "Shutdown", "Calc Failed", "Bad Input", "Out of Serv", "I/O Timeout", "Pt Created",
    "Bad Output", "Intf Shut", "Not Connect", "Scan Timeout", "Configure", "No Data",
]

# Characters removed from both ends of a cell.
BLANKS = " \t\r"

# A plain decimal number: sign, digits with optional fraction or a leading
# point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"

OK, MISSING, REJECTED = 0, 1, 2
STATUS_NAMES = {OK: "ok", MISSING: "missing", REJECTED: "rejected"}


def clean_text(col: Column) -> Column:
    """Trim blanks and replace the first '..' with '.'."""
    trimmed = F.btrim(col, F.lit(BLANKS))
    return F.regexp_replace(trimmed, r"^(.*?)\.\.", "$1.")


def value_status(col: Column) -> Column:
    """Integer status of a raw cell: 0 ok, 1 missing, 2 rejected."""
    text = clean_text(col)
    return (F.when(col.isNull() | (text == "") | text.isin(STATUS_WORDS), F.lit(MISSING))
            .when(text.rlike(NON_FINITE_PATTERN), F.lit(MISSING))
            .when(text.rlike(NUMBER_PATTERN), F.lit(OK))
            .otherwise(F.lit(REJECTED)))


def value_number(col: Column) -> Column:
    """Double value of a raw cell, null unless its status is ok."""
    text = clean_text(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def status_name(code: Column) -> Column:
    """Text name of an integer status code."""
    return (F.when(code == OK, "ok").when(code == MISSING, "missing")
            .when(code == REJECTED, "rejected"))


def finite_or_null(col: Column) -> Column:
    """NaN and both infinities become null."""
    return F.when(F.isnan(col) | (F.abs(col) == float("inf")), F.lit(None)).otherwise(col)


def replace_non_finite(col: Column, fill: float = 0.0) -> Column:
    """NaN, infinities and null become `fill`."""
    return F.when(col.isNull() | F.isnan(col) | (F.abs(col) == float("inf")),
                  F.lit(fill)).otherwise(col)


def zero_above(col: Column, limit: float = 200.0) -> Column:
    """A value strictly above `limit` becomes 0; it is not clamped."""
    return F.when(col > limit, F.lit(0.0)).otherwise(col)


def row_sum(*cols: Column) -> Column:
    """Sum across columns where a missing cell counts as 0."""
    total = F.lit(0.0)
    for col in cols:
        total = total + F.coalesce(col, F.lit(0.0))
    return total
