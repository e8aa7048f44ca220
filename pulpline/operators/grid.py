"""Cell grids of spreadsheet exports and tab-separated text exports.

A sheet is stored as one row per sheet row with an array of cell texts.
Tables are cut out of it declaratively: a header row becomes a small
(file, column, name) table, data rows are exploded to (file, row, column,
cell) and joined to their header names, and footers are found from the
largest row number of each sheet.  Cell text follows the historian
cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.functions.values import OK, value_number, value_status


def file_stem(path: Column, strip_extension: bool = True) -> Column:
    """File name without folders (and without its extension)."""
    name = F.substring_index(path, "/", -1)
    if not strip_extension:
        return name
    return F.regexp_replace(name, r"\.[^.]*$", "")


def first_folder(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def header_names(rows: DataFrame, keys: list[str], header_row: int, first_col: int,
                 cells: str = "cells", row_col: str = "row_no") -> DataFrame:
    """keys, col and trimmed `header` for every header cell from `first_col` on."""
    head = rows.where(F.col(row_col) == header_row)
    exploded = head.select(*keys, F.posexplode(F.col(cells)).alias("col", "header"))
    return (exploded.where(F.col("col") >= first_col)
            .select(*keys, "col", F.trim(F.col("header")).alias("header")))


def data_cells(rows: DataFrame, keys: list[str], first_col: int, cells: str = "cells",
               row_col: str = "row_no", extra: list[str] | None = None) -> DataFrame:
    """keys, row, extra columns, col, cell, status_code and num of data cells."""
    exploded = rows.select(*keys, row_col, *(extra or []), F.posexplode(F.col(cells)).alias("col", "cell"))
    return (exploded.where(F.col("col") >= first_col)
            .withColumn("status_code", value_status(F.col("cell")))
            .withColumn("num", value_number(F.col("cell"))))


def last_rows(rows: DataFrame, keys: list[str], row_col: str = "row_no") -> DataFrame:
    """keys and the largest row number of each sheet."""
    return rows.groupBy(*keys).agg(F.max(row_col).alias("_last_row"))


def valid(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("status_code") == OK)


def rejected(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("status_code") == 2)
