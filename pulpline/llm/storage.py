"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulpline.session import run_folder


def save(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet below the shared checkpoint folder and return the stored table.

    Later steps read the files instead of recomputing the plan, also after
    executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
