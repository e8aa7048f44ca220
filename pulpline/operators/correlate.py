"""Pearson and Spearman correlation of bucketed signals, and driver ranking.

Input is a long table of complete pairs: group keys (for example site,
target and driver) and the two bucket means `x` and `y`.  All groups are
computed in one grouped aggregate; Spearman ranks come from windows over
each group's bucket means, whose size is bounded by the number of time
buckets, not by the raw data volume.

A coefficient is 0 when fewer than two pairs exist or either side is
constant (range at most 1e-12 of its largest magnitude), so floating noise
in a flat set point never reads as correlation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONSTANT_TOLERANCE = 1e-12
TIE_DIGITS = 12


def _is_constant(lo: Column, hi: Column) -> Column:
    scale = F.greatest(F.abs(lo), F.abs(hi))
    return (hi - lo) <= F.lit(CONSTANT_TOLERANCE) * scale


def _pearson_aggs(x: str, y: str, prefix: str) -> list[Column]:
    return [F.covar_pop(x, y).alias(f"{prefix}cov"),
            F.stddev_pop(x).alias(f"{prefix}sx"), F.stddev_pop(y).alias(f"{prefix}sy"),
            F.min(x).alias(f"{prefix}xlo"), F.max(x).alias(f"{prefix}xhi"),
            F.min(y).alias(f"{prefix}ylo"), F.max(y).alias(f"{prefix}yhi")]


def _pearson_value(prefix: str) -> Column:
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    r = F.try_divide(c("cov"), c("sx") * c("sy"))
    flat = _is_constant(c("xlo"), c("xhi")) | _is_constant(c("ylo"), c("yhi"))
    r = F.when((F.col("n") < 2) | flat | r.isNull() | F.isnan(r), F.lit(0.0)).otherwise(r)
    # Rounding can push |r| a hair past 1.
    return F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))


def tie_key(col: Column) -> Column:
    """Text of a value to TIE_DIGITS significant digits; equal text is a tie."""
    return F.format_string(f"%.{TIE_DIGITS - 1}e", col)


def average_ranks(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: 1-based rank of `value` within keys, ties sharing their mean rank."""
    tie = tie_key(F.col(value))
    groups = (df.groupBy(*keys, tie.alias("_tie"))
              .agg(F.count("*").alias("_cnt"), F.min(value).alias("_first")))
    order = Window.partitionBy(*keys).orderBy("_first", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_cnt").over(order), F.lit(0)))
    groups = groups.withColumn(out, F.col("_before") + (F.col("_cnt") + 1) / 2.0)
    return (df.withColumn("_tie", tie).join(groups.select(*keys, "_tie", out), keys + ["_tie"], "inner")
            .drop("_tie"))


def correlations(pairs: DataFrame, keys: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """keys, n, pearson and spearman of the complete pairs of every group."""
    complete = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = average_ranks(average_ranks(complete, keys, x, "_rx"), keys, y, "_ry")
    stats = ranked.groupBy(*keys).agg(F.count("*").alias("n"), *_pearson_aggs(x, y, "p_"),
                                      *_pearson_aggs("_rx", "_ry", "s_"))
    return stats.select(*keys, "n", _pearson_value("p_").alias("pearson"),
                        _pearson_value("s_").alias("spearman"))


def with_all_drivers(corr: DataFrame, sites: DataFrame, target: str,
                     drivers: list[str], extra_keys: list[str] | None = None) -> DataFrame:
    """Give every (site, driver) a row; drivers without pairs get n 0 and r 0."""
    keys = ["site"] + list(extra_keys or [])
    grid = sites.select(*keys, F.lit(target).alias("target"),
                        F.explode(F.array(*[F.lit(d) for d in drivers])).alias("driver"))
    full = grid.join(corr, keys + ["target", "driver"], "left")
    return full.select(*keys, "target", "driver",
                       F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                       F.coalesce("pearson", F.lit(0.0)).alias("pearson"),
                       F.coalesce("spearman", F.lit(0.0)).alias("spearman"))


def rank_drivers(corr: DataFrame, keys: list[str], driver: str = "driver") -> DataFrame:
    """Add `rank`: 1-based position by |pearson| descending, ties by driver."""
    order = Window.partitionBy(*keys).orderBy(F.abs(F.col("pearson")).desc(), F.col(driver))
    return corr.withColumn("rank", F.row_number().over(order))


NODES, WEIGHTS = np.polynomial.legendre.leggauss(64)


def _cosine_tail(start: np.ndarray, power: np.ndarray) -> np.ndarray:
    """Integral of (cos x / cos start) ** power from `start` to a right angle."""
    # The part where the integrand is below exp(-40) adds nothing; what is left is smooth.
    end = np.arccos(np.cos(start) * np.exp(-40 / np.maximum(power, 1e-9)))
    half = (end - start) / 2
    x = start[:, None] + half[:, None] * (1 + NODES)
    return half * (np.exp(power[:, None] * np.log(np.cos(x) / np.cos(start)[:, None])) @ WEIGHTS)


def two_sided_tail(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Probability that Student's t with `dof` degrees of freedom is at least |t| from 0.

    With t = sqrt(dof) * tan(x), the density becomes a power of cos(x), so the
    probability is a ratio of two such integrals.
    """
    angle = np.arctan(np.abs(t) / np.sqrt(dof))
    return np.cos(angle) ** (dof - 1) * _cosine_tail(angle, dof - 1) / _cosine_tail(np.zeros_like(angle), dof - 1)


@F.pandas_udf(T.DoubleType())
def student_t_two_sided(t: pd.Series, dof: pd.Series) -> pd.Series:
    """`two_sided_tail` by row; null where an argument is missing or no degree of freedom is left."""
    out = pd.Series(np.nan, index=t.index, dtype="float64")
    known = t.notna() & (dof > 0)
    out[known] = two_sided_tail(t[known].to_numpy(float), dof[known].to_numpy(float))
    return out


def significant(corr: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Rows with n >= 3 whose Pearson r is significant at `alpha`; adds t and p."""
    ok = corr.where(F.col("n") >= 3)
    r = F.col("pearson")
    perfect = F.abs(r) >= 1.0
    t = F.when(perfect, F.lit(None).cast("double")).otherwise(
        r * F.sqrt((F.col("n") - 2) / (1 - r * r)))
    withp = ok.withColumn("t_stat", F.when(perfect, F.signum(r) * F.lit(float("inf"))).otherwise(t))
    withp = withp.withColumn(
        "p_value", F.when(perfect, F.lit(0.0)).otherwise(student_t_two_sided(F.col("t_stat"), F.col("n") - 2)))
    return withp.where(F.col("p_value") < alpha)
