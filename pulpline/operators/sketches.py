"""Daily summaries of signals that merge into any period, and exact medians found from them.

A signal's day is kept as its number of values, their sum, and a KLL sketch: a
few hundred of its values with weights, from which any quantile can be read with
a small error in rank.  Sketches of days merge into months or years, so a new
day costs only its own readings.  An exact median reads the values once more,
but sorts only those near the sketch's answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.operators.aggregate import exact_rank_values, period_start
from pulpline.session import reuse

#: Size of a sketch; quantiles are off by less than half a percent in rank.
SKETCH_SIZE = 1000
#: The exact median is sought within so much of the sketch's, in rank.
NEAR = 0.01


def append_days(values: DataFrame, keys: list[str], store: str, value: str = "num", time: str = "time") -> None:
    """Add the days of `values` to the stored summaries; a day given again replaces its summary."""
    (values.where(F.col(value).isNotNull()).groupBy(*keys, F.to_date(time).alias("day"))
     .agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store))


def read_days(spark: SparkSession, keys: list[str], store: str) -> DataFrame:
    """The stored summaries; a filter on `day` reads only those days."""
    named = ", ".join(f"{k} string" for k in keys)
    return spark.read.schema(f"{named}, n long, total double, sketch binary, day date").parquet(store)


def merge_days(days: DataFrame, keys: list[str], period: str) -> DataFrame:
    """keys, the start of each calendar period, its n, mean and merged sketch."""
    return (days.groupBy(*keys, period_start(F.col("day").cast("timestamp"), period).alias(period))
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"), F.kll_merge_agg_double("sketch").alias("sketch")))


def exact_median_near(values: DataFrame, keys: list[str], value: str, summaries: DataFrame) -> DataFrame:
    """keys and the exact median of each group, found around the median of its sketch.

    `summaries` has the keys, n and sketch of exactly these values.  Should a
    sketch be so far off that the median lies elsewhere, all values of the group are searched.
    """
    quantile = F.kll_sketch_get_quantile_double
    near = reuse(summaries.select(*keys, "n", quantile("sketch", F.lit(0.5 - NEAR)).alias("lo"), quantile("sketch", F.lit(0.5 + NEAR)).alias("hi")))
    found = values.select(*keys, F.col(value).alias("v")).where("v is not null").join(near, keys)
    inside = F.col("v").between(F.col("lo"), F.col("hi"))
    counts = found.groupBy(*keys, "n").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"), F.count_if(inside).alias("c"))
    lower, upper = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    hit = (F.col("below") < lower) & (upper <= F.col("below") + F.col("c"))
    counts = reuse(counts.withColumn("below", F.when(hit, F.col("below"))))
    wanted = found.join(counts.select(*keys, "below"), keys).where(inside | F.col("below").isNull()).select(*keys, "v")
    passed = F.coalesce("below", F.lit(0))
    targets = counts.select(*keys, F.inline(F.array(*[F.struct(F.lit(w).alias("which"), (r - passed).alias("rank")) for w, r in (("lower", lower), ("upper", upper))])))
    middle = exact_rank_values(wanted, keys, "v", targets)
    return middle.groupBy(*keys).agg((F.sum(F.col("value_at") / 2)).alias("median"))
