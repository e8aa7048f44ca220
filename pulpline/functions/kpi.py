"""Process indicators of the refiners and the disperser line.

Production of a refiner is stock flow times a fixed consistency; unit
power is motor power per ton of production per hour; energy intensity is
kWh per ton.  Division uses `try_divide`, and a non-finite result becomes 0,
so a stopped line (production 0) reads 0 rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulpline.functions.values import replace_non_finite, zero_above

# Consistency in percent of the refiner lines: LB refiners 4.0, NB 4.3.
LINE_CONSISTENCY = [("LB", 4.0), ("NB", 4.3)]
UNIT_POWER_LIMIT = 200.0


def production_rate(asset: Column, flow: Column) -> Column:
    """`consistency / 100 * flow`, consistency chosen by the asset name.

    The first listed line whose code the asset contains wins; other assets
    give null.
    """
    rate = None
    for code, consistency in LINE_CONSISTENCY:
        branch = F.lit(consistency / 100.0) * flow
        rate = F.when(asset.contains(code), branch) if rate is None else rate.when(asset.contains(code), branch)
    return rate


def to_tons_per_hour(production: Column) -> Column:
    """kg per minute to tons per hour."""
    return production * F.lit(60) * F.lit(0.001)


def energy_intensity(power: Column, production: Column) -> Column:
    """kWh per ton; a null or non-finite result is 0, with no upper cap."""
    return replace_non_finite(F.try_divide(power, to_tons_per_hour(production)))


def unit_power(power: Column, prod: Column, limit: float = UNIT_POWER_LIMIT) -> Column:
    """Motor power per production; missing or non-finite gives 0, above `limit` 0."""
    ratio = F.try_divide(power, prod * F.lit(60) / F.lit(1000))
    return zero_above(replace_non_finite(ratio), limit)
