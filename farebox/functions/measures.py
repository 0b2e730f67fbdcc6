"""Measures derived from stored float columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per mile, as the distance reports use it.
KM_PER_MILE = 1.60934


def miles_to_km(miles: Column) -> Column:
    """Distance in kilometres; the stored float is widened to double first."""
    return miles.cast("double") * F.lit(KM_PER_MILE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
