"""What trips usually cost, learned from past trips, so that unusual charges stand out.

Trips are alike if they have about the same distance, the same rate code and about the same duration.
What is learned is the median fare of each such group, and of the wider groups without the duration, without
the rate code, and of all trips, for trips that have few or none of their like. Distances and durations
are capped, so there are only so many groups however many trips they are learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import minutes_between

#: From the widest to the narrowest group.
GROUPED_BY = ["half_miles", "rate", "five_minutes"]
MOST_HALF_MILES, MOST_FIVE_MINUTES = 200, 48

#: A group with fewer past trips leaves the estimate to the next wider one.
LEAST_TRIPS = 5


def _grouped(trips: DataFrame) -> DataFrame:
    """Adds the columns of ``GROUPED_BY``; a missing value is a group of its own, -1."""
    distance = F.col("trip_distance").cast("double")
    minutes = minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    capped = lambda value, most: F.coalesce(F.greatest(F.least(F.round(value), F.lit(most)), F.lit(0)).cast("int"), F.lit(-1))
    return trips.withColumns(
        {
            "half_miles": capped(F.when(~F.isnan(distance), distance * 2), MOST_HALF_MILES),
            "rate": F.coalesce(F.col("ratecode_id").cast("int"), F.lit(-1)),
            "five_minutes": capped(minutes / 5, MOST_FIVE_MINUTES),
        }
    )


def learn_fares(trips: DataFrame) -> DataFrame:
    """Median fares per group of trips; ``level`` counts the columns that the group is narrowed by."""
    fares = _grouped(trips).where(~F.isnan("fare_amount")).select(*GROUPED_BY, F.col("fare_amount").cast("double").alias("fare"))
    groups = fares.rollup(*GROUPED_BY).agg(F.grouping_id().alias("_wide"), F.count(F.lit(1)).alias("trips"), F.percentile_approx("fare", 0.5).alias("fare"))
    # The grouping id has a 1 bit for each column that a group leaves out.
    return groups.where((F.col("trips") >= LEAST_TRIPS) | (F.col("_wide") == 7)).select(*GROUPED_BY, (3 - F.bit_count("_wide")).alias("level"), "trips", "fare")


def estimate_fares(trips: DataFrame, learned: DataFrame) -> DataFrame:
    """Each trip with the fare that its like had; 0 if nothing at all was learned. Money columns aren't looked at."""
    overall = learned.where("level = 0").select("fare").first()
    estimate = F.lit(overall.fare if overall and overall.fare is not None else 0.0)
    found = _grouped(trips)
    for level in range(1, len(GROUPED_BY) + 1):
        keys = GROUPED_BY[:level]
        found = found.join(learned.where(F.col("level") == level).select(*keys, F.col("fare").alias(f"_fare{level}")), keys, "left")
        estimate = F.coalesce(f"_fare{level}", estimate)
    return found.select("driver_id", "pickup_datetime", "fare_amount", estimate.alias("estimated_fare"))
