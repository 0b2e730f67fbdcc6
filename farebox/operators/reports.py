"""Reports over the trip table's latest view.

Every report takes rows of the view (``versions.latest_view``) and groups
them with built-in aggregates, which Spark combines on the map side before
the shuffle: a driver or month holding a large share of the trips costs one
partial row per map task, not a hot reducer.

Float columns are widened to double before any arithmetic, and distance is
converted with ``KM_PER_MILE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox import schema
from farebox.functions import miles_to_km, minutes_between, safe_ratio
from farebox.operators.versions import with_month


def _totals() -> list[Column]:
    return [
        F.sum(miles_to_km(F.col("trip_distance"))).alias("total_distance_km"),
        F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
        F.count(F.lit(1)).cast("bigint").alias("trip_count"),
    ]


def trip_count(view: DataFrame) -> DataFrame:
    """One row: the number of trips in the view (0 for an empty table)."""
    return view.agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))


def driver_totals(view: DataFrame) -> DataFrame:
    """Per driver: kilometres, fare total and trips, ordered by driver."""
    return view.groupBy("driver_id").agg(*_totals()).orderBy("driver_id")


def driver_totals_by_cab_type(view: DataFrame) -> DataFrame:
    """Per driver and cab type (compared exactly, '' included)."""
    return view.groupBy("driver_id", "cab_type").agg(*_totals()).orderBy("driver_id", "cab_type")


def monthly_driver_totals(view: DataFrame) -> DataFrame:
    """Per pickup month and driver, ordered by month then driver."""
    month = schema.PARTITION_COLUMN
    return (
        with_month(view)
        .groupBy(month, "driver_id")
        .agg(*_totals())
        .orderBy(month, "driver_id")
    )


def busiest_drivers_by_month(view: DataFrame, k: int = 10) -> DataFrame:
    """Per pickup month, the ``k`` drivers with the most trips, ranked 1..k.

    Ties in trips go to the smaller driver id, so the ranking is the same on
    every run. The window ranks the per-driver monthly totals (one row per
    driver and month after a partial aggregation), never raw trips; Spark
    keeps only the first ``k`` per month on the map side before it shuffles
    them by month.
    """
    month = schema.PARTITION_COLUMN
    by_month = Window.partitionBy(month).orderBy(F.col("trip_count").desc(), F.col("driver_id"))
    return (
        with_month(view)
        .groupBy(month, "driver_id")
        .agg(*_totals())
        .withColumn("rank", F.row_number().over(by_month))
        .where(F.col("rank") <= k)
        .select(month, F.col("rank").cast("int"), "driver_id", "trip_count", "total_distance_km", "total_fare")
    )


def trip_minutes(view: DataFrame) -> DataFrame:
    """Each trip's minutes as the utilization report counts them."""
    return view.select(
        "driver_id",
        "pickup_datetime",
        "dropoff_datetime",
        minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("trip_time_min"),
    )


def driver_shift_bounds(view: DataFrame) -> DataFrame:
    """Per driver: first pickup, last drop-off and the minutes between them."""
    return (
        view.groupBy("driver_id")
        .agg(
            F.min("pickup_datetime").alias("shift_start"),
            F.max("dropoff_datetime").alias("shift_end"),
        )
        .withColumn("shift_time_min", minutes_between(F.col("shift_start"), F.col("shift_end")))
    )


def _utilization(view: DataFrame, keys: list[str]) -> DataFrame:
    trip_min = minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return (
        view.groupBy(*keys)
        .agg(
            F.min("pickup_datetime").alias("shift_start"),
            F.max("dropoff_datetime").alias("shift_end"),
            F.sum(trip_min).cast("bigint").alias("total_trip_time_min"),
        )
        .withColumn("shift_time_min", minutes_between(F.col("shift_start"), F.col("shift_end")))
        .withColumn("utilization_rate", safe_ratio(F.col("total_trip_time_min"), F.col("shift_time_min")))
        .select(
            *keys,
            "shift_start",
            "shift_end",
            "total_trip_time_min",
            "shift_time_min",
            "utilization_rate",
        )
    )


def driver_utilization(view: DataFrame) -> DataFrame:
    """Per driver: shift bounds, trip minutes, shift minutes and their ratio.

    The shift spans the driver's whole history and overlapping trips all
    count, so the rate may exceed 1; it is null for a zero-minute shift.
    """
    return _utilization(view, ["driver_id"])


def driver_month_utilization(view: DataFrame) -> DataFrame:
    """``driver_utilization`` within each pickup month."""
    return _utilization(with_month(view), ["driver_id", schema.PARTITION_COLUMN])


def driver_day_utilization(view: DataFrame) -> DataFrame:
    """``driver_utilization`` within each pickup day (UTC date of pickup).

    A day is closer to a working shift than a month, whose bounds span idle
    nights. A trip past midnight counts on its pickup day, so its day's
    shift may end on the next date. Partial aggregation per task keeps a
    busy driver-day to one row per task before the shuffle.
    """
    return _utilization(view.withColumn("pickup_date", F.to_date("pickup_datetime")), ["driver_id", "pickup_date"])


def distinct_cab_types(view: DataFrame) -> DataFrame:
    """The distinct cab types in the view, compared exactly."""
    return view.select("cab_type").distinct()


def cab_month_summary(view: DataFrame) -> DataFrame:
    """Per cab type and pickup month: trips, kilometres, fare and amount totals."""
    month = schema.PARTITION_COLUMN
    return with_month(view).groupBy("cab_type", month).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum(miles_to_km(F.col("trip_distance"))).alias("total_distance_km"),
        F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
        F.sum(F.col("total_amount").cast("double")).alias("total_amount"),
    )


def fee_totals_by_month(view: DataFrame) -> DataFrame:
    """Per cab type and pickup month, the sum of each fee column (null if all null)."""
    month = schema.PARTITION_COLUMN
    return with_month(view).groupBy("cab_type", month).agg(
        *[F.sum(F.col(c).cast("double")).alias(c) for c in schema.FEE_COLUMNS]
    )


def approx_distinct_drivers_by_month(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup month: trips, and a HyperLogLog++ estimate of distinct drivers.

    The sketch is merged across tasks, so the cost stays one partial row per
    month and task however many drivers there are. The estimate is capped by
    the exact trip count it can never exceed.
    """
    month = schema.PARTITION_COLUMN
    return (
        with_month(view)
        .groupBy(month)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.approx_count_distinct("driver_id", rsd).alias("_approx"),
        )
        .select(
            F.col(month).cast("int").alias(month),
            "trips",
            F.least(F.col("_approx"), F.col("trips")).cast("bigint").alias("approx_drivers"),
        )
    )


PERCENTILES = (0.5, 0.9, 0.99)


def _finite(col: Column) -> Column:
    """The value, or null when it is NaN, so NaN never sorts into a percentile."""
    return F.when(~F.isnan(col), col)


def fare_percentiles_by_month(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per cab type and pickup month: trips and approximate fare and distance percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    task, so the cost is a small sketch per month and task however many
    trips a month holds; each value's rank is within ``1/accuracy`` of all
    non-missing values of its target rank. Missing and NaN values are left
    out.
    """
    month = schema.PARTITION_COLUMN
    qs = list(PERCENTILES)
    fare = _finite(F.col("fare_amount").cast("double"))
    km = _finite(miles_to_km(F.col("trip_distance")))
    grouped = (
        with_month(view)
        .groupBy("cab_type", month)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.percentile_approx(fare, qs, accuracy).alias("_fare"),
            F.percentile_approx(km, qs, accuracy).alias("_km"),
        )
    )
    names = [f"p{round(q * 100)}" for q in PERCENTILES]
    return grouped.select(
        "cab_type",
        month,
        "trips",
        *[F.col("_fare")[i].alias(f"fare_{n}") for i, n in enumerate(names)],
        *[F.col("_km")[i].alias(f"distance_km_{n}") for i, n in enumerate(names)],
    )


def zone_month_summary(view: DataFrame) -> DataFrame:
    """Per pickup zone and month: trips, kilometres, fare total, mean trip kilometres.

    Zone use is long-tailed (one zone may hold a tenth of all trips); the
    partial aggregation before the shuffle keeps a busy zone to one row per
    task.
    """
    month = schema.PARTITION_COLUMN
    return (
        with_month(view)
        .groupBy("pu_location_id", month)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.sum(miles_to_km(F.col("trip_distance"))).alias("total_distance_km"),
            F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
        )
        .withColumn("mean_distance_km", safe_ratio(F.col("total_distance_km"), F.col("trips")))
    )


def hourly_demand(view: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday .. 7 = Saturday) and pickup hour, in UTC wall-clock.

    Trips, fare total and the mean trip minutes as the utilization report
    counts them.
    """
    minutes = minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return (
        view.groupBy(
            F.dayofweek("pickup_datetime").alias("weekday"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
            F.sum(minutes).cast("bigint").alias("_minutes"),
        )
        .select(
            "weekday",
            "pickup_hour",
            "trips",
            "total_fare",
            safe_ratio(F.col("_minutes"), F.col("trips")).alias("mean_trip_min"),
        )
    )


def zone_pair_flows(view: DataFrame) -> DataFrame:
    """Per pickup zone, drop-off zone and pickup month: trips, fare total, mean trip minutes.

    The origin-destination matrix of the fleet; a busy pair is combined map-side
    like any other group.
    """
    month = schema.PARTITION_COLUMN
    minutes = minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return (
        with_month(view)
        .groupBy("pu_location_id", "do_location_id", month)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
            F.sum(minutes).cast("bigint").alias("_minutes"),
        )
        .select(
            "pu_location_id",
            "do_location_id",
            month,
            "trips",
            "total_fare",
            safe_ratio(F.col("_minutes"), F.col("trips")).alias("mean_trip_min"),
        )
    )


def payment_mix_by_month(view: DataFrame) -> DataFrame:
    """Per cab type, pickup month and payment type: trips, fares, tips and tip share.

    ``tip_share`` is the tip total over the fare total (null when fares sum
    to zero). Trips without a payment type form their own group. A handful
    of payment types means a few groups per month; each is combined map-side.
    """
    month = schema.PARTITION_COLUMN
    return (
        with_month(view)
        .groupBy("cab_type", month, "payment_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
            F.sum(F.col("tip_amount").cast("double")).alias("total_tip"),
        )
        .withColumn("tip_share", safe_ratio(F.col("total_tip"), F.col("total_fare")))
    )
