"""Reports that follow time from trip to trip: drivers' shifts and waits, and trips under way at once.

There are few drivers and one fleet, so a window over all trips of a driver, or of the
fleet, would end up in a few tasks. Time is cut into days or hours instead. Each
is summarised first, the summaries (as many as the table covers days or hours) are carried
forward in order, and the trips of one day or hour then start from what was carried into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import minutes_between, safe_ratio

#: Hours without a trip after which a driver's next trip begins a new shift.
BREAK_HOURS = 8


def _dated(view: DataFrame, *columns: str) -> DataFrame:
    """Trips with their day and their ``end``, which is never before the pickup; those without driver or pickup are left out."""
    pickup = F.col("pickup_datetime")
    # Both uses of the trips in ``_with_reached`` get the same filters this way, so Spark settles the view only once.
    keyed = view.where(F.col("driver_id").isNotNull() & F.to_date(pickup).isNotNull())
    return keyed.select("driver_id", pickup, F.greatest(pickup, "dropoff_datetime").alias("end"), F.to_date(pickup).alias("day"), *columns)


def _with_reached(trips: DataFrame, value: Column) -> DataFrame:
    """Adds ``reached``: the greatest ``value`` of all the driver's earlier trips, null for the first.

    The days' greatest values are carried forward first, so only the trips of one day are gone through in order.
    """
    earlier_days = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = trips.groupBy("driver_id", "day").agg(F.max(value).alias("value"))
    carried = days.select("driver_id", "day", F.max("value").over(earlier_days).alias("carried"))
    earlier = Window.partitionBy("driver_id", "day").orderBy("pickup_datetime").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.max(value).over(earlier), "carried")
    return trips.join(carried, ["driver_id", "day"]).withColumn("reached", reached).drop("carried")


def driver_shifts(view: DataFrame, break_hours: int = BREAK_HOURS) -> DataFrame:
    """Each driver's shifts: bounds, trips, minutes, and the share of them spent on trips.

    A trip begins a new shift if it is picked up ``break_hours`` or more after the end of
    all earlier ones. Minutes that several trips cover count once, so the rate stays within
    0..1; it is null for a shift of zero minutes. A trip that ends before its pickup ends at its pickup.
    Trips without a driver or a pickup time are left out.
    """
    pickup, end = F.col("pickup_datetime"), F.col("end")
    trips = _with_reached(_dated(view), end)
    in_day = Window.partitionBy("driver_id", "day").orderBy("pickup_datetime")
    begins = F.col("reached").isNull() | (pickup >= F.col("reached") + F.make_interval(hours=F.lit(break_hours)))
    shift = F.last(F.when(begins, pickup), ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    parts = (
        trips.withColumn("shift_start", shift)
        .withColumn("busy", F.greatest(minutes_between(F.greatest(pickup, "reached"), end), F.lit(0)))
        .groupBy("driver_id", "day", "shift_start")
        .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("trips"), F.sum("busy").alias("busy"))
    )
    # What a day holds before its first new shift belongs to the last shift of an earlier day.
    up_to_here = Window.partitionBy("driver_id").orderBy("day", F.asc_nulls_first("shift_start")).rowsBetween(Window.unboundedPreceding, 0)
    whole = parts.withColumn("shift_start", F.last("shift_start", ignorenulls=True).over(up_to_here)).groupBy("driver_id", "shift_start")
    return (
        whole.agg(
            F.max("end").alias("shift_end"),
            F.sum("trips").cast("bigint").alias("trip_count"),
            F.sum("busy").cast("bigint").alias("busy_time_min"),
        )
        .withColumn("shift_time_min", minutes_between(F.col("shift_start"), F.col("shift_end")))
        .withColumn("utilization_rate", safe_ratio(F.col("busy_time_min"), F.col("shift_time_min")))
        .select("driver_id", "shift_start", "shift_end", "trip_count", "shift_time_min", "busy_time_min", "utilization_rate")
    )


def idle_time_by_zone(view: DataFrame, break_hours: int = BREAK_HOURS) -> DataFrame:
    """Per drop-off zone: how often and how long cabs wait there for their next trip, and how often it begins elsewhere.

    A driver is free once all earlier trips have ended, in the zone of the one that ended last. A pickup closes
    the wait unless it comes ``break_hours`` later or more, which ends a shift. No wait overlaps a trip of its driver.
    """
    pickup = F.col("pickup_datetime")
    trips = _dated(view, "pu_location_id", "do_location_id")
    free = _with_reached(trips, F.struct("end", "pickup_datetime", "do_location_id"))
    since, zone = F.col("reached.end"), F.col("reached.do_location_id")
    waits = free.where((pickup > since) & (pickup < since + F.make_interval(hours=F.lit(break_hours)))).select(
        zone.alias("do_location_id"), (F.unix_micros(pickup) - F.unix_micros(since)).alias("wait"), (~zone.eqNullSafe(F.col("pu_location_id"))).alias("empty")
    )
    return waits.groupBy("do_location_id").agg(
        F.count(F.lit(1)).alias("waits"),
        (F.sum("wait") / F.count(F.lit(1)) / 60_000_000).alias("mean_wait_min"),
        (F.count_if("empty") / F.count(F.lit(1))).alias("left_empty_share"),
    )


def trips_under_way_by_hour(view: DataFrame) -> DataFrame:
    """Per hour with a trip under way: the greatest number at one moment, and the mean over the hour.

    A trip is under way from its pickup until just before its drop-off. It costs
    two rows, however long it takes: +1 where it begins and -1 where it ends, added up per moment.
    Hours in which nothing begins or ends get their row from the sums, not from the trips.
    """
    begins = F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change"))
    ends = F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change"))
    edges = view.where("dropoff_datetime > pickup_datetime").select(F.inline(F.array(begins, ends)))
    moments = edges.groupBy("moment").agg(F.sum("change").alias("change")).withColumn("hour_start", F.date_trunc("hour", "moment"))

    # One row per hour of the table's time span: few enough for a window without a partition.
    in_order = Window.orderBy("hour_start")
    hours = moments.groupBy("hour_start").agg(F.sum("change").alias("change"))
    hours = hours.select(
        "hour_start",
        F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("left"),
        F.lead("hour_start").over(in_order).alias("next_hour"),
    )
    hour = F.expr("INTERVAL 1 HOUR")
    quiet = hours.where((F.col("left") > 0) & (F.col("next_hour") > F.col("hour_start") + hour)).select(
        F.explode(F.sequence(F.col("hour_start") + hour, F.col("next_hour") - hour, hour)).alias("hour_start"),
        F.col("left").alias("peak_trips"),
        F.col("left").cast("double").alias("mean_trips"),
    )
    # The number carried into an hour counts as a change at its first moment.
    changes = moments.select("hour_start", "moment", "change").union(hours.select("hour_start", "hour_start", "carried"))
    in_hour = Window.partitionBy("hour_start").orderBy("moment")
    until = F.coalesce(F.lead("moment").over(in_hour), F.col("hour_start") + hour)
    busy = (
        changes.select("hour_start", F.sum("change").over(in_hour).alias("trips"), (F.unix_micros(until) - F.unix_micros("moment")).alias("micros"))
        .groupBy("hour_start")
        .agg(F.max("trips").alias("peak_trips"), (F.sum(F.col("trips") * F.col("micros")) / 3_600_000_000).alias("mean_trips"))
        .where("peak_trips > 0")
    )
    return busy.union(quiet)
