"""Reports over the stored trip table of a data folder.

Each function takes a session and the folder holding ``trip_store`` and
returns a lazy DataFrame. Reports read the table's latest view, except the
audits of versions and the column profiles, which read every stored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import fares, profiling, reports, shifts, versions
from farebox.session import prepare_session
from farebox.sources.folder import TableFolder
from farebox.sources.workspace import Workspace


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(prepare_session(spark), data_dir).stored()


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_view(_stored(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each trip key, all 26 columns."""
    return _view(spark, data_dir)


def latest_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime | str = "2024-09-01 00:00:00") -> DataFrame:
    """The view as reads saw it at ``moment`` (UTC)."""
    return versions.latest_as_of(_stored(spark, data_dir), moment)


def changes_since(spark: SparkSession, data_dir: str, moment: dt.datetime | str = "2024-09-02 04:00:00") -> DataFrame:
    """Trips added or changed since ``moment`` (UTC), so that a copy of the table elsewhere can follow."""
    return versions.changes_since(_stored(spark, data_dir), moment)


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's working shifts, split at breaks of eight hours, with the share of each spent on trips."""
    return shifts.driver_shifts(_view(spark, data_dir))


def idle_time_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: how long cabs wait between a drop-off there and their next pickup, and how often they leave it empty."""
    return shifts.idle_time_by_zone(_view(spark, data_dir))


def fare_estimates(
    spark: SparkSession, data_dir: str, since: dt.datetime | str = "2024-09-01 00:00:00", learned_path: str | None = None
) -> DataFrame:
    """Estimated fares of the trips picked up from ``since`` on (UTC), learned from those before.

    What was learned is saved at ``learned_path`` (a fresh folder under the session's checkpoint root
    by default), so that ``operators.fares.estimate_fares`` can estimate new trips from it.
    """
    view = _view(spark, data_dir)
    later = F.col("pickup_datetime") >= F.lit(since).cast("timestamp")
    path = learned_path or Workspace.create(spark, "fares").path("learned")
    fares.learn_fares(view.where(~later)).write.parquet(path)
    return fares.estimate_fares(view.where(later), spark.read.parquet(path))


def trips_under_way_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: how many trips were under way at once, at the peak and on average, to size the fleet."""
    return shifts.trips_under_way_by_hour(_view(spark, data_dir))


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in the table as reads see them: one row per key, superseded versions and repeats not counted."""
    return reports.trip_count(versions.trip_keys(_stored(spark, data_dir)))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the latest view, all 26 columns."""
    return versions.preview_latest(_stored(spark, data_dir), 10)


def driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, ordered by driver: kilometres, fare total and trip count, the basic pay and activity report."""
    return reports.driver_totals(_view(spark, data_dir))


def driver_totals_by_cab_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and cab type: kilometres, fare total and trips, to split a driver's work by fleet."""
    return reports.driver_totals_by_cab_type(_view(spark, data_dir))


def monthly_driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month and driver: kilometres, fare total and trips, for monthly statements."""
    return reports.monthly_driver_totals(_view(spark, data_dir))


def driver_shift_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: first pickup, last drop-off and the minutes between them."""
    return reports.driver_shift_bounds(_view(spark, data_dir))


def driver_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: share of the shift spent on trips (trip minutes over shift minutes)."""
    return reports.driver_utilization(_view(spark, data_dir))


def driver_month_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and pickup month: utilization within that month only."""
    return reports.driver_month_utilization(_view(spark, data_dir))


def driver_day_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and pickup day: shift bounds, trip minutes and utilization within that day."""
    return reports.driver_day_utilization(_view(spark, data_dir))


def busiest_drivers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: the ten drivers with the most trips, with their kilometres and fares."""
    return reports.busiest_drivers_by_month(_view(spark, data_dir))


def trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's duration in whole minutes, counted as the utilization report counts it."""
    return reports.trip_minutes(_view(spark, data_dir))


def distinct_cab_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cab types present in reads, including the empty value left by early loads."""
    return reports.distinct_cab_types(_view(spark, data_dir))


def cab_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab type and pickup month: trips, kilometres, fare and amount totals."""
    return reports.cab_month_summary(_view(spark, data_dir))


def fee_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab type and pickup month: totals of each surcharge, tax, tip and toll column."""
    return reports.fee_totals_by_month(_view(spark, data_dir))


def approx_distinct_drivers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: trips and an estimate of distinct drivers, cheap on large tables."""
    return reports.approx_distinct_drivers_by_month(versions.trip_keys(_stored(spark, data_dir)))


def fare_percentiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab type and pickup month: trips and approximate fare and distance percentiles."""
    return reports.fare_percentiles_by_month(_view(spark, data_dir))


def zone_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and month: trips, kilometres, fares, mean trip length."""
    return reports.zone_month_summary(_view(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, drop-off zone and month: trips, fares and mean trip minutes."""
    return reports.zone_pair_flows(_view(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday and pickup hour: trips, fares and mean trip minutes."""
    return reports.hourly_demand(_view(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab type, month and payment type: trips, fares, tips and tip share."""
    return reports.payment_mix_by_month(_view(spark, data_dir))


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions that reads no longer see, for audit before compaction."""
    return versions.superseded_rows(_stored(spark, data_dir))


def corrected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose fare or total changed between their two newest versions."""
    return versions.corrected_trips(_stored(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips merged by the table key (same driver and pickup second, other positions)."""
    return versions.key_collisions(_stored(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that repeat another row in every column, with the number of copies."""
    return versions.exact_duplicate_rows(_stored(spark, data_dir))


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: stored rows against rows reads see, to decide which months to compact."""
    return versions.partition_summary(_stored(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN for floats) in every stored column, over every version."""
    return profiling.null_counts(_stored(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored column's position, type and non-missing count, with the row count."""
    return profiling.schema_profile(_stored(spark, data_dir))


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column estimated from a 1% Bernoulli sample (seed 42)."""
    return profiling.sampled_profile(_stored(spark, data_dir), fraction=0.01, seed=42, place=profiling.PLACE)
