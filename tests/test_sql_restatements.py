"""Each job against its DuckDB restatement, on sf0.01 and on the folder with
nulls, repeated rows and repeated keys."""

import os

import pytest

from farebox.plans import bookkeeping, bookkeeping_sql, maintenance, raw, raw_sql, stored, stored_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (stored.trip_count, stored_sql.TRIP_COUNT),
    (stored.driver_totals, stored_sql.DRIVER_TOTALS),
    (stored.driver_shift_bounds, stored_sql.DRIVER_SHIFT_BOUNDS),
    (stored.driver_utilization, stored_sql.DRIVER_UTILIZATION),
    (stored.distinct_cab_types, stored_sql.DISTINCT_CAB_TYPES),
    (stored.latest_per_key, stored_sql.LATEST_PER_KEY),
    (stored.latest_as_of, stored_sql.LATEST_AS_OF),
    (stored.changes_since, stored_sql.CHANGES_SINCE),
    (stored.driver_shifts, stored_sql.DRIVER_SHIFTS),
    (stored.idle_time_by_zone, stored_sql.IDLE_TIME_BY_ZONE),
    (stored.trips_under_way_by_hour, stored_sql.TRIPS_UNDER_WAY_BY_HOUR),
    (stored.trip_minutes, stored_sql.TRIP_MINUTES),
    (stored.monthly_driver_totals, stored_sql.MONTHLY_DRIVER_TOTALS),
    (stored.driver_totals_by_cab_type, stored_sql.DRIVER_TOTALS_BY_CAB_TYPE),
    (stored.busiest_drivers_by_month, stored_sql.BUSIEST_DRIVERS_BY_MONTH),
    (stored.driver_month_utilization, stored_sql.DRIVER_MONTH_UTILIZATION),
    (stored.driver_day_utilization, stored_sql.DRIVER_DAY_UTILIZATION),
    (stored.cab_month_summary, stored_sql.CAB_MONTH_SUMMARY),
    (stored.fee_totals_by_month, stored_sql.FEE_TOTALS_BY_MONTH),
    (stored.zone_month_summary, stored_sql.ZONE_MONTH_SUMMARY),
    (stored.hourly_demand, stored_sql.HOURLY_DEMAND),
    (stored.zone_pair_flows, stored_sql.ZONE_PAIR_FLOWS),
    (stored.payment_mix_by_month, stored_sql.PAYMENT_MIX_BY_MONTH),
    (stored.superseded_rows, stored_sql.SUPERSEDED_ROWS),
    (stored.corrected_trips, stored_sql.CORRECTED_TRIPS),
    (stored.key_collisions, stored_sql.KEY_COLLISIONS),
    (stored.exact_duplicate_rows, stored_sql.EXACT_DUPLICATE_ROWS),
    (stored.partition_summary, stored_sql.PARTITION_SUMMARY),
    (stored.null_counts, stored_sql.NULL_COUNTS),
    (stored.schema_profile, stored_sql.SCHEMA_PROFILE),
    (raw.prepare_trips, raw_sql.PREPARE_TRIPS),
    (raw.load_row_counts, raw_sql.LOAD_ROW_COUNTS),
    (raw.load_conflicts, raw_sql.LOAD_CONFLICTS),
    (raw.profile_months, raw_sql.PROFILE_MONTHS),
    (raw.validate_raw_files, raw_sql.VALIDATE_RAW_FILES),
    (raw.column_mapping, raw_sql.COLUMN_MAPPING),
    (raw.raw_duplicate_trips, raw_sql.RAW_DUPLICATE_TRIPS),
    (raw.partitions_touched_by_load, raw_sql.PARTITIONS_TOUCHED_BY_LOAD),
    (raw.data_quality_counts, raw_sql.DATA_QUALITY_COUNTS),
    (raw.quarantine_rows, raw_sql.QUARANTINE_INVALID_ROWS),
    (maintenance.write_clean_files_job, raw_sql.PREPARE_TRIPS),
    (maintenance.quarantine_invalid_rows, raw_sql.QUARANTINE_INVALID_ROWS),
    (bookkeeping.pending_files, bookkeeping_sql.PENDING_FILES),
    (bookkeeping.file_load_status, bookkeeping_sql.FILE_LOAD_STATUS),
    (bookkeeping.load_reconciliation, bookkeeping_sql.LOAD_RECONCILIATION),
    (bookkeeping.load_latency, bookkeeping_sql.LOAD_LATENCY),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    result = job(spark, data_dir)
    assert_same_rows(result.collect(), duckdb_rows(data_dir, sql))
