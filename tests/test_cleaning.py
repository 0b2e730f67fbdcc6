"""Cleaning rules on small raw tables built here, odd rows included.

Every trip value below is made up for the tests.
"""

import datetime as dt

import pytest

from farebox.operators import cleaning, quality
from farebox.operators.cleaning import CleaningError

YELLOW = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, total_amount double, "
    "Airport_fee double, source_file string, source_row bigint"
)
GREEN = (
    "VendorID int, lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID int, "
    "DOLocationID int, passenger_count double, trip_distance double, fare_amount double, "
    "total_amount double, trip_type double, ehail_fee double, source_file string, source_row bigint"
)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def yellow_rows():
    f = "yellow_tripdata_2025-04.parquet"
    return [
        (2, _ts("2025-04-01 10:00:00"), _ts("2025-04-01 10:10:00"), 1.0, 2.5, 1.0, "N", 132, 48, 1, 12.5, 20.0, 1.75, f, 0),
        (2, None, _ts("2025-04-01 10:10:00"), 1.0, 2.5, 1.0, "N", 132, 48, 1, 12.5, 20.0, 1.75, f, 1),
        (1, _ts("2025-03-31 23:55:00.123999"), _ts("2025-03-31 23:50:00"), None, 0.0, None, None, 74, 1, 0, -5.0, -5.0, None, f, 2),
        (2, _ts("2025-04-01 10:00:00"), _ts("2025-04-01 10:10:00"), 1.0, 2.5, 1.0, "N", 132, 48, 1, 12.5, 20.0, 1.75, f, 3),
    ]


def green_rows():
    f = "green_tripdata_2025-02.parquet"
    return [
        (2, "2025-02-16 17:17:46.250", "2025-02-16 17:30:00", 74, 75, 1.0, 1.2, 8.0, 10.0, 1.0, None, f, 0),
        (2, "2025-02-30 10:00:00", "2025-03-01 10:00:00", 74, 75, 1.0, 1.2, 8.0, 10.0, 1.0, None, f, 1),
        (2, "NaT", "2025-02-16 17:30:00", 74, 75, 1.0, 1.2, 8.0, 10.0, 1.0, None, f, 2),
        (1, "2025-02-16 17:17:46", None, 74, 75, 1.0, 1.2, 8.0, 10.0, 1.0, None, f, 3),
        (1, "2025-02-16 17:17:46", "01/12/2025 07:45", 74, 75, None, 1.2, 8.0, 10.0, None, None, f, 4),
        (1, "", "2025-02-16 17:30:00", 74, 75, None, 1.2, 8.0, 10.0, None, None, f, 5),
        (1, None, "2025-02-16 17:30:00", 74, 75, None, 1.2, 8.0, 10.0, None, None, f, 6),
    ]


def test_yellow_rows_clean(spark):
    raw = spark.createDataFrame(yellow_rows(), YELLOW)
    out = {r.source_row: r for r in cleaning.prepare_trips(raw).collect()}
    assert sorted(out) == [0, 2, 3]
    r0 = out[0]
    assert r0.pu_location_id == 132 and r0.do_location_id == 48 and r0.vendor_id == 2
    assert r0.cab_type == "yellow" and r0.source_month == "2025-04"
    assert r0.trip_type is None and r0.ehail_fee is None
    r2 = out[2]
    assert r2.pickup_datetime == dt.datetime(2025, 3, 31, 23, 55, 0, 123000)
    assert r2.passenger_count is None and r2.fare_amount == -5.0
    assert out[0].driver_id == out[0].driver_id and 1 <= r0.driver_id <= 1000
    assert "airport_fee" not in cleaning.prepare_trips(raw).columns


def test_green_rows_clean_and_rejected_cover_input(spark):
    raw = spark.createDataFrame(green_rows(), GREEN)
    clean = cleaning.prepare_trips(raw).collect()
    rejected = {r.source_row: r.reason for r in cleaning.rejected_rows(raw).collect()}
    assert [r.source_row for r in clean] == [0]
    assert clean[0].pickup_datetime == dt.datetime(2025, 2, 16, 17, 17, 46, 250000)
    assert clean[0].trip_type == 1
    assert rejected == {
        1: "bad_pickup",
        2: "bad_pickup",
        3: "missing_dropoff",
        4: "bad_dropoff",
        5: "bad_pickup",
        6: "missing_pickup",
    }


def test_driver_id_depends_on_row_only(spark):
    a = spark.createDataFrame(yellow_rows(), YELLOW)
    b = spark.createDataFrame(
        [r[:13] + ("green_tripdata_2025-02.parquet", r[14]) for r in yellow_rows()], YELLOW
    )
    ids_a = {r.source_row: r.driver_id for r in cleaning.prepare_trips(a).collect()}
    ids_b = {r.source_row: r.driver_id for r in cleaning.prepare_trips(b).collect()}
    assert ids_a == ids_b


def test_both_time_layouts_prefer_lpep(spark):
    df = spark.createDataFrame(
        [(None, dt.datetime(2025, 4, 1, 10), "2025-04-01 10:05:00", dt.datetime(2025, 4, 1, 10, 5), "f", 0)],
        "lpep_pickup_datetime string, tpep_pickup_datetime timestamp, lpep_dropoff_datetime string, "
        "tpep_dropoff_datetime timestamp, source_file string, source_row bigint",
    )
    assert cleaning.prepare_trips(df).count() == 0


def test_missing_time_columns_fail(spark):
    df = spark.createDataFrame([(1, "f", 0)], "VendorID int, source_file string, source_row bigint")
    with pytest.raises(CleaningError):
        cleaning.prepare_trips(df)


def test_name_clash_fails(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1), "f", 0)],
        "VendorID int, vendor_id int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
        "source_file string, source_row bigint",
    )
    with pytest.raises(CleaningError):
        cleaning.prepare_trips(df)


def test_out_of_range_code_fails_the_job(spark):
    rows = [yellow_rows()[0][:3] + (300.0,) + yellow_rows()[0][4:]]
    raw = spark.createDataFrame(rows, YELLOW)
    with pytest.raises(Exception):
        cleaning.prepare_trips(raw).collect()


def test_prepare_all_unions_differing_schemas(spark):
    out = cleaning.prepare_all(
        [spark.createDataFrame(yellow_rows(), YELLOW), spark.createDataFrame(green_rows(), GREEN)]
    )
    assert out.count() == 4
    assert out.columns[-3:] == ["source_file", "source_row", "source_month"]


def test_numeric_time_columns_are_rejected(spark):
    df = spark.createDataFrame(
        [(1700000000, 1700000600, "f", 0)],
        "tpep_pickup_datetime long, tpep_dropoff_datetime long, source_file string, source_row bigint",
    )
    with pytest.raises(CleaningError):
        cleaning.prepare_trips(df)


def test_nan_codes_are_missing_for_cleaning_and_checks_alike(spark):
    row = (float("nan"), dt.datetime(2025, 4, 1, 8), dt.datetime(2025, 4, 1, 9), "yellow_tripdata_2025-04.parquet", 0)
    raw = spark.createDataFrame([row], "RatecodeID double, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, source_file string, source_row long")
    assert cleaning.prepare_trips(raw).first().ratecode_id is None
    assert quality.file_violations(raw, "yellow").first().code_range == 0
