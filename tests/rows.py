"""Small stored-trip rows for tests; every value here is made up."""

import datetime as dt

from farebox import schema


def stored_row(driver_id, pickup, dropoff, distance, fare, etl, source_file="yellow_tripdata_2025-04.parquet",
               row_index=0, cab_type="yellow", total=None):
    values = dict.fromkeys(schema.TABLE_NAMES)
    values.update(
        driver_id=driver_id,
        pickup_datetime=dt.datetime.fromisoformat(pickup),
        dropoff_datetime=dt.datetime.fromisoformat(dropoff),
        trip_distance=distance,
        fare_amount=fare,
        total_amount=fare if total is None else total,
        pu_location_id=1,
        do_location_id=2,
        vendor_id=1,
        cab_type=cab_type,
        _etl_timestamp=dt.datetime.fromisoformat(etl),
        _source_file=source_file,
        _row_index=row_index,
    )
    return tuple(values[n] for n in schema.TABLE_NAMES)


def stored_frame(spark, rows):
    return spark.createDataFrame(rows, schema.table_struct(with_partition=False))


V1 = "2025-05-01 00:00:00"
V2 = "2025-05-02 00:00:00"


def golden_rows():
    """Eight rows of one file; version 2 is later than version 1."""
    return [
        stored_row(1, "2025-04-01 10:00:59", "2025-04-01 10:01:01", 1.0, 10.0, V1, row_index=1),
        stored_row(1, "2025-04-01 10:30:00", "2025-04-01 11:00:00", 2.5, 20.0, V1, row_index=2),
        stored_row(1, "2025-04-01 10:30:00", "2025-04-01 11:00:00", 2.5, 22.0, V2, row_index=3),
        stored_row(2, "2025-04-02 08:00:05", "2025-04-02 08:00:50", 0.5, 3.0, V1, row_index=4),
        stored_row(3, "2025-03-31 23:50:00", "2025-04-01 00:10:00", 4.0, 15.0, V1, row_index=5),
        stored_row(3, "2025-03-31 23:55:00", "2025-04-01 00:05:00", 2.0, -5.0, V1, row_index=6),
        stored_row(4, "2025-04-03 09:00:00", "2025-04-03 09:10:00", 1.0, 7.0, V1, row_index=7),
        stored_row(4, "2025-04-03 09:00:00", "2025-04-03 08:58:00", 3.0, 9.0, V1, row_index=8),
    ]
