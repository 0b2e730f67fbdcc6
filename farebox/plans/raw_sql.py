"""DuckDB statements of what cleaning and the raw-file checks return.

``CLEAN_TRIPS`` restates cleaning for the two raw layouts: yellow files with
``tpep_*`` timestamp columns, green files with ``lpep_*`` text times.
"""

from __future__ import annotations

from farebox import schema

_FILE = r"'^([a-z]+)_tripdata_(\d{4}-\d{2})\.parquet$'"
_TEXT_TIME = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?'"


def _text_time(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, {_TEXT_TIME}) THEN TRY_CAST({col} AS TIMESTAMP) END)"


def _clean_select(table: str, pickup: str, dropoff: str, has_green_columns: bool) -> str:
    ehail = "CAST(ehail_fee AS FLOAT)" if has_green_columns else "CAST(NULL AS FLOAT)"
    trip_type = "CAST(trip_type AS SMALLINT)" if has_green_columns else "CAST(NULL AS SMALLINT)"
    return f"""
  SELECT
    ('0x' || substr(md5('42:' || CAST(source_row AS VARCHAR)), 1, 8))::BIGINT % 1000 + 1 AS driver_id,
    CAST(PULocationID AS BIGINT) AS pu_location_id,
    CAST(DOLocationID AS BIGINT) AS do_location_id,
    CAST(VendorID AS BIGINT) AS vendor_id,
    CAST(RatecodeID AS BIGINT) AS ratecode_id,
    timezone('UTC', date_trunc('millisecond', p)) AS pickup_datetime,
    timezone('UTC', date_trunc('millisecond', d)) AS dropoff_datetime,
    CAST(trip_distance AS FLOAT) AS trip_distance,
    CAST(fare_amount AS FLOAT) AS fare_amount,
    CAST(total_amount AS FLOAT) AS total_amount,
    CAST(extra AS FLOAT) AS extra,
    CAST(mta_tax AS FLOAT) AS mta_tax,
    CAST(tip_amount AS FLOAT) AS tip_amount,
    CAST(tolls_amount AS FLOAT) AS tolls_amount,
    {ehail} AS ehail_fee,
    CAST(improvement_surcharge AS FLOAT) AS improvement_surcharge,
    CAST(congestion_surcharge AS FLOAT) AS congestion_surcharge,
    CAST(cbd_congestion_fee AS FLOAT) AS cbd_congestion_fee,
    CAST(passenger_count AS SMALLINT) AS passenger_count,
    CAST(payment_type AS SMALLINT) AS payment_type,
    {trip_type} AS trip_type,
    regexp_extract(source_file, {_FILE}, 1) AS cab_type,
    store_and_fwd_flag,
    source_file,
    source_row,
    regexp_extract(source_file, {_FILE}, 2) AS source_month
  FROM (SELECT *, {pickup} AS p, {dropoff} AS d FROM {table})
  WHERE p IS NOT NULL AND d IS NOT NULL"""


CLEAN_TRIPS = (
    "clean AS ("
    + _clean_select("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", False)
    + "\n  UNION ALL"
    + _clean_select(
        "green_trips", _text_time("lpep_pickup_datetime"), _text_time("lpep_dropoff_datetime"), True
    )
    + "\n)"
)

PREPARE_TRIPS = f"WITH {CLEAN_TRIPS}\nSELECT * FROM clean\n"

_RAW_TIMES = f"""
raw_times AS (
  SELECT source_file, source_row, tpep_pickup_datetime IS NULL AS no_p,
         tpep_pickup_datetime IS NULL AS bad_p, tpep_dropoff_datetime IS NULL AS no_d,
         tpep_dropoff_datetime IS NULL AS bad_d,
         strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS raw_pickup,
         strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS raw_dropoff
  FROM yellow_trips
  UNION ALL
  SELECT source_file, source_row, lpep_pickup_datetime IS NULL,
         {_text_time('lpep_pickup_datetime')} IS NULL, lpep_dropoff_datetime IS NULL,
         {_text_time('lpep_dropoff_datetime')} IS NULL,
         lpep_pickup_datetime, lpep_dropoff_datetime
  FROM green_trips
)"""

LOAD_ROW_COUNTS = f"""
WITH {_RAW_TIMES}
SELECT source_file, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count_if(bad_p OR bad_d) AS BIGINT) AS rows_dropped,
       CAST(count(*) - count_if(bad_p OR bad_d) AS BIGINT) AS rows_loaded
FROM raw_times GROUP BY source_file
"""

QUARANTINE_INVALID_ROWS = f"""
WITH {_RAW_TIMES}
SELECT source_file, source_row, regexp_extract(source_file, {_FILE}, 1) AS cab_type, raw_pickup, raw_dropoff,
       CASE WHEN no_p THEN 'missing_pickup' WHEN bad_p THEN 'bad_pickup'
            WHEN no_d THEN 'missing_dropoff' ELSE 'bad_dropoff' END AS reason
FROM raw_times WHERE bad_p OR bad_d
"""

PARTITIONS_TOUCHED_BY_LOAD = f"""
WITH {CLEAN_TRIPS}
SELECT source_file, pickup_yyyymm, CAST(count(*) AS BIGINT) AS rows,
       pickup_yyyymm = CAST(replace(source_month, '-', '') AS INTEGER) AS in_file_month
FROM (SELECT *, CAST(year(pickup_datetime AT TIME ZONE 'UTC') * 100
                     + month(pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pickup_yyyymm FROM clean)
GROUP BY source_file, pickup_yyyymm, source_month
"""

_QUALITY_COLUMNS = (
    "pu_location_id, do_location_id, vendor_id, ratecode_id, pickup_datetime, dropoff_datetime, "
    "trip_distance, fare_amount, total_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
    "improvement_surcharge, congestion_surcharge, cbd_congestion_fee, passenger_count, payment_type, "
    "trip_type, cab_type, store_and_fwd_flag, source_file, source_month"
)

DATA_QUALITY_COUNTS = f"""
WITH {CLEAN_TRIPS}
SELECT c.source_file, c.clean_rows, c.reversed_trips, c.out_of_month, c.negative_fares, c.zero_distance,
       c.null_passenger_count, c.clean_rows - d.distinct_rows AS repeated_rows
FROM (
  SELECT source_file, CAST(count(*) AS BIGINT) AS clean_rows,
         CAST(count_if(dropoff_datetime < pickup_datetime) AS BIGINT) AS reversed_trips,
         CAST(count_if(strftime(pickup_datetime AT TIME ZONE 'UTC', '%Y-%m') <> source_month) AS BIGINT)
           AS out_of_month,
         CAST(count_if(fare_amount < 0) AS BIGINT) AS negative_fares,
         CAST(count_if(trip_distance = 0) AS BIGINT) AS zero_distance,
         CAST(count_if(passenger_count IS NULL) AS BIGINT) AS null_passenger_count
  FROM clean GROUP BY source_file
) c JOIN (
  SELECT source_file, CAST(count(*) AS BIGINT) AS distinct_rows
  FROM (SELECT DISTINCT {_QUALITY_COLUMNS} FROM clean) GROUP BY source_file
) d USING (source_file)
"""

_YELLOW_RAW = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, "
    "source_file"
)
_GREEN_RAW = (
    "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
    "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, "
    "cbd_congestion_fee, source_file"
)

RAW_DUPLICATE_TRIPS = f"""
SELECT source_file, min(source_row) AS first_row, CAST(count(*) AS BIGINT) AS copies
FROM yellow_trips GROUP BY {_YELLOW_RAW} HAVING count(*) >= 2
UNION ALL
SELECT source_file, min(source_row) AS first_row, CAST(count(*) AS BIGINT) AS copies
FROM green_trips GROUP BY {_GREEN_RAW} HAVING count(*) >= 2
"""

LOAD_CONFLICTS = f"""
WITH {CLEAN_TRIPS},
stored_keys AS (SELECT DISTINCT driver_id, pickup_datetime FROM trip_store),
clean_keys AS (SELECT driver_id, pickup_datetime, count(*) AS copies FROM clean GROUP BY ALL)
SELECT c.source_file, CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(s.driver_id) AS BIGINT) AS conflicting_rows,
       CAST(count_if(k.copies > 1) AS BIGINT) AS inner_conflicts
FROM clean c
JOIN clean_keys k ON c.driver_id = k.driver_id AND c.pickup_datetime = k.pickup_datetime
LEFT JOIN stored_keys s ON c.driver_id = s.driver_id AND c.pickup_datetime = s.pickup_datetime
GROUP BY c.source_file
"""


def _profile_part(position: int, name: str, typ: str) -> str:
    missing = f"{name} IS NULL OR isnan({name})" if typ == "float" else f"{name} IS NULL"
    return (
        f"SELECT cab_type, source_month, {position} AS column_position, '{name}' AS column_name, "
        f"'{typ}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count_if({missing}) AS BIGINT) AS null_count FROM clean GROUP BY cab_type, source_month"
    )


PROFILE_MONTHS = f"WITH {CLEAN_TRIPS}\n" + "\nUNION ALL\n".join(
    _profile_part(i + 1, n, t) for i, (n, t) in enumerate(schema.CLEAN_COLUMNS)
)


def _bad_whole(col: str, upper: int) -> str:
    return f"({col} IS NOT NULL AND NOT ({col} >= 0 AND {col} <= {upper} AND {col} = floor({col})))"


def _validation(table: str, cab: str, ids: list[str], codes: list[str]) -> str:
    id_bad = " OR ".join(_bad_whole(c, 4294967295) for c in ids)
    code_bad = " OR ".join(_bad_whole(c, 255) for c in codes)
    file_ok = f"regexp_full_match(source_file, '{cab}_tripdata_[0-9]{{4}}-(0[1-9]|1[0-2])\\.parquet')"
    names = f"(SELECT column_name FROM (DESCRIBE {table}))"
    clean = (
        "CASE column_name WHEN 'PULocationID' THEN 'pu_location_id' WHEN 'DOLocationID' THEN 'do_location_id' "
        "WHEN 'tpep_pickup_datetime' THEN 'pickup_datetime' WHEN 'lpep_pickup_datetime' THEN 'pickup_datetime' "
        "WHEN 'tpep_dropoff_datetime' THEN 'dropoff_datetime' WHEN 'lpep_dropoff_datetime' THEN 'dropoff_datetime' "
        "ELSE regexp_replace(lower(regexp_replace(column_name, '([A-Z]+)', '_\\1', 'g')), '^_', '') END"
    )
    return f"""
SELECT '{table}' AS table_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (
  SELECT 'time_columns' AS check_name,
         2 - (SELECT count(*) > 0 FROM {names} WHERE column_name IN ('lpep_pickup_datetime', 'tpep_pickup_datetime'))::INT
           - (SELECT count(*) > 0 FROM {names} WHERE column_name IN ('lpep_dropoff_datetime', 'tpep_dropoff_datetime'))::INT
           AS violations
  UNION ALL
  SELECT 'name_clash', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT {clean} AS c FROM {names})
                          GROUP BY c HAVING count(*) > 1))
  UNION ALL SELECT 'id_range', (SELECT count_if({id_bad}) FROM {table})
  UNION ALL SELECT 'code_range', (SELECT count_if({code_bad}) FROM {table})
  UNION ALL SELECT 'file_names', (SELECT count_if(NOT coalesce({file_ok}, false)) FROM {table})
)"""


VALIDATE_RAW_FILES = (
    _validation(
        "yellow_trips", "yellow", ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"],
        ["passenger_count", "payment_type"],
    )
    + "\nUNION ALL"
    + _validation(
        "green_trips", "green", ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"],
        ["passenger_count", "payment_type", "trip_type"],
    )
)


_CLEAN_NAME = (
    "CASE column_name WHEN 'PULocationID' THEN 'pu_location_id' WHEN 'DOLocationID' THEN 'do_location_id' "
    "WHEN 'tpep_pickup_datetime' THEN 'pickup_datetime' WHEN 'lpep_pickup_datetime' THEN 'pickup_datetime' "
    "WHEN 'tpep_dropoff_datetime' THEN 'dropoff_datetime' WHEN 'lpep_dropoff_datetime' THEN 'dropoff_datetime' "
    "WHEN 'source_file' THEN 'source_file' WHEN 'source_row' THEN 'source_row' "
    "ELSE regexp_replace(lower(regexp_replace(column_name, '([A-Z]+)', '_\\1', 'g')), '^_', '') END"
)
_SPARK_TYPE = (
    "CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END"
)
_KEPT = ", ".join(f"'{n}'" for n in [*schema.CLEAN_NAMES, "source_file", "source_row"])


def _mapping(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, column_name AS raw_name, {_SPARK_TYPE} AS raw_type, "
        f"{_CLEAN_NAME} AS clean_name, ({_CLEAN_NAME}) IN ({_KEPT}) AS kept FROM (DESCRIBE {table})"
    )


COLUMN_MAPPING = _mapping("yellow_trips") + "\nUNION ALL\n" + _mapping("green_trips")
