"""DuckDB statements of what the stored-table reports return.

They are independent restatements over the same tables (registered as views
under their own names), used by the tests to check the Spark jobs. Times are
taken in UTC; floats are widened to double before arithmetic.
"""

from __future__ import annotations

from farebox import schema

_VERSION_ORDER = "ORDER BY _etl_timestamp DESC, _source_file DESC, _row_index DESC"
_LATEST = f"""
latest AS (
  SELECT * FROM trip_store
  QUALIFY row_number() OVER (PARTITION BY driver_id, pickup_datetime {_VERSION_ORDER}) = 1
)"""
_MONTH = (
    "CAST(year(pickup_datetime AT TIME ZONE 'UTC') * 100 "
    "+ month(pickup_datetime AT TIME ZONE 'UTC') AS INTEGER)"
)


def _minutes(a: str, b: str) -> str:
    return f"date_diff('minute', {a} AT TIME ZONE 'UTC', {b} AT TIME ZONE 'UTC')"


_TOTALS = """
  sum(CAST(trip_distance AS DOUBLE) * 1.60934) AS total_distance_km,
  sum(CAST(fare_amount AS DOUBLE)) AS total_fare,
  CAST(count(*) AS BIGINT) AS trip_count"""

TRIP_COUNT = f"""
WITH {_LATEST}
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM latest
"""

LATEST_PER_KEY = f"""
WITH {_LATEST}
SELECT * FROM latest
"""

LATEST_AS_OF = f"""
SELECT * FROM trip_store
WHERE _etl_timestamp <= TIMESTAMPTZ '2024-09-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY driver_id, pickup_datetime {_VERSION_ORDER}) = 1
"""

DRIVER_TOTALS = f"""
WITH {_LATEST}
SELECT driver_id, {_TOTALS}
FROM latest GROUP BY driver_id ORDER BY driver_id
"""

DRIVER_TOTALS_BY_CAB_TYPE = f"""
WITH {_LATEST}
SELECT driver_id, cab_type, {_TOTALS}
FROM latest GROUP BY driver_id, cab_type ORDER BY driver_id, cab_type
"""

MONTHLY_DRIVER_TOTALS = f"""
WITH {_LATEST}
SELECT {_MONTH} AS pickup_yyyymm, driver_id, {_TOTALS}
FROM latest GROUP BY ALL ORDER BY pickup_yyyymm, driver_id
"""

BUSIEST_DRIVERS_BY_MONTH = f"""
WITH {_LATEST}
SELECT pickup_yyyymm, CAST(rank AS INTEGER) AS rank, driver_id, trip_count, total_distance_km, total_fare
FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_yyyymm ORDER BY trip_count DESC, driver_id) AS rank
  FROM (SELECT {_MONTH} AS pickup_yyyymm, driver_id, {_TOTALS} FROM latest GROUP BY ALL)
)
WHERE rank <= 10
"""

DRIVER_SHIFT_BOUNDS = f"""
WITH {_LATEST}
SELECT driver_id, shift_start, shift_end, {_minutes('shift_start', 'shift_end')} AS shift_time_min
FROM (SELECT driver_id, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end
      FROM latest GROUP BY driver_id)
"""

_UTILIZATION = f"""
SELECT {{keys}}, shift_start, shift_end, total_trip_time_min,
       {_minutes('shift_start', 'shift_end')} AS shift_time_min,
       CAST(total_trip_time_min AS DOUBLE) / NULLIF({_minutes('shift_start', 'shift_end')}, 0) AS utilization_rate
FROM (
  SELECT {{keys}}, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end,
         CAST(sum({_minutes('pickup_datetime', 'dropoff_datetime')}) AS BIGINT) AS total_trip_time_min
  FROM (SELECT *, {_MONTH} AS pickup_yyyymm, CAST(pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date
        FROM latest) GROUP BY {{keys}}
)
"""

DRIVER_UTILIZATION = f"WITH {_LATEST}" + _UTILIZATION.format(keys="driver_id")

DRIVER_MONTH_UTILIZATION = f"WITH {_LATEST}" + _UTILIZATION.format(keys="driver_id, pickup_yyyymm")

DRIVER_DAY_UTILIZATION = f"WITH {_LATEST}" + _UTILIZATION.format(keys="driver_id, pickup_date")

TRIP_MINUTES = f"""
WITH {_LATEST}
SELECT driver_id, pickup_datetime, dropoff_datetime,
       {_minutes('pickup_datetime', 'dropoff_datetime')} AS trip_time_min
FROM latest
"""

DISTINCT_CAB_TYPES = f"""
WITH {_LATEST}
SELECT DISTINCT cab_type FROM latest
"""

CAB_MONTH_SUMMARY = f"""
WITH {_LATEST}
SELECT cab_type, {_MONTH} AS pickup_yyyymm, CAST(count(*) AS BIGINT) AS trips,
       sum(CAST(trip_distance AS DOUBLE) * 1.60934) AS total_distance_km,
       sum(CAST(fare_amount AS DOUBLE)) AS total_fare,
       sum(CAST(total_amount AS DOUBLE)) AS total_amount
FROM latest GROUP BY ALL
"""

FEE_TOTALS_BY_MONTH = (
    f"WITH {_LATEST}\nSELECT cab_type, {_MONTH} AS pickup_yyyymm, "
    + ", ".join(f"sum(CAST({c} AS DOUBLE)) AS {c}" for c in schema.FEE_COLUMNS)
    + "\nFROM latest GROUP BY ALL\n"
)

ZONE_MONTH_SUMMARY = f"""
WITH {_LATEST}
SELECT pu_location_id, {_MONTH} AS pickup_yyyymm, CAST(count(*) AS BIGINT) AS trips,
       sum(CAST(trip_distance AS DOUBLE) * 1.60934) AS total_distance_km,
       sum(CAST(fare_amount AS DOUBLE)) AS total_fare,
       sum(CAST(trip_distance AS DOUBLE) * 1.60934) / count(*) AS mean_distance_km
FROM latest GROUP BY ALL
"""

ZONE_PAIR_FLOWS = f"""
WITH {_LATEST}
SELECT pu_location_id, do_location_id, {_MONTH} AS pickup_yyyymm, CAST(count(*) AS BIGINT) AS trips,
       sum(CAST(fare_amount AS DOUBLE)) AS total_fare,
       CAST(sum({_minutes('pickup_datetime', 'dropoff_datetime')}) AS DOUBLE) / count(*) AS mean_trip_min
FROM latest GROUP BY ALL
"""

PAYMENT_MIX_BY_MONTH = f"""
WITH {_LATEST}
SELECT cab_type, {_MONTH} AS pickup_yyyymm, payment_type, CAST(count(*) AS BIGINT) AS trips,
       sum(CAST(fare_amount AS DOUBLE)) AS total_fare,
       sum(CAST(tip_amount AS DOUBLE)) AS total_tip,
       sum(CAST(tip_amount AS DOUBLE)) / nullif(sum(CAST(fare_amount AS DOUBLE)), 0) AS tip_share
FROM latest GROUP BY ALL
"""

HOURLY_DEMAND = f"""
WITH {_LATEST}
SELECT dayofweek(pickup_datetime AT TIME ZONE 'UTC') + 1 AS weekday,
       hour(pickup_datetime AT TIME ZONE 'UTC') AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trips,
       sum(CAST(fare_amount AS DOUBLE)) AS total_fare,
       CAST(sum({_minutes('pickup_datetime', 'dropoff_datetime')}) AS DOUBLE) / count(*) AS mean_trip_min
FROM latest GROUP BY ALL
"""

SUPERSEDED_ROWS = f"""
SELECT * FROM trip_store
QUALIFY row_number() OVER (PARTITION BY driver_id, pickup_datetime {_VERSION_ORDER}) > 1
"""

CORRECTED_TRIPS = """
WITH versions AS (
  SELECT DISTINCT ON (_source_file, _row_index, _etl_timestamp)
         _source_file, _row_index, _etl_timestamp, driver_id, pickup_datetime, fare_amount, total_amount
  FROM trip_store
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _source_file, _row_index ORDER BY _etl_timestamp DESC) AS rk
  FROM versions
)
SELECT n._source_file, n._row_index, n.driver_id, n.pickup_datetime,
       o._etl_timestamp AS old_etl_timestamp, n._etl_timestamp AS new_etl_timestamp,
       o.fare_amount AS old_fare_amount, n.fare_amount AS new_fare_amount,
       o.total_amount AS old_total_amount, n.total_amount AS new_total_amount
FROM ranked n JOIN ranked o
  ON n._source_file = o._source_file AND n._row_index = o._row_index AND n.rk = 1 AND o.rk = 2
WHERE n.fare_amount IS DISTINCT FROM o.fare_amount OR n.total_amount IS DISTINCT FROM o.total_amount
"""

KEY_COLLISIONS = """
SELECT driver_id, pickup_datetime,
       CAST(count(DISTINCT _source_file || ':' || CAST(_row_index AS VARCHAR)) AS BIGINT) AS positions,
       CAST(count(*) AS BIGINT) AS versions
FROM trip_store GROUP BY driver_id, pickup_datetime
HAVING count(DISTINCT _source_file || ':' || CAST(_row_index AS VARCHAR)) >= 2
"""

EXACT_DUPLICATE_ROWS = (
    "SELECT _source_file, _row_index, _etl_timestamp, CAST(count(*) AS BIGINT) AS copies\n"
    "FROM trip_store GROUP BY " + ", ".join(schema.TABLE_NAMES) + "\nHAVING count(*) >= 2\n"
)

PARTITION_SUMMARY = f"""
WITH stored AS (SELECT *, {_MONTH} AS pickup_yyyymm FROM trip_store),
latest AS (
  SELECT pickup_yyyymm FROM stored
  QUALIFY row_number() OVER (PARTITION BY driver_id, pickup_datetime {_VERSION_ORDER}) = 1
)
SELECT s.pickup_yyyymm, s.stored_rows, l.latest_rows, s.stored_rows - l.latest_rows AS superseded_rows,
       s.newest_version
FROM (SELECT pickup_yyyymm, CAST(count(*) AS BIGINT) AS stored_rows, max(_etl_timestamp) AS newest_version
      FROM stored GROUP BY pickup_yyyymm) s
JOIN (SELECT pickup_yyyymm, CAST(count(*) AS BIGINT) AS latest_rows FROM latest GROUP BY pickup_yyyymm) l
  USING (pickup_yyyymm)
"""


def _missing(name: str, typ: str) -> str:
    if typ == "float":
        return f"count_if({name} IS NULL OR isnan({name}))"
    return f"count_if({name} IS NULL)"


NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS column_position, '{n}' AS column_name, CAST({_missing(n, t)} AS BIGINT) AS null_count "
    "FROM trip_store"
    for i, (n, t, _) in enumerate(schema.TABLE_COLUMNS)
)

SCHEMA_PROFILE = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS column_position, '{n}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) - {_missing(n, t)} AS BIGINT) AS non_null_count, CAST(count(*) AS BIGINT) AS row_count "
    "FROM trip_store"
    for i, (n, t, _) in enumerate(schema.TABLE_COLUMNS)
)

_TRIP_COLUMNS = [c for c in schema.TABLE_NAMES if c not in schema.VERSION_ORDER]
_DIFFERENT = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _TRIP_COLUMNS)

CHANGES_SINCE = f"""
WITH {_LATEST}, earlier AS ({LATEST_AS_OF.replace("2024-09-01 00:00:00", "2024-09-02 04:00:00")})
SELECT CASE WHEN o.driver_id IS NULL THEN 'insert' ELSE 'update' END AS change, n.*
FROM latest n LEFT JOIN earlier o USING (driver_id, pickup_datetime)
WHERE o.driver_id IS NULL OR {_DIFFERENT}
"""

DRIVER_SHIFTS = f"""
WITH {_LATEST},
trips AS (
  SELECT driver_id, pickup_datetime AS s, greatest(pickup_datetime, dropoff_datetime) AS e FROM latest
),
reached AS (
  SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM trips
),
numbered AS (
  SELECT *, sum(CASE WHEN r IS NULL OR s >= r + INTERVAL 8 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY s) AS shift
  FROM reached
)
SELECT driver_id, min(s) AS shift_start, max(e) AS shift_end, count(*) AS trip_count,
  {_minutes("min(s)", "max(e)")} AS shift_time_min,
  CAST(sum(greatest(0, {_minutes("greatest(s, r)", "e")})) AS BIGINT) AS busy_time_min,
  sum(greatest(0, {_minutes("greatest(s, r)", "e")})) / nullif({_minutes("min(s)", "max(e)")}, 0) AS utilization_rate
FROM numbered GROUP BY driver_id, shift
"""

TRIPS_UNDER_WAY_BY_HOUR = f"""
WITH {_LATEST},
parts AS (
  SELECT h AS hour_start, greatest(pickup_datetime, h) AS s, least(dropoff_datetime, h + INTERVAL 1 HOUR) AS e
  FROM latest, unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hours(h)
  WHERE pickup_datetime < dropoff_datetime AND h < dropoff_datetime
),
moments AS (
  SELECT a.hour_start, a.s, count(*) AS trips
  FROM (SELECT DISTINCT hour_start, s FROM parts) a JOIN parts b ON a.hour_start = b.hour_start AND b.s <= a.s AND a.s < b.e
  GROUP BY a.hour_start, a.s
)
SELECT hour_start, peak_trips, mean_trips
FROM (SELECT hour_start, max(trips) AS peak_trips FROM moments GROUP BY hour_start)
JOIN (SELECT hour_start, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS mean_trips FROM parts GROUP BY hour_start) USING (hour_start)
"""

IDLE_TIME_BY_ZONE = f"""
WITH {_LATEST},
trips AS (
  SELECT *, struct_pack(e := greatest(pickup_datetime, dropoff_datetime), p := pickup_datetime, z := do_location_id) AS free FROM latest
),
reached AS (
  SELECT *, max(free) OVER (PARTITION BY driver_id ORDER BY pickup_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM trips
)
SELECT r.z AS do_location_id, count(*) AS waits,
  avg(epoch_us(pickup_datetime) - epoch_us(r.e)) / 6e7 AS mean_wait_min,
  avg(CASE WHEN pu_location_id <> r.z THEN 1 ELSE 0 END) AS left_empty_share
FROM reached WHERE pickup_datetime > r.e AND pickup_datetime < r.e + INTERVAL 8 HOUR
GROUP BY r.z
"""
