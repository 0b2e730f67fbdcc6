"""Column expressions shared by the jobs; all are built-in Spark functions."""

from farebox.functions.casts import checked_small_code, checked_unsigned_id, float_measure, is_missing
from farebox.functions.ids import driver_id_from_row
from farebox.functions.measures import miles_to_km, safe_ratio
from farebox.functions.names import clean_name, snake_case
from farebox.functions.time import (
    minutes_between,
    parse_strict_timestamp,
    timestamp_text,
    to_millis,
    year_month_key,
)

__all__ = [
    "checked_small_code",
    "checked_unsigned_id",
    "clean_name",
    "driver_id_from_row",
    "float_measure",
    "is_missing",
    "miles_to_km",
    "minutes_between",
    "parse_strict_timestamp",
    "safe_ratio",
    "snake_case",
    "timestamp_text",
    "to_millis",
    "year_month_key",
]
