"""Cleaning: raw trip rows to clean, typed trip rows.

Cleaning is a chain of narrow transformations with no shuffle, so it runs
where the scan runs. Each raw table is cleaned with its own schema; the time
columns, renames and casts are chosen from the columns that exist.

Rules, in order:

* pickup and drop-off come from ``lpep_*`` if that column exists, else
  ``tpep_*``; neither existing is an error;
* text times must read 'yyyy-MM-dd HH:mm:ss' with an optional fraction and be
  real calendar times; temporal columns keep their wall-clock value; rows
  with either time missing or invalid are dropped (``rejected_rows`` keeps
  them, with the reason);
* names become snake case, with aliases for the zone ids;
* every column whose clean name contains ``_id`` becomes an unsigned 32-bit
  id (bigint), the three code columns unsigned 8-bit (smallint); a value
  that is not a whole number in range stops the job;
* the distance and money columns become float, NaN becoming null;
* ``driver_id`` is generated from the row position, ``cab_type`` and
  ``source_month`` are read from the file name;
* times are truncated to milliseconds; the 23 clean columns are returned in
  load order (null where the file lacks one), followed by the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schema
from farebox.functions import (
    checked_small_code,
    checked_unsigned_id,
    clean_name,
    driver_id_from_row,
    float_measure,
    parse_strict_timestamp,
    timestamp_text,
    to_millis,
)
from farebox.sources.raw import cab_type_of, month_of

PICKUP_SOURCES = ("lpep_pickup_datetime", "tpep_pickup_datetime")
DROPOFF_SOURCES = ("lpep_dropoff_datetime", "tpep_dropoff_datetime")
LINEAGE = ("source_file", "source_row")

#: Clean columns that cleaning makes itself, whatever columns a raw table has.
GENERATED = ("driver_id", "cab_type", "pickup_datetime", "dropoff_datetime")


class CleaningError(ValueError):
    """A raw table cannot be cleaned as it is (missing times, name clash)."""


def pick_time_column(columns: list[str], candidates: tuple[str, ...]) -> str:
    """The first candidate that exists; existence decides, not row values."""
    for name in candidates:
        if name in columns:
            return name
    raise CleaningError(f"none of {list(candidates)} is present")


def parse_time(col: Column, dtype: T.DataType, name: str) -> Column:
    """A raw time as a timestamp: strict parse for text, cast for temporals."""
    if isinstance(dtype, T.StringType):
        return parse_strict_timestamp(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return col.cast("timestamp")
    raise CleaningError(f"time column {name} has unsupported type {dtype.simpleString()}")


def clean_names(columns: list[str]) -> dict[str, str]:
    """Raw name to clean name for the non-time columns; clashes are errors."""
    times = set(PICKUP_SOURCES + DROPOFF_SOURCES)
    mapping = {c: clean_name(c) for c in columns if c not in times}
    seen: dict[str, str] = {}
    for raw, clean in mapping.items():
        if clean in seen:
            raise CleaningError(f"columns {seen[clean]} and {raw} both become {clean}")
        seen[clean] = raw
    return mapping


def parsed_times(raw: DataFrame) -> tuple[Column, Column, str, str]:
    """Parsed pickup and drop-off expressions, and the raw columns they read."""
    dtypes = dict((f.name, f.dataType) for f in raw.schema.fields)
    pick = pick_time_column(raw.columns, PICKUP_SOURCES)
    drop = pick_time_column(raw.columns, DROPOFF_SOURCES)
    return (
        parse_time(F.col(pick), dtypes[pick], pick),
        parse_time(F.col(drop), dtypes[drop], drop),
        pick,
        drop,
    )


def _typed(raw_name: str, clean: str, dtype: T.DataType) -> Column | None:
    col = F.col(f"`{raw_name}`")
    if "_id" in clean:
        return checked_unsigned_id(col, dtype, clean)
    if clean in schema.SMALL_CODES:
        return checked_small_code(col, dtype, clean)
    if clean in schema.FLOAT_MEASURES:
        return float_measure(col, dtype)
    if clean in ("cab_type", "store_and_fwd_flag"):
        return col.cast("string")
    return None


def prepare_trips(raw: DataFrame) -> DataFrame:
    """Clean one raw table (one schema) into clean rows with lineage.

    ``raw`` must carry ``source_file`` and ``source_row``
    (``farebox.sources.raw.with_lineage`` adds them from file metadata).
    """
    for name in LINEAGE:
        if name not in raw.columns:
            raise CleaningError(f"raw rows need lineage column {name}")
    pickup, dropoff, _, _ = parsed_times(raw)
    names = clean_names(raw.columns)
    dtypes = dict((f.name, f.dataType) for f in raw.schema.fields)

    typed: dict[str, Column] = {}
    for raw_name, clean in names.items():
        expr = _typed(raw_name, clean, dtypes[raw_name])
        if expr is not None and clean in schema.CLEAN_TYPES:
            typed[clean] = expr

    source_file = F.col("source_file")
    typed["driver_id"] = driver_id_from_row(F.col("source_row"))
    typed["cab_type"] = cab_type_of(source_file)
    typed["pickup_datetime"] = to_millis(F.col("_pickup"))
    typed["dropoff_datetime"] = to_millis(F.col("_dropoff"))

    out = [typed.get(n, F.lit(None)).cast(t).alias(n) for n, t in schema.CLEAN_COLUMNS]
    out += [
        source_file.cast("string").alias("source_file"),
        F.col("source_row").cast("bigint").alias("source_row"),
        month_of(source_file).alias("source_month"),
    ]
    return (
        raw.withColumns({"_pickup": pickup, "_dropoff": dropoff})
        .where(F.col("_pickup").isNotNull() & F.col("_dropoff").isNotNull())
        .select(*out)
    )


def present_trips(raw: DataFrame) -> DataFrame:
    """Clean rows with only the clean columns that the raw table has, and lineage.

    Driver, cab type and times are always made. Columns the table lacks are
    left out rather than null, so the target can fill them with its defaults.
    """
    have = {clean_name(c) for c in raw.columns} | set(GENERATED)
    kept = [c for c in schema.CLEAN_NAMES if c in have]
    return prepare_trips(raw).select(*kept, *LINEAGE)


def prepare_all(raws: list[DataFrame]) -> DataFrame:
    """Clean several raw tables, each with its own schema, into one frame.

    Each table is cleaned before the union, so schemas that differ in names
    or types (bigint in one, double in another) never have to be merged.
    """
    cleaned = [prepare_trips(r) for r in raws]
    out = cleaned[0]
    for other in cleaned[1:]:
        out = out.unionByName(other)
    return out


def _raw_time_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    return timestamp_text(col)


def raw_measure(raw: DataFrame, raw_name: str, name: str) -> DataFrame:
    """One measure of raw rows under its new name, with their position as the trip table holds it; NaN gives null."""
    value = float_measure(F.col(raw_name), raw.select(raw_name).schema[0].dataType)
    return raw.select(F.col("source_file").alias("_source_file"), F.col("source_row").cast("bigint").alias("_row_index"), value.alias(name))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that ``prepare_trips`` drops, with their raw times and reason.

    The reason is the first that applies: 'missing_pickup', 'bad_pickup',
    'missing_dropoff', 'bad_dropoff'. Together with the clean rows these
    cover every raw row exactly once.
    """
    pickup, dropoff, pick, drop = parsed_times(raw)
    dtypes = dict((f.name, f.dataType) for f in raw.schema.fields)
    raw_pick, raw_drop = F.col(pick), F.col(drop)
    reason = (
        F.when(raw_pick.isNull(), F.lit("missing_pickup"))
        .when(pickup.isNull(), F.lit("bad_pickup"))
        .when(raw_drop.isNull(), F.lit("missing_dropoff"))
        .when(dropoff.isNull(), F.lit("bad_dropoff"))
    )
    return (
        raw.select(
            F.col("source_file").cast("string").alias("source_file"),
            F.col("source_row").cast("bigint").alias("source_row"),
            cab_type_of(F.col("source_file")).alias("cab_type"),
            _raw_time_text(raw_pick, dtypes[pick]).alias("raw_pickup"),
            _raw_time_text(raw_drop, dtypes[drop]).alias("raw_dropoff"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
