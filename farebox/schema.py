"""Column layout of clean trips and of the stored, versioned trip table.

Every job in the package agrees on these names and types. Clean rows carry
the 23 load columns below in load order, plus lineage (``source_file``,
``source_row``, ``source_month``). The stored table keeps 26 columns, in its
own order, and is partitioned by ``pickup_yyyymm``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# The 23 clean trip columns, in load order, with their Spark SQL types.
CLEAN_COLUMNS: list[tuple[str, str]] = [
    ("driver_id", "bigint"),
    ("pu_location_id", "bigint"),
    ("do_location_id", "bigint"),
    ("vendor_id", "bigint"),
    ("ratecode_id", "bigint"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("trip_distance", "float"),
    ("fare_amount", "float"),
    ("total_amount", "float"),
    ("extra", "float"),
    ("mta_tax", "float"),
    ("tip_amount", "float"),
    ("tolls_amount", "float"),
    ("ehail_fee", "float"),
    ("improvement_surcharge", "float"),
    ("congestion_surcharge", "float"),
    ("cbd_congestion_fee", "float"),
    ("passenger_count", "smallint"),
    ("payment_type", "smallint"),
    ("trip_type", "smallint"),
    ("cab_type", "string"),
    ("store_and_fwd_flag", "string"),
]
CLEAN_NAMES: list[str] = [name for name, _ in CLEAN_COLUMNS]
CLEAN_TYPES: dict[str, str] = dict(CLEAN_COLUMNS)

# Lineage carried by clean rows: the raw file, the row's position in it, and
# the file's month ('YYYY-MM').
LINEAGE_COLUMNS: list[tuple[str, str]] = [
    ("source_file", "string"),
    ("source_row", "bigint"),
    ("source_month", "string"),
]
PREPARED_COLUMNS: list[tuple[str, str]] = CLEAN_COLUMNS + LINEAGE_COLUMNS

# Clean columns cast to float: the distance and the ten money columns.
FLOAT_MEASURES: list[str] = [n for n, t in CLEAN_COLUMNS if t == "float"]
# Small code columns stored as unsigned 8-bit values.
SMALL_CODES: list[str] = ["passenger_count", "payment_type", "trip_type"]
# Surcharge, tax, tip and toll columns summed by the fee report.
FEE_COLUMNS: list[str] = [
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "cbd_congestion_fee",
]

# The stored trip table: 26 columns in table order, and whether each must hold
# a value. A required column that a load lacks entirely is filled with 0 or ''.
TABLE_COLUMNS: list[tuple[str, str, bool]] = [
    ("driver_id", "bigint", True),
    ("pickup_datetime", "timestamp", True),
    ("dropoff_datetime", "timestamp", True),
    ("passenger_count", "smallint", False),
    ("trip_distance", "float", True),
    ("pu_location_id", "bigint", True),
    ("do_location_id", "bigint", True),
    ("fare_amount", "float", True),
    ("total_amount", "float", True),
    ("cab_type", "string", True),
    ("vendor_id", "bigint", True),
    ("store_and_fwd_flag", "string", False),
    ("ratecode_id", "bigint", False),
    ("extra", "float", False),
    ("mta_tax", "float", False),
    ("tip_amount", "float", False),
    ("tolls_amount", "float", False),
    ("ehail_fee", "float", False),
    ("improvement_surcharge", "float", False),
    ("payment_type", "smallint", False),
    ("trip_type", "smallint", False),
    ("congestion_surcharge", "float", False),
    ("cbd_congestion_fee", "float", False),
    ("_etl_timestamp", "timestamp", True),
    ("_source_file", "string", True),
    ("_row_index", "bigint", True),
]
TABLE_NAMES: list[str] = [name for name, _, _ in TABLE_COLUMNS]
TABLE_TYPES: dict[str, str] = {name: typ for name, typ, _ in TABLE_COLUMNS}
PARTITION_COLUMN = "pickup_yyyymm"

# Row versions: a key identifies a trip; among rows of one key the greatest
# version wins, compared column by column.
TRIP_KEY: list[str] = ["driver_id", "pickup_datetime"]
VERSION_ORDER: list[str] = ["_etl_timestamp", "_source_file", "_row_index"]
POSITION: list[str] = ["_source_file", "_row_index"]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for one of the simple type names used in this module."""
    return _TYPES[name]


def table_struct(with_partition: bool = True, added: Sequence[T.StructField] = ()) -> T.StructType:
    """The stored table as a ``StructType``; columns added later follow the usual ones, the partition column comes last."""
    fields = [T.StructField(n, spark_type(t), True) for n, t, _ in TABLE_COLUMNS] + list(added)
    if with_partition:
        fields.append(T.StructField(PARTITION_COLUMN, T.IntegerType(), True))
    return T.StructType(fields)


def table_ddl(with_partition: bool = True) -> str:
    """Column list for ``CREATE TABLE``, in table order."""
    cols = [f"`{n}` {t}" for n, t, _ in TABLE_COLUMNS]
    if with_partition:
        cols.append(f"`{PARTITION_COLUMN}` int")
    return ", ".join(cols)


def prepared_struct() -> T.StructType:
    """Clean rows with lineage, as ``prepare_trips`` returns them."""
    return T.StructType(
        [T.StructField(n, spark_type(t), True) for n, t in PREPARED_COLUMNS]
    )
