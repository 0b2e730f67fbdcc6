"""The stored trip table: Parquet, partitioned by pickup month, append-only.

Rows are never updated in place. A load appends new row versions; reads
settle versions with ``operators.versions.latest_view``. Only maintenance
(``plans.maintenance``) rewrites whole months, from a staged copy, with
dynamic partition overwrite so that other months are left alone.

Every write lays rows out the same way: in ranges of month, driver and pickup
time, sorted within each task. A task writes one range, so the files of a
month don't overlap, their number is near tasks plus months, and Parquet
min/max statistics skip files for driver and time filters. Spark samples the
rows once more to find the ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from farebox import schema
from farebox.functions import year_month_key

MONTH = schema.PARTITION_COLUMN


def _default(typ: str) -> Column:
    return F.lit("" if typ == "string" else 0).cast(typ)


def to_table_rows(prepared: DataFrame, load_ts: dt.datetime | str | None = None) -> DataFrame:
    """Clean rows as stored rows: versioned, with lineage renamed, in table order.

    ``_etl_timestamp`` is ``load_ts`` (the current time when omitted);
    ``_source_file`` and ``_row_index`` come from the clean lineage. A required
    column the rows lack entirely gets 0 or '', an optional one null; the
    month partition column is derived from the pickup time.
    """
    stamp = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    provided = {
        "_etl_timestamp": stamp,
        "_source_file": F.col("source_file"),
        "_row_index": F.col("source_row"),
    }
    cols = []
    for name, typ, required in schema.TABLE_COLUMNS:
        if name in prepared.columns:
            expr = F.col(name)
        elif name in provided:
            expr = provided[name]
        elif required:
            expr = _default(typ)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(typ).alias(name))
    cols.append(year_month_key(F.col("pickup_datetime")).alias(MONTH))
    return prepared.select(*cols)


def conform(rows: DataFrame, added: Sequence[StructField] = ()) -> DataFrame:
    """Stored rows in table column order (by name), with the month column.

    ``added`` are the columns that the table got later (``TripTable.added``); rows that lack one hold null in it.
    """
    if MONTH not in rows.columns:
        rows = rows.withColumn(MONTH, year_month_key(F.col("pickup_datetime")))
    return rows.select(
        *[F.col(n).cast(t).alias(n) for n, t, _ in schema.TABLE_COLUMNS],
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in added],
        F.col(MONTH).cast("int").alias(MONTH),
    )


#: Overwrite only the partitions that the written rows have.
DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}

LAYOUT = (MONTH, "driver_id", "pickup_datetime")


def write_layout(rows: DataFrame) -> DataFrame:
    """Deal rows out in ranges of month, driver and pickup, sorted within each."""
    return rows.repartitionByRange(*LAYOUT).sortWithinPartitions(*LAYOUT)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for one write, restored afterwards."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stage(rows: DataFrame, path: str, added: Sequence[StructField] = ()) -> DataFrame:
    """Write stored rows in the table's layout to a staging folder and read them back from there."""
    write_layout(conform(rows, added)).write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    return rows.sparkSession.read.schema(schema.table_struct(added=added)).parquet(path)


def staged_rows(spark: SparkSession, path: str, added: Sequence[StructField] = ()) -> DataFrame:
    """A staged copy's rows for the second write: sorted within tasks, not shuffled."""
    return conform(spark.read.schema(schema.table_struct(added=added)).parquet(path), added).sortWithinPartitions(*LAYOUT)


def drop_months(spark: SparkSession, name: str, months: list[int]) -> None:
    """Remove all rows of some months from a table partitioned by month."""
    for month in months:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({MONTH} = {month})")
    spark.catalog.refreshTable(name)


class TripTable:
    """A trip table registered in the session catalog under ``name``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @classmethod
    def create(cls, spark: SparkSession, name: str, replace: bool = False) -> "TripTable":
        """Create the empty, month-partitioned table; ``replace`` drops an old one first."""
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.table_ddl()}) "
            f"USING parquet PARTITIONED BY ({MONTH})"
        )
        return cls(spark, name)

    def rows(self) -> DataFrame:
        """Every stored row and version, with the month column."""
        return self.spark.table(self.name)

    def stored(self) -> DataFrame:
        """Every stored row and version, the 26 table columns only."""
        return self.rows().select(*schema.TABLE_NAMES)

    def added(self) -> list[StructField]:
        """The columns that the table got after it was created."""
        return [field for field in self.rows().schema if field.name not in (*schema.TABLE_NAMES, MONTH)]

    def add_column(self, name: str, sql_type: str) -> None:
        """Add a column to the definition; stored rows hold null in it, and no file is touched. Existing columns stay as they are."""
        if name not in self.rows().columns:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS (`{name}` {sql_type})")
            self.refresh()

    def append(self, rows: DataFrame) -> None:
        """Append stored rows by column name; nothing already stored changes."""
        write_layout(conform(rows, self.added())).write.insertInto(self.name, overwrite=False)
        self.refresh()

    def refresh(self) -> None:
        """Drop this session's cached file listing of the table.

        Writes made through another session (a streaming micro-batch runs in
        a session of its own) leave this session's listing stale: a new file
        in a month folder already listed would go unseen.
        """
        self.spark.catalog.refreshTable(self.name)

    def overwrite_months(self, rows: DataFrame) -> None:
        """Replace exactly the months present in ``rows``; other months stay.

        ``rows`` must not be read from this table itself: stage it first and
        use ``overwrite_from``. Dynamic partition overwrite is a session setting for
        ``insertInto``; it is switched on for this write only.
        """
        with session_settings(self.spark, DYNAMIC):
            write_layout(conform(rows, self.added())).write.insertInto(self.name, overwrite=True)
        self.refresh()

    def overwrite_from(self, staged: str) -> None:
        """Replace the months of a staged copy, which ``stage`` wrote in the table's layout.

        Each task copies one staged file, or a stretch of it, so the ranges
        stay as they are and nothing is shuffled again: a file counts as
        costly to open, which keeps Spark from packing several into a task.
        """
        whole = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        with session_settings(self.spark, DYNAMIC | {"spark.sql.files.openCostInBytes": whole}):
            staged_rows(self.spark, staged, self.added()).write.insertInto(self.name, overwrite=True)
        self.refresh()

    def files(self) -> DataFrame:
        """Each stored file with its month, its first and last key, and its number within the month in key order."""
        key = F.struct("driver_id", "pickup_datetime")
        ranges = self.rows().groupBy(MONTH, F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("first"), F.max(key).alias("last"))
        in_order = Window.partitionBy(MONTH).orderBy("first", "last", "file")
        return ranges.withColumn("file_no", F.row_number().over(in_order))

    def truncate(self) -> None:
        """Remove every row of every month; the definition and partitioning stay."""
        self.spark.sql(f"TRUNCATE TABLE {self.name}")
        self.refresh()


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """A database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
