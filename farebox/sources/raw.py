"""Raw monthly trip files.

A raw file is named ``{cab}_tripdata_{YYYY-MM}.parquet`` and keeps the column
spellings and types its publisher used. Each row is tagged with the file it
came from (``source_file``) and its position in it (``source_row``); these two
columns are the lineage every later step relies on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File names of published monthly trip files: cab type and month.
FILE_NAME_PATTERN = r"^([a-z]+)_tripdata_(\d{4}-\d{2})\.parquet$"


def monthly_file_name(cab_type: str, month: str) -> str:
    """The published name of one cab type's file for one month ('YYYY-MM')."""
    return f"{cab_type}_tripdata_{month}.parquet"


def cab_type_of(source_file: Column) -> Column:
    """Cab type named by a file name ('' when the name does not match)."""
    return F.regexp_extract(source_file, FILE_NAME_PATTERN, 1)


def month_of(source_file: Column) -> Column:
    """Month ('YYYY-MM') named by a file name ('' when the name does not match)."""
    return F.regexp_extract(source_file, FILE_NAME_PATTERN, 2)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_row`` from the scan's file metadata.

    Tables that already carry both columns are returned unchanged, so exports
    that bundle several files into one table keep their own lineage.
    """
    if "source_file" in df.columns and "source_row" in df.columns:
        return df
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.row_index").alias("source_row"),
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw table or file with its own schema, keeping lineage."""
    return with_lineage(spark.read.parquet(path))


def read_monthly_files(
    spark: SparkSession, base_uri: str, cab_type: str, months: Iterable[str]
) -> DataFrame | None:
    """Read one cab type's files for the given months under ``base_uri``.

    All files of one cab type share a raw schema. No months means no work
    (``None``); a missing file raises, as the scan fails on it.
    """
    paths = [f"{base_uri.rstrip('/')}/{monthly_file_name(cab_type, m)}" for m in months]
    if not paths:
        return None
    return with_lineage(spark.read.parquet(*paths))


def list_monthly_files(spark: SparkSession, base_uri: str) -> DataFrame:
    """Monthly trip files under ``base_uri``: name, cab type, month, size, modified.

    Uses the binary-file source for the listing only; the ``content`` column
    is never selected, so no file is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*_tripdata_*.parquet")
        .load(base_uri)
        .select("path", "length", "modificationTime")
    )
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return listing.select(
        name.alias("file_name"),
        cab_type_of(name).alias("cab_type"),
        month_of(name).alias("data_month"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    ).where(F.col("cab_type") != "")


def select_files(raw: DataFrame, file_names: Iterable[str]) -> DataFrame:
    """Rows of the named files only; the filter reaches the Parquet scan."""
    return raw.where(F.col("source_file").isin(list(file_names)))
