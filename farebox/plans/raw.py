"""Jobs over the raw trip tables of a data folder: cleaning and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import cleaning, profiling, quality
from farebox.session import prepare_session
from farebox.sources.folder import RAW_TABLES, TableFolder


def _folder(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(prepare_session(spark), data_dir)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of every raw table, each cleaned with its own schema."""
    return cleaning.prepare_all(list(_folder(spark, data_dir).raw_tables().values()))


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow and green rows as clean, typed trip rows with lineage."""
    return prepared(spark, data_dir)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, with their raw times and the reason."""
    return _union([cleaning.rejected_rows(r) for r in _folder(spark, data_dir).raw_tables().values()])


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column's clean name and whether cleaning keeps it, from the schemas alone."""
    return quality.column_mapping(spark, _folder(spark, data_dir).raw_tables())


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks a load depends on, per raw table: time columns, name clashes, id and code ranges, file names."""
    return quality.validate_raw_files(_folder(spark, data_dir).raw_tables(), RAW_TABLES)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: rows read, rows dropped for invalid times, rows a load appends."""
    return _union([quality.load_row_counts(r) for r in _folder(spark, data_dir).raw_tables().values()])


def raw_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips recorded more than once within a raw file: first position and number of copies."""
    return _union([quality.raw_duplicate_trips(r) for r in _folder(spark, data_dir).raw_tables().values()])


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file, kept but suspicious trips.

    Reversed, outside the file month, refunds, zero distance, no passenger
    count, and repeats.
    """
    return quality.data_quality_counts(prepared(spark, data_dir))


def partitions_touched_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file, the pickup months its clean rows fall in, so a load knows which months it touches."""
    return quality.partitions_touched(prepared(spark, data_dir))


def profile_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab type, month and clean column: type, rows and missing values of the cleaned file."""
    return profiling.profile_months(prepared(spark, data_dir))


def load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file, clean rows whose key is already stored or shared with another clean row."""
    folder = _folder(spark, data_dir)
    return quality.load_conflicts(prepared(spark, data_dir), folder.stored())
