"""Upkeep of the stored trip table: compaction, sorting, taking back loads, truncation, clean-file export.

Compaction physically removes superseded row versions month by month. It
first finds the months that hold any key with more than one stored row
(an aggregation over month and key, combined map-side), then rewrites only
those months with their latest view, from a staged copy kept until the
rewrite has succeeded. Reads see the same rows before and after, and a
second run finds nothing to do. Compaction assumes it is the table's only
writer while it runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import schema
from farebox.operators import cleaning, loads, versions
from farebox.plans.load import rewrite_months
from farebox.session import prepare_session
from farebox.sources.clean_files import read_clean_files, write_clean_files
from farebox.sources.folder import TableFolder
from farebox.sources.trip_table import TripTable, conform, drop_months
from farebox.sources.workspace import Workspace

MONTH = schema.PARTITION_COLUMN


def months_with_superseded_rows(rows: DataFrame) -> list[int]:
    """Pickup months where some key has two or more stored rows."""
    multi = (
        versions.with_month(rows)
        .groupBy(MONTH, *schema.TRIP_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
    )
    return sorted(r[0] for r in multi.select(MONTH).distinct().collect())


def compact_table(table: TripTable, workspace: Workspace) -> list[int]:
    """Rewrite months holding superseded versions with only their latest rows.

    The latest rows of those months are first written to a staged copy; the
    table's months are then replaced from it. If that replacement fails, the
    staged copy stays and ``RewriteError`` names it for ``load.resume_rewrite``.
    """
    months = months_with_superseded_rows(table.rows())
    if not months:
        return []
    latest = versions.latest_view(table.rows().where(F.col(MONTH).isin(months)))
    rewrite_months(table, latest, workspace, "compact-staging")
    return months


def months_with_overlapping_files(table: TripTable) -> list[int]:
    """Months in which a file begins before an earlier one, in key order, has ended."""
    earlier = Window.partitionBy(MONTH).orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = table.files().withColumn("reached", F.max("last").over(earlier)).where("first < reached")
    return sorted(r[0] for r in overlaps.select(MONTH).distinct().collect())


def sort_table(table: TripTable, workspace: Workspace) -> list[int]:
    """Put each month in the order of driver and pickup over all its files; returns the months rewritten.

    Every load sorts its own rows, so after several loads the files of a month overlap and
    a look-up of one driver reads a file per load. Months whose files don't overlap are left alone,
    and a second run changes nothing. All versions and repeats stay. A run that is cut
    off leaves each month either as it was or complete in the staged copy that ``RewriteError`` names.
    """
    months = months_with_overlapping_files(table)
    if months:
        rewrite_months(table, table.rows().where(F.col(MONTH).isin(months)), workspace, "sort-staging")
    return months


def numbered_rows(table: TripTable) -> DataFrame:
    """Every stored row with the number of its file within the month, in key order."""
    rows = table.rows().withColumn("_file", F.col("_metadata.file_path"))
    files = table.files().select(F.col("file").alias("_file"), "file_no")
    return rows.join(files, "_file").drop("_file")


def undo_load(table: TripTable, log: DataFrame, file_name: str, workspace: Workspace) -> list[int]:
    """Remove the rows that the latest successful load of a file inserted; returns the months that held them.

    Reads then show the versions before it again. The rows are those of the file whose version
    lies within the logged attempt. Only months that hold such rows are rewritten, from a
    staged copy of all others; a month that held nothing else is dropped at the end. Running the job
    again after a stop finishes it. Without a successful attempt nothing changes.
    """
    newest = loads.newest_loads(log.where(F.col("file_name") == file_name)).select(F.unix_micros("started_at"), F.unix_micros("finished_at")).first()
    if newest is None:
        return []
    started, finished = newest
    version = F.unix_micros("_etl_timestamp")
    within = (version >= started) & (F.lit(True) if finished is None else version <= finished)
    return _replace_rows(table, (F.col("_source_file") == file_name) & within, None, workspace)


def replace_file(table: TripTable, new_rows: DataFrame, file_name: str, workspace: Workspace) -> list[int]:
    """Put the rows of a file's new copy in the place of all its stored rows; returns the months rewritten.

    A reload only adds versions, so reads would go on showing trips that the new copy lacks or holds
    at another position. Here no row of an old copy stays in any month. ``new_rows`` are stored rows
    (``load.table_rows``). Months without rows of the file are left alone; running the job again completes one that stopped.
    """
    return _replace_rows(table, F.col("_source_file") == file_name, conform(new_rows, table.added()), workspace)


def _replace_rows(table: TripTable, gone: Column, new_rows: DataFrame | None, workspace: Workspace) -> list[int]:
    """Rewrite the months that hold rows to remove or receive new ones, each with all its other rows.

    A month that is left without rows can't be overwritten by any, so it is dropped, after all others are written.
    """
    gone = F.coalesce(gone, F.lit(False))
    months_of = lambda rows: {r[0] for r in rows.select(MONTH).distinct().collect()}
    months = months_of(table.rows().where(gone)) | (months_of(new_rows) if new_rows is not None else set())
    if not months:
        return []
    rows = table.rows().where(F.col(MONTH).isin(list(months)) & ~gone)
    if new_rows is not None:
        rows = rows.unionByName(new_rows)
    kept = months_of(rows)
    if kept:
        rewrite_months(table, rows, workspace, "replaced-rows")
    drop_months(table.spark, table.name, sorted(months - kept))
    return sorted(months)


def backfill_column(table: TripTable, values: DataFrame, workspace: Workspace) -> list[int]:
    """Add a column that loads have left out so far, and fill it in for stored rows; returns the months rewritten.

    ``values`` has ``_source_file``, ``_row_index`` and the new column (``cleaning.raw_measure`` takes it from
    raw files). Every version and repeat of a file position gets the position's value. Stored rows whose
    position isn't there keep what they have, null at first, so files may be filled in one after another, and those of later loads too.
    Of several values for one position the greatest counts.

    A narrow join finds the months in which any value changes. Only these are rewritten, from a
    staged copy, so a second run changes nothing and a run that stops midway loses no row.
    The values are read and grouped once: both joins take them from the executors' disks.
    """
    column = next(field for field in values.schema if field.name not in schema.POSITION)
    table.add_column(column.name, column.dataType.simpleString())
    filled = values.where("_source_file is not null and _row_index is not null").groupBy(*schema.POSITION).agg(F.max(column.name).alias("_value"))
    filled.persist(StorageLevel.DISK_ONLY)
    try:
        changes = table.rows().select(MONTH, *schema.POSITION, column.name).join(filled, schema.POSITION).where(~F.col(column.name).eqNullSafe(F.col("_value")))
        months = sorted(r[0] for r in changes.select(MONTH).distinct().collect())
        if months:
            rows = table.rows().where(F.col(MONTH).isin(months)).join(filled.withColumn("_found", F.lit(True)), schema.POSITION, "left")
            rows = rows.withColumn(column.name, F.when(F.col("_found"), F.col("_value")).otherwise(F.col(column.name)))
            rewrite_months(table, rows, workspace, "backfill-staging")
    finally:
        filled.unpersist()
    return months


def truncate_trips(table: TripTable) -> DataFrame:
    """Remove every row; returns the (empty) table read back, 26 columns."""
    table.truncate()
    return table.stored()


def write_clean_files_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean every raw table and save the rows per cab type and month; read them back.

    Without ``out_path`` the files go to a fresh folder under the session's
    checkpoint root.
    """
    folder = TableFolder(prepare_session(spark), data_dir)
    path = out_path or Workspace.create(spark, "clean-files").path("clean")
    write_clean_files(cleaning.prepare_all(list(folder.raw_tables().values())), path)
    return read_clean_files(spark, path)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean rows and, next to them, the rows cleaning drops; read the latter back.

    The two tables cover every raw row exactly once.
    """
    folder = TableFolder(prepare_session(spark), data_dir)
    root = out_dir or Workspace.create(spark, "quarantine").root
    raws = list(folder.raw_tables().values())
    write_clean_files(cleaning.prepare_all(raws), f"{root}/clean")
    rejected = cleaning.rejected_rows(raws[0])
    for raw in raws[1:]:
        rejected = rejected.unionByName(cleaning.rejected_rows(raw))
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select(
        "source_file", "source_row", "cab_type", "raw_pickup", "raw_dropoff", "reason"
    )
