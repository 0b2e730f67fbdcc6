"""Loading raw trip files into the stored trip table.

* ``load_months`` cleans the configured cab types and months and appends
  them, versioned by the load time, in one write job.
* ``load_new_files`` loads only catalog files without a successful attempt,
  one attempt per file, logging each in the load log.
* ``reload_file`` loads one file again; its newer rows supersede the older
  ones in reads, nothing is overwritten.
* ``merge_latest`` upserts clean rows into a table that keeps one row per
  key, rewriting only the months that receive rows.

Loads only append. A file's rows may fall in several pickup months (late and
stray pickups), so a load never overwrites a month: a month partition can
hold rows of many files. Only ``merge_latest`` and the maintenance jobs
rewrite months, always from a staged copy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import schema
from farebox.operators import cleaning, loads, quality, versions
from farebox.sources.folder import RAW_TABLES
from farebox.sources.jdbc import BATCH_SIZE, export_jdbc
from farebox.sources.load_log import LoadLog
from farebox.sources.raw import monthly_file_name, select_files
from farebox.sources.trip_table import TripTable, stage, to_table_rows
from farebox.sources.workspace import Workspace

MONTH = schema.PARTITION_COLUMN


class LoadError(RuntimeError):
    """A load cannot start (unknown files) or one of its steps failed."""


@dataclass
class LoadResult:
    """What a load appended: rows per raw file, the version it used, and the files that failed with their errors."""

    load_ts: dt.datetime | str | None
    appended: dict[str, int] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)


def listed_files(cab_types: Iterable[str], months: Iterable[str]) -> list[str]:
    """File names of every listed cab type and month."""
    return [monthly_file_name(c, m) for c in cab_types for m in months]


def check_catalog(catalog: DataFrame, files: list[str]) -> None:
    """Fail when a listed file is not in the catalog (a handful of names)."""
    if not files:
        return
    spark = catalog.sparkSession
    wanted = spark.createDataFrame([(f,) for f in files], "file_name string")
    missing = [r.file_name for r in wanted.join(catalog.select("file_name"), "file_name", "left_anti").collect()]
    if missing:
        raise LoadError(f"files not in the catalog: {sorted(missing)}")


def table_rows(raws: Iterable[DataFrame], load_ts: dt.datetime | str | None = None) -> DataFrame:
    """Clean rows of raw tables as stored rows.

    Each table is cleaned with its own schema and conformed on its own, so a
    required column that it lacks gets the table's default.
    """
    parts = [to_table_rows(cleaning.present_trips(raw), load_ts) for raw in raws]
    out = parts[0]
    for other in parts[1:]:
        out = out.unionByName(other)
    return out


def count_per_file(rows: DataFrame, files: list[str]) -> dict[str, int]:
    """Stored rows of each named file, 0 for a file without any."""
    counted = rows.groupBy("_source_file").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict.fromkeys(files, 0) | {r["_source_file"]: r.n for r in counted}


def validate_files(raws: Mapping[str, DataFrame], files: list[str]) -> None:
    """Run the raw-file checks on the named files' rows; raise if any fails.

    One aggregation pass over the selected raw rows, before anything is
    written. Tables named as in ``RAW_TABLES`` must hold their own cab's files.
    """
    selected = {name: select_files(raw, files) for name, raw in raws.items()}
    quality.require_valid(quality.validate_raw_files(selected, RAW_TABLES))


def append_files(
    table: TripTable,
    raws: Mapping[str, DataFrame],
    files: list[str],
    load_ts: dt.datetime | str | None,
    validate: bool = True,
) -> LoadResult:
    """Clean the named files and append them in one write; counts rows per file.

    With ``validate`` the raw checks run first and a failed check stops the
    load before anything is written. The file filter reaches the raw scan, so
    Parquet skips other files' row groups. Rows are counted in one grouped pass
    over the file name and time columns, whatever the number of files.
    """
    result = LoadResult(load_ts)
    if not files:
        return result
    if validate:
        validate_files(raws, files)
    rows = table_rows([select_files(raw, files) for raw in raws.values()], load_ts)
    table.append(rows)
    result.appended = count_per_file(rows, files)
    return result


def load_months(
    table: TripTable,
    raws: Mapping[str, DataFrame],
    catalog: DataFrame,
    cab_types: Iterable[str],
    months: Iterable[str],
    load_ts: dt.datetime | str | None = None,
    validate: bool = True,
) -> LoadResult:
    """Clean and append every listed cab type and month.

    An empty month list loads nothing. A listed file missing from the
    catalog, or a failed raw check, stops the job before anything is written.
    """
    files = listed_files(list(cab_types), list(months))
    check_catalog(catalog, files)
    return append_files(table, raws, files, load_ts, validate)


def failing_files(raws: Mapping[str, DataFrame], files: list[str]) -> tuple[dict[str, str], set[str]]:
    """Files among ``files`` that break a raw check, with what they break, and all of ``files`` that have rows.

    One grouped pass per raw table over the named files' rows.
    """
    failing: dict[str, str] = {}
    present: set[str] = set()
    for name, raw in raws.items():
        for r in quality.file_violations(select_files(raw, files), RAW_TABLES.get(name)).collect():
            present.add(r.source_file)
            if r.schema_problems + r.id_range + r.code_range + r.file_names > 0:
                failing[r.source_file] = (
                    f"raw checks failed: schema_problems={r.schema_problems}, id_range={r.id_range}, "
                    f"code_range={r.code_range}, file_names={r.file_names}"
                )
    return failing, present


def files_with_rows(raws: Mapping[str, DataFrame], files: list[str]) -> set[str]:
    """Those of ``files`` that have raw rows; only the file names are read."""
    return {r.source_file for raw in raws.values() for r in select_files(raw, files).select("source_file").distinct().collect()}


def load_new_files(
    table: TripTable,
    raws: Mapping[str, DataFrame],
    catalog: DataFrame,
    log: LoadLog,
    load_ts: dt.datetime | str | None = None,
    validate: bool = True,
) -> LoadResult:
    """Load catalog files with raw rows and no successful attempt, one attempt each.

    Catalog and log alone name the files to look for. One grouped pass over their
    rows finds those that are there and checks them; a file that fails a check
    gets a 'failed' attempt. The others are logged 'running', appended in
    one write, and logged 'success' only after that write has committed. If
    the combined write fails, its attempts are logged 'failed' and each file
    is tried again on its own, so one bad file does not hold back the rest.
    A run cut off mid-way leaves its attempts 'running', so the next run
    redoes them; rows it had written are older versions the rerun's rows
    supersede. The result names the files that failed.
    """
    published = catalog.select(F.col("file_name").alias("source_file"))
    due = [r.file_name for r in loads.due_files(catalog, log.events(), published).orderBy("file_name").collect()]
    result = LoadResult(load_ts)
    if not due:
        return result
    failing, present = failing_files(raws, due) if validate else ({}, files_with_rows(raws, due))
    due = [f for f in due if f in present]
    result.failed.update(failing)
    for name, error in sorted(failing.items()):
        log.finish_many(log.start_many([name], load_ts), error=error)
    good = [f for f in due if f not in failing]
    if not good:
        return result
    attempts = log.start_many(good, load_ts)
    try:
        done = append_files(table, raws, good, load_ts, validate=False)
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
        log.finish_many(attempts, error=error)
        if len(good) == 1:
            result.failed[good[0]] = error
        else:
            for name in good:
                single = log.start_many([name], load_ts)
                try:
                    one = append_files(table, raws, [name], load_ts, validate=False)
                except Exception as one_exc:
                    result.failed[name] = f"{type(one_exc).__name__}: {one_exc}"
                    log.finish_many(single, error=result.failed[name])
                    continue
                log.finish_many(single)
                result.appended.update(one.appended)
        return result
    log.finish_many(attempts)
    result.appended.update(done.appended)
    return result


def reload_file(
    table: TripTable,
    raws: Mapping[str, DataFrame],
    file_name: str,
    load_ts: dt.datetime | str | None = None,
    validate: bool = True,
) -> LoadResult:
    """Load one file again; its new rows supersede the stored ones in reads."""
    return append_files(table, raws, [file_name], load_ts, validate)


class RewriteError(RuntimeError):
    """A month rewrite failed; the staged copy it was writing from is kept."""

    def __init__(self, staged: str, cause: Exception):
        super().__init__(
            f"month rewrite failed ({type(cause).__name__}: {cause}); the staged copy is kept at "
            f"{staged}: run resume_rewrite(table, '{staged}') to finish it"
        )
        self.staged = staged


def resume_rewrite(table: TripTable, staged: str) -> None:
    """Finish a failed month rewrite from its kept staged copy.

    The staged copy holds the complete new contents of the months it covers,
    so writing it again is safe however far the failed attempt got.
    """
    table.overwrite_from(staged)


def build_latest_table(table: TripTable, stored: DataFrame) -> None:
    """Fill ``table`` with the latest view of ``stored`` (one row per key).

    ``stored`` must be read from elsewhere than ``table``, so the view is
    written straight into the months it covers without a staged copy.
    """
    table.overwrite_months(versions.latest_view(versions.with_month(stored)))


def rewrite_months(table: TripTable, rows: DataFrame, workspace: Workspace, name: str) -> None:
    """Replace the months of ``rows``, which may be read from ``table``, by way of a staged copy.

    The staged copy is removed once the months are replaced. If that fails it
    stays, and ``RewriteError`` names it for ``resume_rewrite``.
    """
    staging = workspace.path(f"{name}-{uuid.uuid4().hex[:8]}")
    stage(rows, staging, table.added())
    try:
        table.overwrite_from(staging)
    except Exception as exc:
        raise RewriteError(staging, exc) from exc
    workspace.remove(staging)


def merge_latest(table: TripTable, new_rows: DataFrame, workspace: Workspace) -> list[int]:
    """Upsert stored rows into a one-row-per-key table; returns the months rewritten.

    Stored and new rows are settled together: the newest version of each key
    stays, so merging old rows again undoes no later correction. Only the
    months that the new rows touch are read and rewritten.
    """
    incoming = versions.with_month(new_rows)
    months = sorted(r[0] for r in incoming.select(MONTH).distinct().collect())
    if months:
        stored = table.rows().where(F.col(MONTH).isin(months))
        rewrite_months(table, versions.latest_view(stored.unionByName(incoming, allowMissingColumns=True)), workspace, "merge-staging")
    return months


def export_frames(raws: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per raw table, its clean rows with only the clean columns the table has.

    Columns a raw table lacks (``ehail_fee`` and ``trip_type`` for yellow
    files) are left out rather than sent as nulls, so the target fills them
    with its own defaults.
    """
    return {name: cleaning.present_trips(raw).drop(*cleaning.LINEAGE) for name, raw in raws.items()}


def export_trips_jdbc(
    raws: Mapping[str, DataFrame],
    url: str,
    target: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int | None = None,
) -> None:
    """Send clean rows of every raw table to ``target`` over JDBC, 50,000 rows a batch."""
    for frame in export_frames(raws).values():
        export_jdbc(frame, url, target, properties, BATCH_SIZE, max_connections)
