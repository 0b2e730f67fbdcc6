"""Load bookkeeping: the catalog of published files and the log of attempts.

The log is append-only. An attempt is written once when it starts
(``status`` 'running', no ``finished_at``) and once more when it ends, with
the same ``load_id``; ``current_attempts`` keeps the finished row of each
attempt, or the running one while nothing else exists. Both the catalog and
the log hold one row per file or attempt, so every join here is between
small inputs, except ``load_reconciliation``, which first reduces the trip
table to one count per (file, version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = ["load_id", "file_name", "started_at", "finished_at", "status", "error_message"]


def current_attempts(log: DataFrame) -> DataFrame:
    """One row per ``load_id``: its final state, else its 'running' row."""
    order = Window.partitionBy("load_id").orderBy(
        F.col("finished_at").isNotNull().desc(), F.col("finished_at").desc()
    )
    return (
        log.select(*LOG_COLUMNS)
        .withColumn("_state", F.row_number().over(order))
        .where("_state = 1")
        .drop("_state")
    )


def _history(log: DataFrame) -> DataFrame:
    success = F.col("status") == "success"
    return log.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(success).cast("bigint").alias("successes"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failures"),
        F.max_by("status", "started_at").alias("last_status"),
        F.max("started_at").alias("last_attempt_at"),
        F.max(F.when(success, F.col("started_at"))).alias("last_success_at"),
    )


def file_load_status(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Per catalog file: attempts, successes, failures, last status, last success."""
    hist = _history(current_attempts(log))
    return catalog.select("file_name").join(hist, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.col("successes"), F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        "last_status",
        "last_success_at",
    )


def pending_files(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Catalog files that still need loading, with the reason.

    'never_tried' (no attempt), 'failed' or 'interrupted' (no success and the
    latest attempt failed or is still marked running), 'republished' (published
    after the start of its latest successful load).
    """
    hist = _history(current_attempts(log))
    joined = catalog.join(hist, "file_name", "left")
    reason = (
        F.when(F.col("attempts").isNull(), F.lit("never_tried"))
        .when((F.col("successes") == 0) & (F.col("last_status") == "failed"), F.lit("failed"))
        .when((F.col("successes") == 0) & (F.col("last_status") == "running"), F.lit("interrupted"))
        .when(
            (F.col("successes") > 0) & (F.col("published_at") > F.col("last_success_at")),
            F.lit("republished"),
        )
    )
    return joined.select(
        "file_name",
        "cab_type",
        "data_month",
        reason.alias("reason"),
        "last_attempt_at",
    ).where(F.col("reason").isNotNull())


def due_files(catalog: DataFrame, log: DataFrame, present_files: DataFrame) -> DataFrame:
    """Catalog files with raw rows and no successful attempt (exact names).

    Failed, running or cut-off attempts do not count, so a stopped run is
    redone; a file loaded once is not loaded again, even if republished.
    """
    done = current_attempts(log).where(F.col("status") == "success").select("file_name")
    return (
        catalog.select("file_name", "cab_type", "data_month")
        .join(present_files.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_semi")
        .join(done, "file_name", "left_anti")
    )


def newest_loads(log: DataFrame) -> DataFrame:
    """Per file, its latest successful attempt: the one that started last, ties going to the greater id."""
    done = current_attempts(log).where(F.col("status") == "success")
    newest = F.max(F.struct("started_at", "load_id", "finished_at")).alias("load")
    return done.groupBy("file_name").agg(newest).select("file_name", "load.*")


def withdrawn_trips(view: DataFrame, log: DataFrame) -> DataFrame:
    """View rows that are older than the newest load of their own file, with that load's id.

    A load repeats every row of its file as a newer version. What reads still show from an
    earlier load is therefore missing from the newest copy, or has another pickup time there.
    """
    newest = newest_loads(log).select("file_name", "started_at", F.col("load_id").alias("newest_load_id"))
    older = (F.col("_source_file") == F.col("file_name")) & (F.col("_etl_timestamp") < F.col("started_at"))
    return view.join(newest, older).drop("file_name", "started_at")


def load_reconciliation(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Per logged attempt: stored rows of its file with a version inside its run.

    The trip table is first reduced to a row count per (file, version); the
    range condition then joins those counts with the log, both small.
    """
    versions = stored.groupBy("_source_file", "_etl_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    attempts = current_attempts(log)
    inside = (F.col("_etl_timestamp") >= F.col("started_at")) & (
        F.col("finished_at").isNull() | (F.col("_etl_timestamp") <= F.col("finished_at"))
    )
    joined = attempts.join(
        versions, (attempts["file_name"] == versions["_source_file"]) & inside, "left"
    )
    return (
        joined.groupBy("load_id", "file_name", "status")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_inserted"))
        .select(
            "load_id",
            "file_name",
            "status",
            "rows_inserted",
            (
                ((F.col("status") == "success") & (F.col("rows_inserted") == 0))
                | ((F.col("status") != "success") & (F.col("rows_inserted") > 0))
            ).alias("suspect"),
        )
    )


def load_latency(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Per catalog file: when it was published, when that version was first loaded, and the hours between.

    The load is the earliest successful attempt that started at or after the
    publication; loads of an earlier publication don't count, so a republished
    file waits for its reload. Files without such an attempt have nulls. Both
    inputs hold one row per file or attempt, so join and aggregate are small.
    """
    files = catalog.select("file_name", "cab_type", "data_month", "published_at")
    done = current_attempts(log).where(F.col("status") == "success").select("file_name", "started_at", "finished_at")
    loaded = F.min(F.when(F.col("started_at") >= F.col("published_at"), F.col("finished_at")))
    hours = (F.unix_micros("first_loaded_at") - F.unix_micros("published_at")).cast("double") / F.lit(3_600_000_000.0)
    return (
        files.join(done, "file_name", "left")
        .groupBy(*files.columns)
        .agg(loaded.alias("first_loaded_at"))
        .withColumn("hours_to_load", hours)
    )
