"""Incremental ingest of raw trip files with Structured Streaming.

Each raw schema (one per cab type) gets a file stream over the folder where
its monthly files arrive. Every micro-batch is cleaned like a batch load and
appended to the trip table with the run's load time as its version. The
stream's checkpoint records which files were processed, so a restart picks
up exactly the files not yet committed. There is no watermark and no state
beyond file progress and the load time: the table's versions settle repeats, so a micro-batch
replayed after a failure may append its rows twice and reads still see one
row per key. A file rewritten under a name already processed is not read
again; reload such a file with ``plans.load.reload_file``.

A file with values that cleaning refuses would stop the stream at every restart. Given a table of
rejected files, the stream sets such a file aside as a whole, with its error, and goes on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import cleaning, quality
from farebox.sources.raw import with_lineage
from farebox.sources.rejected_files import RejectedFiles
from farebox.sources.trip_table import TripTable, to_table_rows


#: A micro-batch is dealt out in so many parts for each core. More would cost each of its stages time, however few its rows.
PARTS_PER_CORE = 3


def raw_stream(spark: SparkSession, folder: str, raw_schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of one raw schema's files under ``folder``, with lineage."""
    stream = (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    return with_lineage(stream)


class RunTimes:
    """The load time of each run, saved beside the streams' checkpoints.

    A run that was cut off is resumed under its own load time, so that all its rows have one version.
    """

    def __init__(self, spark: SparkSession, checkpoint_root: str):
        self.spark = spark
        self.path = f"{checkpoint_root}/run_times"

    def _save(self, load_us: int, ended: bool) -> None:
        self.spark.createDataFrame([(load_us, ended)], "load_us bigint, ended boolean").coalesce(1).write.mode("append").parquet(self.path)

    def begin(self, table: TripTable) -> dt.datetime:
        """The time of the run that was cut off, else a new one, later than all versions in ``table``."""
        try:
            last = self.spark.read.parquet(self.path).agg(F.max(F.struct("load_us", "ended")).alias("last")).first().last
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        if last is None or last.ended:
            now = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
            newest = table.rows().agg(F.max(F.unix_micros("_etl_timestamp"))).first()[0]
            load_us = max(now, (newest or 0) + 1)
            self._save(load_us, False)
        else:
            load_us = last.load_us
        self.load_us = load_us
        return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=load_us)

    def end(self) -> None:
        self._save(self.load_us, True)


def _append_batch(table: TripTable, load_ts: dt.datetime, rejected: RejectedFiles | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        # One task reads a large part of a file, or all of it. So files are read once, and all cores share the checks and the cleaning.
        parts = PARTS_PER_CORE * batch.sparkSession.sparkContext.defaultParallelism
        kept = batch = batch.repartition(parts, "source_row").persist()
        try:
            if rejected is not None:
                bad = {r.source_file: (r.bad_rows, r.error_message) for r in quality.refused_files(batch).collect()}
                if bad:
                    rejected.add(bad)
                    batch = batch.where(~F.col("source_file").isin(list(bad)))
            table.append(to_table_rows(cleaning.present_trips(batch), load_ts))
        finally:
            kept.unpersist()

    return run


def start_ingest(
    spark: SparkSession,
    name: str,
    folder: str,
    raw_schema: T.StructType,
    table: TripTable,
    checkpoint_root: str,
    load_ts: dt.datetime,
    files_per_batch: int = 1,
    rejected: RejectedFiles | None = None,
) -> StreamingQuery:
    """Start the stream of one raw schema; it processes what is there and stops.

    The stream keeps its progress under ``{checkpoint_root}/{name}``.
    """
    return (
        raw_stream(spark, folder, raw_schema, files_per_batch)
        .writeStream.foreachBatch(_append_batch(table, load_ts, rejected))
        .option("checkpointLocation", f"{checkpoint_root}/{name}")
        .trigger(availableNow=True)
        .queryName(f"ingest_{name}")
        .start()
    )


def run_ingest(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, T.StructType]],
    table: TripTable,
    checkpoint_root: str,
    files_per_batch: int = 1,
    rejected: RejectedFiles | None = None,
) -> None:
    """Consume every available file of every source, one source after another.

    ``sources`` maps a name to (folder, raw schema). The streams take turns
    because the table accepts one writer at a time. Every micro-batch of
    a run is versioned with the run's load time, so keys shared by files
    of one run resolve as in a batch load (greatest file, then row). The time is later than
    all stored versions, and a run that resumes one that was cut off keeps it. Without
    ``rejected``, a file that cleaning refuses stops the run.
    """
    times = RunTimes(spark, checkpoint_root)
    load_ts = times.begin(table)
    for name, (folder, raw_schema) in sources.items():
        query = start_ingest(spark, name, folder, raw_schema, table, checkpoint_root, load_ts, files_per_batch, rejected)
        query.awaitTermination()
    times.end()


def file_outcomes(files: DataFrame, table: TripTable, rejected: RejectedFiles) -> DataFrame:
    """Per arrived file (``source_file``): whether it was rejected, its bad rows, and its positions in the trip table."""
    table.refresh()
    loaded = table.rows().groupBy("_source_file").agg(F.count_distinct("_row_index").alias("loaded_rows"))
    bad = rejected.files().select("file_name", "bad_rows")
    return (
        files.select("source_file")
        .distinct()
        .join(bad, F.col("source_file") == F.col("file_name"), "left")
        .join(loaded, F.col("source_file") == F.col("_source_file"), "left")
        .select(
            "source_file",
            F.col("bad_rows").isNotNull().alias("rejected"),
            F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
            F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
        )
    )
