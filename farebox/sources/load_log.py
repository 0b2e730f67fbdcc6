"""The load log: one row per event of a load attempt, append-only.

An attempt writes a 'running' row when it starts and a final row ('success'
or 'failed', with ``finished_at`` and the error text) when it ends, both with
its ``load_id``. ``operators.loads.current_attempts`` reads the log back as
one row per attempt. A run that is cut off leaves only its 'running' row,
which is how an interrupted load is recognised later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.loads import LOG_COLUMNS, current_attempts

LOG_DDL = (
    "load_id bigint, file_name string, started_at timestamp, finished_at timestamp, "
    "status string, error_message string"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _utc(moment: dt.datetime | str) -> dt.datetime:
    """A load time as Spark reads it: text is in UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
        return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


class LoadLog:
    """A load log registered in the session catalog under ``name``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._last_id: int | None = None
        #: How far the clock of the attempts in progress is ahead of the real one.
        self._ahead = dt.timedelta()

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "LoadLog":
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LOG_DDL}) USING parquet")
        return cls(spark, name)

    def events(self) -> DataFrame:
        return self.spark.table(self.name)

    def attempts(self) -> DataFrame:
        """One row per attempt, in its latest state."""
        return current_attempts(self.events())

    def append(self, rows: DataFrame) -> None:
        rows.select(*LOG_COLUMNS).write.insertInto(self.name, overwrite=False)

    def next_load_id(self) -> int:
        """An id above every logged one and not below the current time in microseconds.

        The log is read once per ``LoadLog`` object; later ids continue from
        the last one handed out (a single writer is assumed).
        """
        if self._last_id is None:
            self._last_id = self.events().agg(F.max("load_id")).first()[0] or 0
        now_us = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
        self._last_id = max(now_us, self._last_id + 1)
        return self._last_id

    def _events(self, rows: list[tuple]) -> None:
        if rows:
            self.append(self.spark.createDataFrame(rows, LOG_DDL))

    def start_many(self, file_names: list[str], load_ts: dt.datetime | str | None = None) -> list[tuple[int, str, dt.datetime]]:
        """Log a 'running' attempt per file in one write; returns (id, file, start) each.

        Rows loaded with a version of the caller's own (``load_ts``) belong to an attempt that
        starts at that time, so that the log and the rows' versions agree.
        """
        started = _now() if load_ts is None else _utc(load_ts)
        self._ahead = started - _now()
        attempts = [(self.next_load_id(), name, started) for name in file_names]
        self._events([(i, name, at, None, "running", None) for i, name, at in attempts])
        return attempts

    def finish_many(self, attempts: list[tuple[int, str, dt.datetime]], error: str | None = None) -> None:
        """Log the end of attempts in one write: 'success' without ``error``, else 'failed'."""
        status = "success" if error is None else "failed"
        ended = _now() + self._ahead
        self._events([(i, name, at, ended, status, error) for i, name, at in attempts])

    def start(self, file_name: str) -> tuple[int, dt.datetime]:
        """Log a 'running' attempt; returns its id and start time."""
        load_id, _, started = self.start_many([file_name])[0]
        return load_id, started

    def finish(self, load_id: int, file_name: str, started: dt.datetime, error: str | None = None) -> None:
        """Log the end of an attempt: 'success' without ``error``, else 'failed'."""
        self.finish_many([(load_id, file_name, started)], error)
