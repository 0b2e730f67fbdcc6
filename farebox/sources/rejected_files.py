"""The table of raw files that a load set aside, with the reason for each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REJECTED_DDL = "file_name string, rejected_at timestamp, bad_rows bigint, error_message string"


class RejectedFiles:
    """Rejected files, registered in the session catalog under ``name``; append-only."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "RejectedFiles":
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({REJECTED_DDL}) USING parquet")
        return cls(spark, name)

    def add(self, files: dict[str, tuple[int, str]]) -> None:
        """Log files with the number of their bad rows and the error."""
        at = dt.datetime.now(dt.timezone.utc)
        rows = [(name, at, bad, error) for name, (bad, error) in sorted(files.items())]
        self.spark.createDataFrame(rows, REJECTED_DDL).coalesce(1).write.insertInto(self.name, overwrite=False)

    def files(self) -> DataFrame:
        """One row per rejected file, as last logged; a micro-batch that is run again logs its files twice."""
        self.spark.catalog.refreshTable(self.name)
        last = F.max(F.struct("rejected_at", "bad_rows", "error_message")).alias("last")
        return self.spark.table(self.name).groupBy("file_name").agg(last).select("file_name", "last.*")
