"""Clean trip files: Parquet grouped by cab type and source month.

Rows are rebalanced on the group columns, so adaptive execution splits a
large month into several files instead of one long task. Writing uses
dynamic partition overwrite, so writing a group again replaces
only that group's earlier copy and leaves every other group as it was. Rows
are written without an index column; reading back gives the clean rows with
the types of ``schema.PREPARED_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schema

GROUP_COLUMNS = ["cab_type", "source_month"]


def write_clean_files(prepared: DataFrame, path: str) -> None:
    """Write clean rows under ``path``, one folder per (cab type, month)."""
    (
        prepared.hint("rebalance", *GROUP_COLUMNS)
        .sortWithinPartitions(*GROUP_COLUMNS, "source_file", "source_row")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*GROUP_COLUMNS)
        .parquet(path)
    )


def read_clean_files(spark: SparkSession, path: str) -> DataFrame:
    """Read clean files back with the clean column types and order."""
    def column(name: str, typ: str):
        col = F.col(name).cast(typ)
        # An empty group value is stored as the default partition and reads back null.
        return F.coalesce(col, F.lit("")) if name in GROUP_COLUMNS else col

    return (
        spark.read.schema(schema.prepared_struct())
        .parquet(path)
        .select(*[column(n, t).alias(n) for n, t in schema.PREPARED_COLUMNS])
    )
