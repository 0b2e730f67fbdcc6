"""A folder of trip data tables, one Parquet dataset per table.

The folder holds the raw trip exports (``yellow_trips``, ``green_trips``), an
export of the stored trip table (``trip_store``), the catalog of published
files (``file_catalog``) and the load log (``load_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox import schema
from farebox.sources.raw import read_raw

# Raw trip tables and the cab type whose files each holds.
RAW_TABLES: dict[str, str] = {"yellow_trips": "yellow", "green_trips": "green"}


class TableFolder:
    """Tables stored as ``{root}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw(self, name: str) -> DataFrame:
        """One raw table with its own schema and lineage columns."""
        return read_raw(self.spark, self.path(name))

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def stored(self) -> DataFrame:
        """The stored trip rows, every version, 26 columns in table order."""
        return self.table("trip_store").select(*schema.TABLE_NAMES)

    def catalog(self) -> DataFrame:
        return self.table("file_catalog")

    def load_log(self) -> DataFrame:
        return self.table("load_log")
