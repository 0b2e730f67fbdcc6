"""Reading text tables, and saving steps of long jobs in the shared working folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import farebox
from farebox.sources.workspace import Workspace


#: Rows that Spark hands to a Python worker at a time. Texts are long, and both sides hold whole batches.
BATCH_ROWS = 2_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet dataset per table."""
    importable_on_workers(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def importable_on_workers(spark: SparkSession) -> None:
    """Let Python workers on machines that see this package's folder import it from there.

    Elsewhere the package has to be installed or sent with ``--py-files``. Batches of
    more than ``BATCH_ROWS`` rows are made smaller.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    home = os.path.dirname(os.path.dirname(os.path.abspath(farebox.__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", os.environ.get("PYTHONPATH", ""))
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(x for x in (home, known) if x)


class Steps:
    """Intermediate results of one job, saved as Parquet where every executor can read them.

    Saving a step cuts its lineage: an executor that is lost later costs only
    the running tasks, not the steps before.
    """

    def __init__(self, spark: SparkSession, label: str):
        importable_on_workers(spark)
        self.spark = spark
        self.workspace = Workspace.create(spark, label)
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return self.workspace.path(f"{self._count:03d}-{name}")

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        rows.write.parquet(path)
        saved = self.spark.read.schema(rows.schema).parquet(path)
        saved.saved_path = path
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Delete steps that no later result reads."""
        for rows in saved:
            self.workspace.remove(rows.saved_path)


#: Keys that hold more than one row in so many are joined by broadcast: always fewer keys than this.
HOT_KEYS = 1_000


def with_value_of_key(rows: DataFrame, values: DataFrame, key: str, steps: Steps) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for every key of theirs.

    A shuffle would send all rows of a frequent key to one task. The values of such keys are broadcast instead.
    """
    least = rows.count() / HOT_KEYS
    frequent = rows.groupBy(key).count().where(F.col("count") > max(1, least)).select(key)
    hot = F.broadcast(steps.save(values.join(frequent, key), "frequent"))
    others = rows.join(hot.select(key), key, "left_anti").join(values, key)
    return rows.join(hot, key).unionByName(others)
