"""Reports saved per pickup month, which are renewed only where the trip table has changed.

A saved report is a catalog table partitioned by month. Beside it lies a small table with
the number of stored rows and the newest version that each month had when it was
last computed. A refresh compares those with the trip table, which costs a
scan of one narrow column, and reads whole rows only of months that differ. Loads, removed
loads and compaction are noticed alike. The small table is written last: a refresh that is
cut off leaves it as it was, and the next one renews the same months again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import schema
from farebox.operators import versions
from farebox.sources.trip_table import DYNAMIC, drop_months, session_settings

MONTH = schema.PARTITION_COLUMN

#: log2 of the registers in a driver sketch: 16 KB at most, and a standard error of 0.8%.
SKETCH_SIZE = 14


class SavedReport:
    """The result of ``build`` (view rows with their month, to report rows with their month), saved as table ``name``."""

    def __init__(self, spark: SparkSession, name: str, build: Callable[[DataFrame], DataFrame]):
        self.spark, self.name, self.build = spark, name, build

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def _known(self) -> dict[int, tuple[int, dt.datetime]]:
        if not self.spark.catalog.tableExists(f"{self.name}_months"):
            return {}
        latest = self.spark.table(f"{self.name}_months").groupBy().agg(F.max("refresh")).first()[0]
        seen = self.spark.table(f"{self.name}_months").where(F.col("refresh") == F.lit(latest))
        return {r[MONTH]: (r.stored_rows, r.newest_us) for r in seen.collect()}

    def refresh(self, stored: DataFrame) -> list[int]:
        """Bring the report up to the stored rows (all versions); returns the months that were renewed.

        Months that hold no more rows leave the report. Files of other months stay as they are.
        """
        stored = versions.with_month(stored)
        newest = F.max(F.unix_micros("_etl_timestamp"))
        months = stored.groupBy(MONTH).agg(F.count(F.lit(1)).alias("stored_rows"), newest.alias("newest_us")).collect()
        now = {r[MONTH]: (r.stored_rows, r.newest_us) for r in months}
        known = self._known()
        changed = sorted(m for m in now if now[m] != known.get(m))
        gone = sorted(set(known) - set(now))
        if not self.spark.catalog.tableExists(self.name):
            self._in_order(stored.limit(0)).write.partitionBy(MONTH).saveAsTable(self.name)
        if changed:
            with session_settings(self.spark, DYNAMIC):
                self._in_order(stored.where(F.col(MONTH).isin(changed))).write.insertInto(self.name, overwrite=True)
        drop_months(self.spark, self.name, gone)
        if changed or gone:
            refresh = dt.datetime.now(dt.timezone.utc).timestamp()
            rows = [(m, *state, refresh) for m, state in now.items()] or [(None, None, None, refresh)]
            self.spark.createDataFrame(rows, f"{MONTH} int, stored_rows bigint, newest_us bigint, refresh double").coalesce(1).write.mode("append").saveAsTable(f"{self.name}_months")
        return changed

    def _in_order(self, stored: DataFrame) -> DataFrame:
        report = self.build(versions.latest_view(stored))
        return report.select(*[c for c in report.columns if c != MONTH], F.col(MONTH).cast("int").alias(MONTH))


def driver_sketches(view: DataFrame) -> DataFrame:
    """Per cab type and pickup month, a mergeable summary of the distinct drivers; its size is bounded."""
    drivers = F.hll_sketch_agg("driver_id", SKETCH_SIZE).alias("drivers")
    return versions.with_month(view).groupBy("cab_type", MONTH).agg(drivers)


def active_drivers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct drivers per cab type and month, and over the ``months`` that end with it.

    Reads saved sketches only. A driver who is active in several months counts once.
    """
    number = F.expr(f"{MONTH} div 100 * 12 + {MONTH} % 100")
    window = Window.partitionBy("cab_type").orderBy("number").rangeBetween(-(months - 1), 0)
    numbered = sketches.withColumn("number", number)
    # A window can't merge sketches itself, but lists those of its months: at most ``months`` per cab type.
    merged = F.aggregate(F.slice("span", 2, months), F.element_at("span", 1), lambda all_, one: F.hll_union(all_, one))
    return numbered.withColumn("span", F.collect_list("drivers").over(window)).select(
        "cab_type",
        MONTH,
        F.hll_sketch_estimate("drivers").alias("month_drivers"),
        F.hll_sketch_estimate(merged).alias("year_drivers"),
    )
