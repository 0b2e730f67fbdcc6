"""Row versions of the stored trip table.

The table is append-only: a reload writes a newer copy of a row rather than
changing the old one. Reads settle versions: per key (``driver_id``,
``pickup_datetime``) the row with the greatest ``_etl_timestamp`` wins, ties
going to the greatest ``_source_file``, then the greatest ``_row_index``. Rows
tied on all three are copies of one insert and count once.

``latest_view`` is a ``row_number() == 1`` filter over the key. Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so every map task
sends at most one row per key: even a key holding a large share of the table
reaches its reducer as one row per map task. When the table has the month
partition column, it is part of the window key too (it is a function of
``pickup_datetime``), so month filters still prune partitions below the view.

Copies of one insert agree in every column, so a key and a version stand for
a whole row. Operators that need every losing row (``superseded_rows``) find
the winners on those narrow columns and then join, so no key has to fit one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox import schema
from farebox.functions import year_month_key


def _window(df: DataFrame, key: list[str], order: list[str]) -> Window:
    part = list(key)
    if schema.PARTITION_COLUMN in df.columns and schema.PARTITION_COLUMN not in part:
        part = [schema.PARTITION_COLUMN, *part]
    return Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])


def latest_view(
    rows: DataFrame,
    key: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """One row per key: the newest version, as reads of the table see it."""
    key = key or schema.TRIP_KEY
    order = order or schema.VERSION_ORDER
    rank = F.row_number().over(_window(rows, key, order))
    return rows.withColumn("_version_rank", rank).where("_version_rank = 1").drop("_version_rank")


def trip_keys(rows: DataFrame) -> DataFrame:
    """The keys of the latest view, one row each: all that counts of trips and drivers need."""
    return rows.select(*schema.TRIP_KEY).distinct()


def preview_latest(rows: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of the latest view, without resolving the whole table.

    Keys come from the first ``10 * n`` rows the scan yields (a limit reads
    only the first files); if those hold fewer than ``n`` distinct keys, a
    distributed ``distinct().limit(n)`` over the key columns finds them. At
    most ``10 * n`` key pairs reach the driver either way. The view is then
    resolved for those keys alone: the key filter is pushed to the Parquet
    scan, where the table's driver and pickup ordering lets min/max
    statistics skip most row groups, and no shuffle of whole rows is needed.
    """
    # Times travel as microseconds: as Python times they would pass through the driver's own time zone.
    pickup_us = F.unix_micros("pickup_datetime")
    key_rows = rows.select("driver_id", pickup_us)
    keys = {tuple(r) for r in key_rows.limit(10 * n).collect()}
    if len(keys) < n:
        keys = {tuple(r) for r in key_rows.distinct().limit(n).collect()}
    chosen = sorted(keys, key=str)[:n]
    if not chosen:
        return rows.limit(0)
    match = F.lit(False)
    for driver, pickup in chosen:
        match = match | (
            F.col("driver_id").eqNullSafe(F.lit(driver)) & F.col("pickup_datetime").eqNullSafe(F.timestamp_micros(F.lit(pickup).cast("bigint")))
        )
    return latest_view(rows.where(match))


def latest_as_of(rows: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The view as it was at ``moment``: only versions inserted by then count."""
    stamp = F.lit(moment).cast("timestamp")
    return latest_view(rows.where(F.col("_etl_timestamp") <= stamp))


def changes_since(rows: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The view's rows that are new or differ from the view at ``moment``, each with its ``change``.

    ``change`` is 'insert' for a key that the old view lacks, else 'update'. Rows loaded again with
    the same values are left out: only the trip's own columns count, null equals null and NaN equals NaN.
    Writing the result over a copy of the old view by key brings the copy up to date.

    One aggregation finds the newest version since ``moment`` and the newest before it. Both are
    combined on the map side, so a key sends one row per task however many versions it has.
    """
    trip = [c for c in schema.TABLE_NAMES if c not in schema.VERSION_ORDER and c not in schema.TRIP_KEY]
    version = F.struct(*schema.VERSION_ORDER, *trip)
    later = F.col("_etl_timestamp") > F.lit(moment).cast("timestamp")
    both = rows.groupBy(*schema.TRIP_KEY).agg(F.max(F.when(later, version)).alias("new"), F.max(F.when(~later, version)).alias("old"))
    same = F.lit(True)
    for c in trip:
        same = same & F.col("new")[c].eqNullSafe(F.col("old")[c])
    changed = both.where(F.col("new").isNotNull() & (F.col("old").isNull() | ~same))
    return changed.select(F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"), *schema.TRIP_KEY, "new.*").select("change", *schema.TABLE_NAMES)


def superseded_rows(rows: DataFrame) -> DataFrame:
    """Every stored row the view hides, repeats included.

    Together with ``latest_view`` it gives back the table as a multiset. The
    winners are found on key and version alone. Rows of other versions are
    hidden; of a winner stored several times, all copies but one are. The join
    is on key and version together, so the versions of a hot key spread out.
    """
    row_id = [*schema.TRIP_KEY, *schema.VERSION_ORDER]
    stored = rows.groupBy(*row_id).agg(F.count(F.lit(1)).alias("_copies"))
    winners = latest_view(stored).select(*[F.col(c).alias(f"_w_{c}") for c in row_id], "_copies")
    same = F.lit(True)
    for c in row_id:
        same = same & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    losers = rows.join(winners, same, "left_anti")
    repeated = rows.join(winners.where("_copies > 1"), same).dropDuplicates(row_id)
    surplus = repeated.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
    return losers.unionByName(surplus.select(*rows.columns))


def key_collisions(rows: DataFrame) -> DataFrame:
    """Keys whose rows come from two or more source positions.

    The key merges such trips, so reads keep only one of them. The distinct
    count is planned as two aggregation levels (key and position, then key),
    both combined before their shuffles.
    """
    return (
        rows.groupBy(*schema.TRIP_KEY)
        .agg(
            F.count_distinct(*schema.POSITION).alias("positions"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("positions") >= 2)
        .select(
            "driver_id",
            "pickup_datetime",
            F.col("positions").cast("bigint").alias("positions"),
            F.col("versions").cast("bigint").alias("versions"),
        )
    )


def exact_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Groups of stored rows equal in every column, with size.

    File, position and version fix all other columns, so only those are read.
    """
    return (
        rows.groupBy("_source_file", "_row_index", "_etl_timestamp")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def corrected_trips(rows: DataFrame) -> DataFrame:
    """Positions whose fare or total changed between their two newest versions.

    A position is (``_source_file``, ``_row_index``). Copies of one insert are
    collapsed first (they agree in every column), then the two newest
    versions per position are kept with a ranking window whose limit is
    applied before the shuffle as well.
    """
    versions = rows.select(
        *schema.POSITION,
        "_etl_timestamp",
        "driver_id",
        "pickup_datetime",
        "fare_amount",
        "total_amount",
    ).dropDuplicates([*schema.POSITION, "_etl_timestamp"])
    rank = F.row_number().over(
        Window.partitionBy(*schema.POSITION).orderBy(F.col("_etl_timestamp").desc())
    )
    top2 = versions.withColumn("_rank", rank).where("_rank <= 2")

    def pick(col: str, r: int):
        return F.max(F.when(F.col("_rank") == r, F.col(col)))

    paired = top2.groupBy(*schema.POSITION).agg(
        F.count(F.lit(1)).alias("_versions"),
        pick("driver_id", 1).alias("driver_id"),
        pick("pickup_datetime", 1).alias("pickup_datetime"),
        pick("_etl_timestamp", 2).alias("old_etl_timestamp"),
        pick("_etl_timestamp", 1).alias("new_etl_timestamp"),
        pick("fare_amount", 2).alias("old_fare_amount"),
        pick("fare_amount", 1).alias("new_fare_amount"),
        pick("total_amount", 2).alias("old_total_amount"),
        pick("total_amount", 1).alias("new_total_amount"),
    )
    changed = ~F.col("old_fare_amount").eqNullSafe(F.col("new_fare_amount")) | ~F.col(
        "old_total_amount"
    ).eqNullSafe(F.col("new_total_amount"))
    return paired.where((F.col("_versions") == 2) & changed).drop("_versions")


def with_month(rows: DataFrame) -> DataFrame:
    """Add ``pickup_yyyymm`` (UTC month of pickup) when the rows lack it."""
    if schema.PARTITION_COLUMN in rows.columns:
        return rows
    return rows.withColumn(schema.PARTITION_COLUMN, year_month_key(F.col("pickup_datetime")))


def partition_summary(rows: DataFrame) -> DataFrame:
    """Per pickup month: stored rows, rows the view keeps, and the difference.

    The view keeps one row per key, so its rows are the month's keys: one scan,
    counted per key and then per month.
    """
    month = schema.PARTITION_COLUMN
    per_key = with_month(rows).groupBy(month, *schema.TRIP_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_etl_timestamp").alias("_newest")
    )
    return per_key.groupBy(F.col(month).cast("int").alias(month)).agg(
        F.sum("_rows").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).cast("bigint").alias("latest_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("superseded_rows"),
        F.max("_newest").alias("newest_version"),
    )
