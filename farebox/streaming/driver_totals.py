"""Per-driver totals kept current while row versions stream into the trip table.

Only the winning version of each key (``driver_id``, ``pickup_datetime``)
counts. Each micro-batch is reduced to its winners, which are compared with
the earlier winners of the same pickup months. Where a newer version wins,
its share minus the old one's is a change of the driver's totals; a key seen
for the first time adds a trip. Arrival order doesn't matter, since versions
are compared.

Batch N writes ``winners/batch_id=N`` and then ``changes/batch_id=N``. It reads
only winners of earlier batches and replaces what an earlier attempt of its own
wrote, so a replayed batch is counted once. The stream's checkpoint gives the
batch numbers, so a restart continues where it stopped. ``read_totals`` sums
the changes per driver and is current after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox import schema
from farebox.functions import miles_to_km, year_month_key
from farebox.operators import versions

MONTH = schema.PARTITION_COLUMN

WINNERS = (
    "driver_id long, pickup_datetime timestamp, _etl_timestamp timestamp, _source_file string, "
    f"_row_index long, km double, fare double, batch_id long, {MONTH} int"
)
CHANGES = "driver_id long, d_km double, d_fare double, d_trips long, batch_id long"


def _shares(rows: DataFrame) -> DataFrame:
    """Key, version and share of the totals of each row; rows without a pickup time are in month 0."""
    return rows.select(
        *schema.TRIP_KEY,
        *schema.VERSION_ORDER,
        F.coalesce(miles_to_km(F.col("trip_distance")), F.lit(0.0)).alias("km"),
        F.coalesce(F.col("fare_amount").cast("double"), F.lit(0.0)).alias("fare"),
        F.coalesce(year_month_key(F.col("pickup_datetime")), F.lit(0)).cast("int").alias(MONTH),
    )


def new_winners(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The keys of ``batch`` whose newest version beats all of ``earlier``, with the share it replaces."""
    won = versions.latest_view(_shares(batch)).alias("new")
    old = versions.latest_view(earlier).alias("old")
    same_key = F.lit(True)
    for c in (MONTH, *schema.TRIP_KEY):
        same_key = same_key & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    version = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in schema.VERSION_ORDER])
    first = F.col("old.batch_id").isNull()
    return won.join(old, same_key, "left").where(first | (version("new") > version("old"))).select(
        "new.*",
        F.coalesce("old.km", F.lit(0.0)).alias("old_km"),
        F.coalesce("old.fare", F.lit(0.0)).alias("old_fare"),
        first.cast("long").alias("new_trips"),
    )


def _update(work_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = [r[0] for r in _shares(batch).select(MONTH).distinct().collect()]
        winners = spark.read.schema(WINNERS).parquet(f"{work_dir}/winners")
        earlier = winners.where((F.col("batch_id") < batch_id) & F.col(MONTH).isin(months))
        found = new_winners(batch, earlier)
        own = f"{work_dir}/winners/batch_id={batch_id}"
        found.write.mode("overwrite").partitionBy(MONTH).parquet(own)
        spark.read.schema(found.schema).parquet(own).groupBy("driver_id").agg(
            F.sum(F.col("km") - F.col("old_km")).alias("d_km"),
            F.sum(F.col("fare") - F.col("old_fare")).alias("d_fare"),
            F.sum("new_trips").alias("d_trips"),
        ).write.mode("overwrite").parquet(f"{work_dir}/changes/batch_id={batch_id}")

    return run


def start_driver_totals(stored_stream: DataFrame, work_dir: str) -> StreamingQuery:
    """Start bringing the totals up to date with what has arrived; the stream then stops.

    ``work_dir`` holds the checkpoint, the winners and the changes; starting
    again later continues from there.
    """
    spark = stored_stream.sparkSession
    for name, columns in (("winners", WINNERS), ("changes", CHANGES)):
        spark.createDataFrame([], columns).write.mode("ignore").partitionBy("batch_id").parquet(f"{work_dir}/{name}")
    return (
        stored_stream.writeStream.foreachBatch(_update(work_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .queryName("driver_totals")
        .start()
    )


def run_driver_totals(stored_stream: DataFrame, work_dir: str) -> DataFrame:
    """Bring the totals up to date with what has arrived and return them."""
    start_driver_totals(stored_stream, work_dir).awaitTermination()
    return read_totals(stored_stream.sparkSession, work_dir)


def read_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current totals per driver: the sum of all changes so far."""
    return (
        spark.read.schema(CHANGES)
        .parquet(f"{work_dir}/changes")
        .groupBy("driver_id")
        .agg(
            F.sum("d_km").alias("total_distance_km"),
            F.sum("d_fare").alias("total_fare"),
            F.sum("d_trips").cast("bigint").alias("trip_count"),
        )
    )
