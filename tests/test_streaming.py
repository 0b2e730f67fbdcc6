"""Streaming ingest and streaming driver totals, including restarts.

Every trip value below is made up for the tests.
"""

import uuid

import pytest
from pyspark.sql import functions as F

from farebox import schema
from farebox.operators import cleaning, reports, versions
from farebox.sources.rejected_files import RejectedFiles
from farebox.sources.trip_table import TripTable, create_database, to_table_rows
from farebox.sources.workspace import Workspace
from farebox.streaming import driver_totals, ingest
from tests.rows import golden_rows, stored_frame, stored_row
from tests.test_tables import yellow


def _rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=str)


def test_ingest_resumes_from_its_checkpoint(spark):
    ws = Workspace.create(spark, "ingest-test")
    db = create_database(spark, f"farebox_ingest_{uuid.uuid4().hex[:8]}", ws.path("warehouse"))
    table = TripTable.create(spark, f"{db}.trips")
    raw = yellow(spark)
    arrivals, checkpoints = ws.path("arrivals"), ws.path("checkpoints")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    sources = {"yellow": (f"{arrivals}/*", raw.schema)}
    raw.where(F.col("source_file") == files[0]).write.parquet(f"{arrivals}/{files[0]}")
    ingest.run_ingest(spark, sources, table, checkpoints)
    assert table.rows().count() == raw.where(F.col("source_file") == files[0]).count()
    raw.where(F.col("source_file") == files[1]).write.parquet(f"{arrivals}/{files[1]}")
    ingest.run_ingest(spark, sources, table, checkpoints)
    assert table.rows().count() == raw.count()
    expected = versions.latest_view(
        to_table_rows(cleaning.prepare_trips(raw), "2025-05-10 00:00:00").select(*schema.TABLE_NAMES)
    )
    got = versions.latest_view(table.stored())
    assert _rows(got, ["_etl_timestamp"]) == _rows(expected, ["_etl_timestamp"])


def test_stream_totals_continue_after_restart(spark):
    ws = Workspace.create(spark, "totals-test")
    arrivals, work = ws.path("arrivals"), ws.path("totals")
    extra = [
        stored_row(1, "2025-04-01 10:00:59", "2025-04-01 10:01:01", 9.0, 99.0, "2025-05-03 00:00:00", row_index=1),
        stored_row(5, "2025-04-05 10:00:00", "2025-04-05 10:20:00", 2.0, 12.0, "2025-05-01 00:00:00", row_index=20),
    ]
    rows = golden_rows() + extra
    struct = schema.table_struct(with_partition=False)
    stored_frame(spark, rows[:4]).write.parquet(f"{arrivals}/part-a")

    def run():
        stream = spark.readStream.schema(struct).option("maxFilesPerTrigger", 1).parquet(f"{arrivals}/*")
        return driver_totals.run_driver_totals(stream, work)

    run()
    stored_frame(spark, rows[4:8]).coalesce(1).write.parquet(f"{arrivals}/part-b")
    stored_frame(spark, rows[8:]).coalesce(1).write.parquet(f"{arrivals}/part-c")
    totals = run()
    got = {r.driver_id: r for r in totals.collect()}
    want = reports.driver_totals(versions.latest_view(stored_frame(spark, rows))).collect()
    assert set(got) == {r.driver_id for r in want}
    for r in want:
        assert got[r.driver_id].trip_count == r.trip_count
        assert abs(got[r.driver_id].total_fare - r.total_fare) < 1e-9
        assert abs(got[r.driver_id].total_distance_km - r.total_distance_km) < 1e-9


def test_stream_totals_with_a_hot_key_in_one_batch(spark):
    from tests.test_skew import _rows as skewed_rows

    ws = Workspace.create(spark, "totals-hot")
    arrivals, work = ws.path("arrivals"), ws.path("totals")
    rows = skewed_rows()
    stored_frame(spark, rows).repartition(3).write.parquet(f"{arrivals}/all")
    struct = schema.table_struct(with_partition=False)
    stream = spark.readStream.schema(struct).parquet(f"{arrivals}/*")
    totals = driver_totals.run_driver_totals(stream, work)
    got = {r.driver_id: r for r in totals.collect()}
    want = reports.driver_totals(versions.latest_view(stored_frame(spark, rows))).collect()
    for r in want:
        assert got[r.driver_id].trip_count == r.trip_count
        assert abs(got[r.driver_id].total_fare - r.total_fare) < 1e-6


def test_stream_totals_change_with_each_batch_and_count_a_replay_once(spark):
    work = Workspace.create(spark, "totals-steps").path("totals")
    stream = spark.readStream.schema(schema.table_struct(with_partition=False)).parquet(work.replace("totals", "no-*"))
    driver_totals.start_driver_totals(stream, work).awaitTermination()
    old = stored_row(1, "2025-04-01 10:00:00", "2025-04-01 10:10:00", 1.0, 10.0, "2025-05-01 00:00:00")
    new = stored_row(1, "2025-04-01 10:00:00", "2025-04-01 10:10:00", 1.0, 12.0, "2025-05-02 00:00:00")
    other = stored_row(1, "2025-04-02 10:00:00", "2025-04-02 10:10:00", 1.0, 5.0, "2025-05-01 00:00:00")
    update = driver_totals._update(work)
    seen = []
    for number, rows in ((0, [old]), (1, [new]), (1, [new]), (2, [old, other])):
        update(stored_frame(spark, rows), number)
        seen += [(r.total_fare, r.trip_count) for r in driver_totals.read_totals(spark, work).collect()]
    assert seen == [(10.0, 1), (12.0, 1), (12.0, 1), (17.0, 2)]


@pytest.fixture()
def arriving(spark):
    """Two yellow files in an arrivals folder, an empty trip table and a checkpoint folder."""
    ws = Workspace.create(spark, "ingest-runs")
    db = create_database(spark, f"farebox_runs_{uuid.uuid4().hex[:8]}", ws.path("warehouse"))
    arrivals, raw = ws.path("arrivals"), yellow(spark)

    def put(rows, name):
        rows.coalesce(1).write.parquet(f"{arrivals}/{name}")

    return raw, put, {"yellow": (f"{arrivals}/*", raw.schema)}, TripTable.create(spark, f"{db}.trips"), ws.path("checkpoints"), db


def test_resumed_run_keeps_its_load_time(spark, arriving, monkeypatch):
    raw, put, sources, table, checkpoints, _ = arriving
    ahead = "2035-01-01 00:00:00"
    table.append(stored_frame(spark, [stored_row(9, "2025-04-01 10:00:00", "2025-04-01 10:10:00", 1.0, 5.0, ahead, "old.parquet")]))
    for month in ("2025-03", "2025-04"):
        put(raw.where(F.col("source_file").contains(month)), month)
    append, done = table.append, []

    def stop_after_one(rows):
        if done:
            raise OSError("made up: the cluster is gone")
        append(rows)
        done.append(1)

    with monkeypatch.context() as broken:
        broken.setattr(table, "append", stop_after_one)
        with pytest.raises(Exception, match="the cluster is gone"):
            ingest.run_ingest(spark, sources, table, checkpoints)
    ingest.run_ingest(spark, sources, table, checkpoints)
    versions_of = lambda: {r[0] for r in table.rows().where("_source_file != 'old.parquet'").select(F.date_format("_etl_timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS")).distinct().collect()}
    table.refresh()
    assert versions_of() == {f"{ahead}.000001"} and table.rows().count() == raw.count() + 1
    # The next run is a new one.
    put(raw.limit(3).withColumn("source_file", F.lit("yellow_tripdata_2025-05.parquet")), "2025-05")
    ingest.run_ingest(spark, sources, table, checkpoints)
    assert versions_of() == {f"{ahead}.000001", f"{ahead}.000002"}


@pytest.mark.parametrize("per_batch", [1, 10])
def test_refused_file_is_set_aside_and_the_stream_goes_on(spark, arriving, per_batch):
    raw, put, sources, table, checkpoints, db = arriving
    rejected = RejectedFiles.create(spark, f"{db}.rejected_files")
    march = raw.where(F.col("source_file").contains("2025-03"))
    # Bad codes in three rows, one of which has no valid time and is dropped anyway.
    bad = F.col("source_row") < 3
    put(march.withColumn("passenger_count", F.when(bad, 300.0).otherwise(F.col("passenger_count"))).withColumn("tpep_pickup_datetime", F.when(F.col("source_row") > 0, F.col("tpep_pickup_datetime"))), "a")
    put(raw.where(F.col("source_file").contains("2025-04")), "b")
    for _ in range(2):
        ingest.run_ingest(spark, sources, table, checkpoints, per_batch, rejected)
    found = {r.source_file: tuple(r)[1:] for r in ingest.file_outcomes(raw, table, rejected).collect()}
    assert found == {"yellow_tripdata_2025-03.parquet": (True, 2, 0), "yellow_tripdata_2025-04.parquet": (False, 0, 41)}
    logged = rejected.files().collect()
    assert len(logged) == 1 == spark.table(rejected.name).count()
    assert logged[0].error_message == "passenger_count: 2 values out of range 0..255 or not whole, such as 300.0"
