"""Loads, merges and upkeep of the stored table, on small tables built here.

Every trip value below is made up for the tests.
"""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from farebox import schema
from farebox.operators import reports, versions
from farebox.plans import load, maintenance
from farebox.sources.clean_files import read_clean_files, write_clean_files
from farebox.sources.load_log import LoadLog
from farebox.sources.trip_table import TripTable, create_database, session_settings, stage, staged_rows, to_table_rows
from farebox.sources.workspace import Workspace
from farebox.operators import cleaning
from tests.test_cleaning import GREEN, YELLOW

T1 = "2025-05-10 00:00:00"
T2 = "2025-05-11 00:00:00"


def _ts(s):
    return dt.datetime.fromisoformat(s)


def yellow(spark):
    rows = []
    for month, start in (("2025-03", "2025-03-10"), ("2025-04", "2025-04-10")):
        f = f"yellow_tripdata_{month}.parquet"
        for i in range(40):
            pick = _ts(f"{start} 08:00:00") + dt.timedelta(minutes=7 * i)
            rows.append((2, pick, pick + dt.timedelta(minutes=12), 1.0, 1.0 + i, 1.0, "N", 132, 48, 1,
                         10.0 + i, 15.0 + i, 1.75, f, i))
    # A late row: the April file holds a March pickup.
    rows.append((1, _ts("2025-03-31 23:58:00"), _ts("2025-04-01 00:10:00"), 1.0, 3.0, 1.0, "N", 1, 2, 1,
                 9.0, 12.0, None, "yellow_tripdata_2025-04.parquet", 40))
    return spark.createDataFrame(rows, YELLOW)


def green(spark):
    f = "green_tripdata_2025-04.parquet"
    rows = [(2, f"2025-04-1{i % 9} 09:0{i % 10}:00", f"2025-04-1{i % 9} 09:3{i % 10}:00", 74, 75, 1.0, 1.5,
             8.0, 9.0, 1.0, None, f, i) for i in range(20)]
    return spark.createDataFrame(rows, GREEN)


def catalog(spark):
    names = [
        ("yellow_tripdata_2025-03.parquet", "yellow", "2025-03"),
        ("yellow_tripdata_2025-04.parquet", "yellow", "2025-04"),
        ("green_tripdata_2025-03.parquet", "green", "2025-03"),
        ("green_tripdata_2025-04.parquet", "green", "2025-04"),
    ]
    return spark.createDataFrame(
        [(n, c, m, 1000, _ts("2025-05-01 00:00:00")) for n, c, m in names],
        "file_name string, cab_type string, data_month string, size_bytes long, published_at timestamp",
    )


@pytest.fixture()
def env(spark):
    ws = Workspace.create(spark, "test")
    db = create_database(spark, f"farebox_test_{uuid.uuid4().hex[:8]}", ws.path("warehouse"))
    raws = {"yellow_trips": yellow(spark), "green_trips": green(spark)}
    return ws, db, raws


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_load_months_appends_and_counts_per_file(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    result = load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-03", "2025-04"], T1)
    assert result.appended == {
        "yellow_tripdata_2025-03.parquet": 40,
        "yellow_tripdata_2025-04.parquet": 41,
        "green_tripdata_2025-03.parquet": 0,
        "green_tripdata_2025-04.parquet": 20,
    }
    rows = table.rows()
    assert rows.count() == 101
    late = rows.where(F.col("_row_index") == 40).where(F.col("_source_file").contains("2025-04")).first()
    assert late.pickup_yyyymm == 202503
    # A second load of April leaves every March row in place.
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-04"], T2)
    assert table.rows().where("pickup_yyyymm = 202503").count() == 40 + 1 + 1


def test_load_fails_before_writing_for_unknown_file(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    with pytest.raises(load.LoadError):
        load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03", "2025-05"], T1)
    assert table.rows().count() == 0
    assert load.load_months(table, raws, catalog(spark), ["yellow"], [], T1).appended == {}


def test_loading_twice_gives_the_same_latest_rows(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-03", "2025-04"], T1)
    once = versions.latest_view(table.stored()).drop("_etl_timestamp")
    first = _rows(once)
    load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-03", "2025-04"], T2)
    view = versions.latest_view(table.stored())
    assert _rows(view.drop("_etl_timestamp")) == first
    assert {r[0] for r in view.select("_etl_timestamp").distinct().collect()} == {_ts(T2)}


def test_compaction_keeps_reads_and_is_idempotent(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03", "2025-04"], T1)
    load.reload_file(table, raws, "yellow_tripdata_2025-04.parquet", T2)
    before = _rows(versions.latest_view(table.stored()))
    months = maintenance.compact_table(table, ws)
    assert months == [202503, 202504]
    assert _rows(table.stored()) == before
    assert maintenance.compact_table(table, ws) == []
    assert _rows(table.stored()) == before


def test_compaction_writes_files_in_key_order(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03", "2025-04"], T1)
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03", "2025-04"], T2)
    maintenance.compact_table(table, ws)
    files = table.rows().select(F.input_file_name().alias("f"), "driver_id", "pickup_datetime").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append((r.driver_id, r.pickup_datetime))
    for keys in by_file.values():
        assert keys == sorted(keys)


def test_merge_latest_is_an_idempotent_upsert(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.latest")
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03"], T1)
    new = to_table_rows(cleaning.prepare_all(list(raws.values())), T2)
    expected = _rows(versions.latest_view(table.stored().unionByName(new.select(*schema.TABLE_NAMES))))
    months = load.merge_latest(table, new, ws)
    assert months == [202503, 202504]
    assert _rows(table.stored()) == expected
    load.merge_latest(table, new, ws)
    assert _rows(table.stored()) == expected


def test_truncate_keeps_definition(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03"], T1)
    out = maintenance.truncate_trips(table)
    assert out.count() == 0 and out.columns == schema.TABLE_NAMES
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}").where("col_name = 'pickup_yyyymm'").count() >= 1
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03"], T1)
    assert table.rows().count() == 40


def test_clean_files_replace_only_their_group(spark, env):
    ws, db, raws = env
    path = ws.path("clean")
    prepared = cleaning.prepare_all(list(raws.values()))
    write_clean_files(prepared, path)
    first = _rows(read_clean_files(spark, path))
    assert first == _rows(prepared)
    write_clean_files(prepared.where("cab_type = 'green'"), path)
    assert _rows(read_clean_files(spark, path)) == first
    write_clean_files(prepared.where("cab_type = 'green'").limit(3), path)
    assert read_clean_files(spark, path).where("cab_type = 'yellow'").count() == 81


def test_load_new_files_logs_and_resumes(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    log = LoadLog.create(spark, f"{db}.load_log")
    # A run that was cut off: started, never finished.
    log.append(spark.createDataFrame(
        [(1, "yellow_tripdata_2025-03.parquet", _ts("2025-05-01 00:00:00"), None, "running", None)],
        "load_id long, file_name string, started_at timestamp, finished_at timestamp, status string, "
        "error_message string",
    ))
    result = load.load_new_files(table, raws, catalog(spark), log, T1)
    assert set(result.appended) == {
        "yellow_tripdata_2025-03.parquet", "yellow_tripdata_2025-04.parquet", "green_tripdata_2025-04.parquet"
    }
    attempts = log.attempts()
    assert attempts.where("status = 'success'").count() == 3
    assert attempts.where("status = 'running'").count() == 1
    again = load.load_new_files(table, raws, catalog(spark), log, T2)
    assert again.appended == {}
    assert table.rows().count() == 101


@pytest.mark.parametrize("validate", [True, False])
def test_files_to_load_are_found_without_a_pass_of_their_own(spark, env, monkeypatch, validate):
    ws, db, raws = env
    for name, raw in raws.items():
        raw.write.parquet(ws.path(name))
    raws = {name: spark.read.parquet(ws.path(name)) for name in raws}
    nameless = catalog(spark).limit(1).withColumn("file_name", F.lit(None).cast("string"))
    listing, read = load.loads.due_files, []

    def noted(files, log, present):
        read.extend(present.inputFiles())
        return listing(files, log, present)

    monkeypatch.setattr(load.loads, "due_files", noted)
    table, log = TripTable.create(spark, f"{db}.trips"), LoadLog.create(spark, f"{db}.load_log")
    result = load.load_new_files(table, raws, catalog(spark).union(nameless), log, T1, validate)
    # One file of the catalog has no raw rows: it is neither loaded nor logged.
    loaded = {"yellow_tripdata_2025-03.parquet": 40, "yellow_tripdata_2025-04.parquet": 41, "green_tripdata_2025-04.parquet": 20}
    assert result.appended == loaded and result.failed == {} and read == []
    assert sorted(r.file_name for r in log.attempts().collect()) == sorted(loaded)


def test_driver_totals_from_loaded_table(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-03", "2025-04"], T1)
    totals = reports.driver_totals(versions.latest_view(table.stored()))
    assert totals.agg(F.sum("trip_count")).first()[0] == versions.latest_view(table.stored()).count()


def test_failed_raw_check_stops_the_load(spark, env):
    ws, db, raws = env
    bad = raws["yellow_trips"].withColumn(
        "passenger_count", F.when(F.col("source_row") == 3, F.lit(1.5)).otherwise(F.col("passenger_count"))
    )
    table = TripTable.create(spark, f"{db}.trips")
    with pytest.raises(Exception, match="code_range"):
        load.load_months(table, {"yellow_trips": bad}, catalog(spark), ["yellow"], ["2025-03"], T1)
    assert table.rows().count() == 0
    log = LoadLog.create(spark, f"{db}.load_log")
    load.load_new_files(table, {"yellow_trips": bad, "green_trips": raws["green_trips"]}, catalog(spark), log, T1)
    status = {r.file_name: r.status for r in log.attempts().collect()}
    assert status["yellow_tripdata_2025-03.parquet"] == "failed"
    assert status["green_tripdata_2025-04.parquet"] == "success"


def test_failed_combined_write_retries_files_one_by_one(spark, env):
    ws, db, raws = env
    bad = raws["yellow_trips"].withColumn(
        "passenger_count", F.when((F.col("source_row") == 3) & F.col("source_file").contains("2025-03"), F.lit(1.5)).otherwise(F.col("passenger_count"))
    )
    table = TripTable.create(spark, f"{db}.trips")
    log = LoadLog.create(spark, f"{db}.load_log")
    raws = {"yellow_trips": bad, "green_trips": raws["green_trips"]}
    result = load.load_new_files(table, raws, catalog(spark), log, T1, validate=False)
    assert set(result.appended) == {"yellow_tripdata_2025-04.parquet", "green_tripdata_2025-04.parquet"}
    attempts = log.attempts().collect()
    by_file = {}
    for a in attempts:
        by_file.setdefault(a.file_name, []).append(a.status)
    assert sorted(by_file["yellow_tripdata_2025-03.parquet"]) == ["failed", "failed"]
    assert sorted(by_file["green_tripdata_2025-04.parquet"]) == ["failed", "success"]
    assert table.rows().count() == 41 + 20


def test_export_names_only_the_columns_each_table_has(spark, env):
    ws, db, raws = env
    frames = load.export_frames(raws)
    yellow_cols, green_cols = frames["yellow_trips"].columns, frames["green_trips"].columns
    assert "ehail_fee" not in yellow_cols and "trip_type" not in yellow_cols
    assert "ehail_fee" in green_cols and "trip_type" in green_cols
    assert yellow_cols[:1] == ["driver_id"] and "cab_type" in yellow_cols
    assert frames["yellow_trips"].count() == 81


def test_create_with_replace_discards_old_rows(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03"], T1)
    assert TripTable.create(spark, f"{db}.trips").rows().count() == 40
    assert TripTable.create(spark, f"{db}.trips", replace=True).rows().count() == 0


def test_missing_columns_get_defaults_or_nulls(spark):
    rows = spark.createDataFrame(
        [(5, dt.datetime(2025, 4, 1, 8), dt.datetime(2025, 4, 1, 9), "f.parquet", 3)],
        "driver_id long, pickup_datetime timestamp, dropoff_datetime timestamp, source_file string, source_row long",
    )
    out = to_table_rows(rows, T1).first()
    assert out.vendor_id == 0 and out.cab_type == "" and out.pu_location_id == 0
    assert out.trip_distance == 0.0 and out.trip_type is None and out.passenger_count is None
    assert out._source_file == "f.parquet" and out._row_index == 3 and out.pickup_yyyymm == 202504


def test_resume_rewrite_finishes_from_the_staged_copy(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03", "2025-04"], T1)
    load.load_months(table, raws, catalog(spark), ["yellow"], ["2025-03", "2025-04"], T2)
    expected = _rows(versions.latest_view(table.stored()))
    staged = ws.path("kept-stage")
    load.stage(versions.latest_view(table.rows()), staged)
    load.resume_rewrite(table, staged)
    assert _rows(table.stored()) == expected


def test_files_without_clean_rows_count_as_loaded(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    name = "green_tripdata_2025-04.parquet"
    assert load.load_months(table, raws, catalog(spark), ["green"], ["2025-03"], T1).appended == {"green_tripdata_2025-03.parquet": 0}
    no_times = raws["green_trips"].withColumn("lpep_pickup_datetime", F.lit("not recorded"))
    log = LoadLog.create(spark, f"{db}.load_log")
    result = load.load_new_files(table, {"green_trips": no_times}, catalog(spark), log, T1)
    assert result.appended == {name: 0} and result.failed == {}
    assert [(r.file_name, r.status) for r in log.attempts().collect()] == [(name, "success")]


def test_load_fills_required_columns_that_a_raw_table_lacks(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    raws = {"yellow_trips": raws["yellow_trips"].drop("VendorID", "trip_distance"), "green_trips": raws["green_trips"]}
    load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-04"], T1, validate=False)
    rows = table.rows()
    assert rows.where("cab_type = 'yellow' and vendor_id = 0 and trip_distance = 0").count() == 41
    assert rows.where("cab_type = 'green' and vendor_id = 2").count() == 20


def test_merging_an_old_version_again_keeps_the_newer_one(spark, env):
    ws, db, raws = env
    old, new = (load.table_rows(raws.values(), t) for t in (T1, T2))
    tables = []
    for name, order in (("a", (old, new)), ("b", (new, old))):
        table = TripTable.create(spark, f"{db}.{name}")
        for rows in order:
            load.merge_latest(table, rows, ws)
        tables.append(_rows(table.stored()))
    assert tables[0] == tables[1] and {r[-3] for r in tables[0]} == {_ts(T2)}


def test_files_of_a_month_hold_ranges_that_do_not_overlap(spark, env):
    ws, db, raws = env
    table = TripTable.create(spark, f"{db}.trips")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, settings):
        load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-03", "2025-04"], T1)
        load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-03", "2025-04"], T2)
        load.rewrite_months(table, table.rows(), ws, "again")
    key = F.struct("driver_id", "pickup_datetime")
    files = table.rows().groupBy("pickup_yyyymm", F.input_file_name().alias("f")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 2 < len(files) <= tasks + 2
    for month in {f.pickup_yyyymm for f in files}:
        ranges = sorted((f.low, f.high) for f in files if f.pickup_yyyymm == month)
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_second_write_of_a_rewrite_does_not_shuffle(spark, env):
    ws, db, raws = env
    staged = ws.path("staged")
    stage(load.table_rows(raws.values(), T1), staged)
    assert "Exchange" not in staged_rows(spark, staged)._jdf.queryExecution().executedPlan().toString()
