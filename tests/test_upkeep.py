"""Taking back loads, sorting the table, saved reports and withdrawn trips.

Every trip value below is made up for the tests.
"""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.operators import cleaning, loads, reports, versions
from farebox.plans import load, maintenance
from farebox.plans.saved_reports import SavedReport, active_drivers, driver_sketches
from farebox.sources.load_log import LOG_DDL, LoadLog
from farebox.sources.trip_table import TripTable, create_database
from farebox.sources.workspace import Workspace
from tests.rows import V1, V2, stored_frame, stored_row
from tests.test_tables import catalog, green, yellow

FILE = "yellow_tripdata_2025-04.parquet"
OTHER = "green_tripdata_2025-04.parquet"


@pytest.fixture()
def env(spark):
    ws = Workspace.create(spark, "upkeep-test")
    db = create_database(spark, f"farebox_upkeep_{uuid.uuid4().hex[:8]}", ws.path("warehouse"))
    return ws, db, TripTable.create(spark, f"{db}.trips")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def trips(etl, months, file=FILE, drivers=range(1, 6), fare=5.0):
    return [stored_row(d, f"2025-{m:02d}-0{day} 0{d}:00:00", f"2025-{m:02d}-0{day} 0{d}:10:00", 1.0, fare, etl, file, 100 * m + 10 * day + d) for m in months for day in (1, 2) for d in drivers]


def attempts(spark, *rows):
    utc = lambda t: t and dt.datetime.fromisoformat(t)
    return spark.createDataFrame([(i, f, utc(a), utc(b), s, None) for i, f, a, b, s in rows], LOG_DDL)


def month_files(table):
    found = {}
    for r in table.select("pickup_yyyymm", "_metadata.file_path", "_metadata.file_modification_time").distinct().collect():
        found.setdefault(r[0], set()).add((r[1], r[2]))
    return found


def test_undo_removes_the_last_load_only(spark, env):
    ws, _, table = env
    first, second = trips(V1, [3, 4]), trips(V2, [4, 5], fare=9.0)
    other = trips(V2, [4], OTHER)
    for part in (first, second + second[:1], other):
        table.append(stored_frame(spark, part))
    before = month_files(table.rows())
    log = attempts(spark, (1, FILE, V1, V1, "success"), (2, FILE, V2, None, "success"), (3, FILE, "2025-05-03 00:00:00", None, "failed"), (4, OTHER, V2, V2, "success"))
    assert maintenance.undo_load(table, log, "missing.parquet", ws) == []
    assert maintenance.undo_load(table, log, FILE, ws) == [202504, 202505]
    assert _rows(table.stored()) == _rows(stored_frame(spark, first + other))
    assert month_files(table.rows())[202503] == before[202503]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table.name}").collect()] == ["pickup_yyyymm=202503", "pickup_yyyymm=202504"]
    assert maintenance.undo_load(table, log, FILE, ws) == []


def test_undo_that_stops_midway_loses_no_other_row(spark, env, monkeypatch):
    ws, _, table = env
    first, second = trips(V1, [3, 4]), trips(V2, [4, 5])
    table.append(stored_frame(spark, first))
    table.append(stored_frame(spark, second))
    log = attempts(spark, (2, FILE, V2, V2, "success"))

    def stop(staged):
        raise OSError("made up: the cluster is gone")

    with monkeypatch.context() as broken:
        broken.setattr(table, "overwrite_from", stop)
        with pytest.raises(load.RewriteError) as error:
            maintenance.undo_load(table, log, FILE, ws)
    assert set(_rows(table.stored())) >= set(_rows(stored_frame(spark, first)))
    load.resume_rewrite(table, error.value.staged)
    maintenance.undo_load(table, log, FILE, ws)
    assert _rows(table.stored()) == _rows(stored_frame(spark, first))


@pytest.mark.parametrize("load_ts", [None, "2025-05-10 00:00:00", dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)])
def test_own_loads_can_be_taken_back_and_look_right_in_the_log(spark, env, load_ts):
    ws, db, table = env
    log = LoadLog.create(spark, f"{db}.load_log")
    raws = {"yellow_trips": yellow(spark), "green_trips": green(spark)}
    load.load_new_files(table, raws, catalog(spark), log, load_ts)
    checked = loads.load_reconciliation(log.events(), table.stored()).collect()
    assert len(checked) == 3 and not any(r.suspect for r in checked)
    maintenance.undo_load(table, log.events(), FILE, ws)
    left = {r[0] for r in table.rows().select("_source_file").distinct().collect()}
    assert left == {"yellow_tripdata_2025-03.parquet", OTHER}


def test_sorting_keeps_all_rows_and_ends_overlaps(spark, env):
    ws, _, table = env
    everything = [trips(V1, [3, 4], drivers=range(1, 9)), trips(V2, [4], drivers=range(3, 9)), trips(V2, [4], OTHER, drivers=range(1, 4))]
    for part in everything:
        table.append(stored_frame(spark, part + part[:2]))
    rows, march = _rows(table.rows()), month_files(table.rows())[202503]
    assert maintenance.months_with_overlapping_files(table) == [202504]
    assert maintenance.sort_table(table, ws) == [202504]
    assert _rows(table.rows()) == rows and month_files(table.rows())[202503] == march
    after = month_files(table.rows())
    assert maintenance.sort_table(table, ws) == [] and month_files(table.rows()) == after
    numbered = maintenance.numbered_rows(table).orderBy("pickup_yyyymm", "driver_id", "pickup_datetime", "file_no").collect()
    assert len(numbered) == len(rows)
    for a, b in zip(numbered, numbered[1:]):
        assert a.pickup_yyyymm != b.pickup_yyyymm or a.file_no <= b.file_no
    for path in {path for files in after.values() for path, _ in files}:
        keys = [tuple(r) for r in spark.read.parquet(path).select("driver_id", "pickup_datetime").collect()]
        assert keys == sorted(keys)


def test_saved_report_renews_changed_months_only(spark, env, monkeypatch):
    ws, db, table = env
    report = SavedReport(spark, f"{db}.totals", reports.monthly_driver_totals)
    assert report.refresh(table.rows()) == []
    table.append(stored_frame(spark, trips(V1, [3, 4, 5])))
    assert report.refresh(table.rows()) == [202503, 202504, 202505]
    before = month_files(report.rows())
    table.append(stored_frame(spark, trips(V2, [4], fare=8.0)))

    # A refresh that stops after the months are written renews them again.
    with monkeypatch.context() as broken:
        broken.setattr("farebox.plans.saved_reports.drop_months", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            report.refresh(table.rows())
    assert report.refresh(table.rows()) == [202504] and report.refresh(table.rows()) == []
    after = month_files(report.rows())
    assert after[202503] == before[202503] and after[202505] == before[202505] and after[202504] != before[202504]
    same = lambda: _rows(report.rows().select("pickup_yyyymm", "driver_id", "trip_count", "total_fare")) == _rows(
        reports.monthly_driver_totals(versions.latest_view(table.rows())).select("pickup_yyyymm", "driver_id", "trip_count", "total_fare")
    )
    assert same()
    # Taking the load of April back is noticed too, and so is a month without rows.
    maintenance.undo_load(table, attempts(spark, (1, FILE, V2, V2, "success")), FILE, ws)
    assert report.refresh(table.rows()) == [202504] and same()
    table.truncate()
    assert report.refresh(table.rows()) == [] and report.rows().count() == 0


def test_sketches_answer_for_any_span_of_months(spark, env):
    _, db, table = env
    draw = random.Random(5)
    # One driver set per month of two years, with a gap; some drivers return.
    active = {(y, m): set(draw.sample(range(20_000), 3_000)) for y in (2023, 2024) for m in range(1, 13) if (y, m) != (2024, 2)}
    rows = [(d, dt.datetime(y, m, 3, 12), dt.datetime(y, m, 3, 13), "yellow" if d % 2 else "") for (y, m), drivers in active.items() for d in drivers]
    view = spark.createDataFrame(rows, "driver_id bigint, pickup_datetime timestamp, dropoff_datetime timestamp, cab_type string")
    found = {(r.cab_type, r.pickup_yyyymm): r for r in active_drivers(driver_sketches(view)).collect()}
    assert len(found) == 2 * len(active)
    for (cab, month), r in found.items():
        last = month // 100 * 12 + month % 100
        year = set().union(*(drivers for (y, m), drivers in active.items() if last - 12 < 12 * y + m <= last))
        for estimate, drivers in ((r.month_drivers, active[divmod(month, 100)]), (r.year_drivers, year)):
            assert estimate == pytest.approx(sum(d % 2 == (cab == "yellow") for d in drivers), rel=0.05)


def test_withdrawn_trips_are_missing_from_the_newest_copy(spark):
    old, new = trips(V1, [3], drivers=range(1, 5)), trips(V2, [3], drivers=range(1, 4))
    moved = stored_row(3, "2025-03-01 03:00:01", "2025-03-01 03:10:00", 1.0, 5.0, V2, FILE, 313)
    rows = old + [r for r in new if r[0] != 3] + [moved] + trips(V1, [3], OTHER, drivers=[7]) + trips(V1, [3], "unknown.parquet", drivers=[8])
    log = attempts(spark, (1, FILE, V1, V1, "success"), (2, FILE, V2, V2, "success"), (3, FILE, "2025-05-09 00:00:00", None, "failed"), (4, OTHER, V1, V1, "success"))
    found = loads.withdrawn_trips(versions.latest_view(stored_frame(spark, rows)), log)
    assert sorted((r.driver_id, r._row_index, r.newest_load_id) for r in found.collect()) == [(3, 313, 2), (3, 323, 2), (4, 314, 2), (4, 324, 2)]
    assert loads.withdrawn_trips(versions.latest_view(stored_frame(spark, rows)), log.limit(0)).count() == 0


def test_replacing_a_file_leaves_none_of_its_old_rows(spark, env, monkeypatch):
    ws, _, table = env
    other = trips(V2, [4, 5], OTHER)
    for part in (trips(V1, [3, 4]), trips(V2, [4]), other):
        table.append(stored_frame(spark, part))
    before = month_files(table.rows())
    new = trips("2025-05-03 00:00:00", [4, 6], drivers=[2, 3])

    def stop(staged):
        raise OSError("made up: the cluster is gone")

    with monkeypatch.context() as broken:
        broken.setattr(table, "overwrite_from", stop)
        with pytest.raises(load.RewriteError):
            maintenance.replace_file(table, stored_frame(spark, new), FILE, ws)
    for _ in range(2):
        months = maintenance.replace_file(table, stored_frame(spark, new), FILE, ws)
        assert _rows(table.stored()) == _rows(stored_frame(spark, new + other))
    assert months == [202504, 202506] and month_files(table.rows())[202505] == before[202505]


def test_a_column_is_added_and_filled_in_for_matching_positions(spark, env, monkeypatch):
    ws, _, table = env
    for part in (trips(V1, [3, 4, 5]), trips(V2, [4]), trips(V2, [4, 6], OTHER)):
        table.append(stored_frame(spark, part))
    before, rows = month_files(table.rows()), _rows(table.stored())
    raw = spark.createDataFrame(
        [(FILE, 411, 1.25), (FILE, 411, 1.25), (FILE, 412, float("nan")), (FILE, 413, None), (FILE, 311, 0.0), (OTHER.upper(), 611, 5.0), (None, 511, 5.0), (FILE, 9999, 5.0)],
        "source_file string, source_row bigint, Airport_fee double",
    )
    fees = cleaning.raw_measure(raw, "Airport_fee", "airport_fee")

    def stop(staged):
        raise OSError("made up: the cluster is gone")

    with monkeypatch.context() as broken:
        broken.setattr(table, "overwrite_from", stop)
        with pytest.raises(load.RewriteError):
            maintenance.backfill_column(table, fees, ws)
    assert _rows(table.stored()) == rows and month_files(table.rows()) == before
    assert maintenance.backfill_column(table, fees, ws) == [202503, 202504]
    after = month_files(table.rows())
    assert _rows(table.stored()) == rows and all(after[m] == before[m] for m in (202505, 202506))
    filled = lambda: sorted((r._source_file, r._row_index, r.airport_fee) for r in table.rows().where("airport_fee is not null").collect())
    expected = [(FILE, 311, 0.0), (FILE, 411, 1.25), (FILE, 411, 1.25)]
    assert filled() == expected
    assert maintenance.backfill_column(table, fees, ws) == [] and month_files(table.rows()) == after
    # Later loads, merges and upkeep keep the column.
    table.append(stored_frame(spark, trips("2025-05-03 00:00:00", [7])))
    maintenance.replace_file(table, stored_frame(spark, trips(V2, [4], OTHER)), OTHER, ws)
    maintenance.sort_table(table, ws)
    assert filled() == expected
    load.merge_latest(table, stored_frame(spark, trips("2025-05-03 00:00:00", [4], drivers=[2])), ws)
    assert filled() == [(FILE, 311, 0.0), (FILE, 411, 1.25)]  # one version of the repeated key stays


def test_backfill_reads_the_values_once(spark, env):
    ws, _, table = env
    table.append(stored_frame(spark, trips(V1, [3, 4])))
    reads = spark.sparkContext.accumulator(0)

    def noted(value):
        reads.add(1)
        return value

    raw = spark.createDataFrame([(FILE, 311, 0.5), (FILE, 412, 1.25), (FILE, 412, 2.5), (FILE, 413, None), (FILE, None, 5.0)], "_source_file string, _row_index bigint, fee float")
    fees = raw.withColumn("fee", F.udf(noted, "float")("fee"))
    assert maintenance.backfill_column(table, fees, ws) == [202503, 202504]
    assert reads.value == 4  # one for each value that has a position
    assert sorted((r._row_index, r.fee) for r in table.rows().where("fee is not null").collect()) == [(311, 0.5), (412, 2.5)]
    assert table.rows().count() == 20
