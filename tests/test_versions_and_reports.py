"""Version resolution and the per-driver reports on golden rows."""

import pytest
from pyspark.sql import functions as F

from farebox import schema
from farebox.operators import profiling, reports, versions
from tests.rows import V1, V2, golden_rows, stored_frame, stored_row


def test_latest_view_keeps_newest_then_greatest_position(spark):
    view = versions.latest_view(stored_frame(spark, golden_rows()))
    assert sorted(r._row_index for r in view.collect()) == [1, 3, 4, 5, 6, 8]


def test_latest_view_is_idempotent_and_one_row_per_key(spark):
    view = versions.latest_view(stored_frame(spark, golden_rows()))
    again = versions.latest_view(view)
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, again.collect()))
    assert view.groupBy(*schema.TRIP_KEY).count().where("count > 1").count() == 0


def test_exact_copies_count_once_and_rest_is_superseded(spark):
    rows = golden_rows() + [golden_rows()[2], golden_rows()[2], golden_rows()[0]]
    df = stored_frame(spark, rows)
    view = versions.latest_view(df)
    sup = versions.superseded_rows(df)
    assert view.count() == 6
    assert sup.count() == len(rows) - 6
    assert sorted(map(tuple, view.unionAll(sup).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_driver_reports_on_golden_rows(spark):
    view = versions.latest_view(stored_frame(spark, golden_rows()))
    totals = {r.driver_id: r for r in reports.driver_totals(view).collect()}
    util = {r.driver_id: r for r in reports.driver_utilization(view).collect()}
    assert totals[1].total_distance_km == pytest.approx(5.63269)
    assert totals[1].total_fare == 32.0 and totals[1].trip_count == 2
    assert totals[3].total_fare == 10.0
    assert totals[4].total_distance_km == pytest.approx(4.82802)
    assert (util[1].total_trip_time_min, util[1].shift_time_min) == (31, 60)
    assert util[1].utilization_rate == pytest.approx(31 / 60)
    assert (util[2].total_trip_time_min, util[2].shift_time_min, util[2].utilization_rate) == (0, 0, None)
    assert (util[3].total_trip_time_min, util[3].shift_time_min, util[3].utilization_rate) == (30, 20, 1.5)
    assert (util[4].total_trip_time_min, util[4].shift_time_min, util[4].utilization_rate) == (-2, -2, 1.0)


def test_day_utilization_counts_a_trip_on_its_pickup_day(spark):
    rows = golden_rows() + [
        stored_row(1, "2025-04-02 09:00:00", "2025-04-02 09:15:00", 1.0, 8.0, V1, row_index=9),
    ]
    view = versions.latest_view(stored_frame(spark, rows))
    days = {(r.driver_id, r.pickup_date.isoformat()): r for r in reports.driver_day_utilization(view).collect()}
    assert set(days) == {(1, "2025-04-01"), (1, "2025-04-02"), (2, "2025-04-02"), (3, "2025-03-31"), (4, "2025-04-03")}
    assert (days[(1, "2025-04-01")].total_trip_time_min, days[(1, "2025-04-01")].shift_time_min) == (31, 60)
    assert (days[(1, "2025-04-02")].total_trip_time_min, days[(1, "2025-04-02")].shift_time_min) == (15, 15)
    late = days[(3, "2025-03-31")]
    assert late.shift_end.isoformat() == "2025-04-01T00:10:00"
    assert (late.total_trip_time_min, late.shift_time_min, late.utilization_rate) == (30, 20, 1.5)


def test_busiest_drivers_rank_by_trips_then_driver(spark):
    view = versions.latest_view(stored_frame(spark, golden_rows()))
    top = [
        (r.pickup_yyyymm, r.rank, r.driver_id, r.trip_count)
        for r in reports.busiest_drivers_by_month(view, k=2).collect()
    ]
    # drivers 2 and 4 tie in April with one trip each; the smaller id ranks first
    assert sorted(top) == [(202503, 1, 3, 2), (202504, 1, 1, 2), (202504, 2, 2, 1)]


def test_driver_totals_ordered_and_empty(spark):
    view = versions.latest_view(stored_frame(spark, golden_rows()))
    assert [r.driver_id for r in reports.driver_totals(view).collect()] == [1, 2, 3, 4]
    empty = stored_frame(spark, [])
    assert reports.driver_totals(versions.latest_view(empty)).count() == 0
    assert reports.trip_count(versions.latest_view(empty)).first().trip_count == 0


def test_month_reports_split_at_month_boundary(spark):
    view = versions.latest_view(stored_frame(spark, golden_rows()))
    months = {(r.pickup_yyyymm, r.driver_id): r.trip_count for r in reports.monthly_driver_totals(view).collect()}
    assert months[(202503, 3)] == 2 and months[(202504, 1)] == 2
    summary = versions.partition_summary(stored_frame(spark, golden_rows())).collect()
    by_month = {r.pickup_yyyymm: r for r in summary}
    assert by_month[202504].stored_rows == 6 and by_month[202504].superseded_rows == 2


def test_latest_as_of_sees_only_older_versions(spark):
    df = stored_frame(spark, golden_rows())
    old = versions.latest_as_of(df, "2025-05-01 12:00:00")
    fares = {r._row_index: r.fare_amount for r in old.collect()}
    assert 2 in fares and 3 not in fares


def test_corrected_trips_compares_two_newest_versions(spark):
    rows = [
        stored_row(1, "2025-04-01 10:00:00", "2025-04-01 10:05:00", 1.0, 10.0, V1, row_index=9),
        stored_row(1, "2025-04-01 10:00:00", "2025-04-01 10:05:00", 1.0, 12.0, V2, row_index=9),
        stored_row(1, "2025-04-01 10:00:00", "2025-04-01 10:05:00", 1.0, 12.0, V2, row_index=9),
        stored_row(2, "2025-04-01 11:00:00", "2025-04-01 11:05:00", 1.0, 5.0, V1, row_index=10, cab_type=""),
        stored_row(2, "2025-04-01 11:00:00", "2025-04-01 11:05:00", 1.0, 5.0, V2, row_index=10),
    ]
    got = versions.corrected_trips(stored_frame(spark, rows)).collect()
    assert len(got) == 1 and got[0]._row_index == 9
    assert (got[0].old_fare_amount, got[0].new_fare_amount) == (10.0, 12.0)


def test_key_collisions_and_exact_duplicates(spark):
    rows = golden_rows() + [golden_rows()[3]]
    df = stored_frame(spark, rows)
    coll = {(r.driver_id, r.positions, r.versions) for r in versions.key_collisions(df).collect()}
    assert coll == {(1, 2, 2), (4, 2, 2)}
    dups = versions.exact_duplicate_rows(df).collect()
    assert [(d._row_index, d.copies) for d in dups] == [(4, 2)]


def test_profiles_count_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x float, s string")
    nulls = {r.column_name: r.null_count for r in profiling.null_counts(df).collect()}
    assert nulls == {"x": 2, "s": 1}
    prof = {r.column_name: r for r in profiling.schema_profile(df).collect()}
    assert prof["x"].data_type == "float" and prof["x"].non_null_count == 1 and prof["x"].row_count == 3
    empty = spark.createDataFrame([], "x float, s string")
    assert {r.null_count for r in profiling.null_counts(empty).collect()} == {0}


def test_sampled_profile_close_to_exact(spark):
    df = spark.range(0, 200_000).select(F.when(F.col("id") % 4 == 0, None).otherwise(F.col("id")).alias("v"))
    row = profiling.sampled_profile(df, fraction=0.01, seed=7).first()
    assert abs(row.null_fraction - 0.25) < 0.02
    assert abs(row.sampled_rows - 2000) < 400
    again = profiling.sampled_profile(df, fraction=0.01, seed=7).first()
    assert again.sampled_rows == row.sampled_rows


def test_approx_distinct_drivers_within_bound(spark):
    df = spark.range(0, 50_000).select(
        (F.col("id") % 997 + 1).alias("driver_id"),
        F.timestamp_seconds(F.lit(1_735_700_000) + F.col("id")).alias("pickup_datetime"),
    )
    rows = reports.approx_distinct_drivers_by_month(df).collect()
    exact = {r[0]: r[1] for r in df.withColumn("m", F.year("pickup_datetime") * 100 + F.month("pickup_datetime"))
             .groupBy("m").agg(F.count_distinct("driver_id")).collect()}
    for r in rows:
        assert abs(r.approx_drivers - exact[r.pickup_yyyymm]) <= 0.05 * exact[r.pickup_yyyymm]
        assert r.approx_drivers <= r.trips


def test_preview_rows_are_view_rows(spark):
    df = stored_frame(spark, golden_rows())
    view = sorted(map(tuple, versions.latest_view(df).collect()), key=str)
    got = sorted(map(tuple, versions.preview_latest(df, 10).collect()), key=str)
    assert got == view
    few = versions.preview_latest(df, 3).collect()
    assert len(few) == 3 and len(set(map(tuple, few))) == 3
    assert all(tuple(r) in view for r in few)


def test_preview_on_stored_folder(spark, sf001):
    from farebox.plans import stored

    preview = stored.preview_trips(spark, sf001).collect()
    view = set(map(tuple, stored.latest_per_key(spark, sf001).collect()))
    assert len(preview) == 10 and len(set(map(tuple, preview))) == 10
    assert all(tuple(r) in view for r in preview)
    plan = stored.preview_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


def test_preview_finds_trips_in_the_repeated_autumn_hour(spark, monkeypatch):
    import time

    rows = spark.sql("select 1L driver_id, timestamp_seconds(id) pickup_datetime, timestamp_seconds(0) _etl_timestamp, 'f' _source_file, id _row_index from values (1730610000L), (1730613600L) t(id)")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert versions.preview_latest(rows, 10).count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_superseded_rows_and_view_make_up_the_table(spark):
    rows = golden_rows()
    df = stored_frame(spark, rows + [rows[2], rows[2], rows[1], rows[0]])
    hidden = sorted(map(tuple, versions.superseded_rows(df).collect()), key=str)
    assert hidden == sorted([rows[2], rows[2], rows[1], rows[1], rows[0], rows[6]], key=str)
    summary = {r.pickup_yyyymm: (r.stored_rows, r.latest_rows, r.superseded_rows) for r in versions.partition_summary(df).collect()}
    assert summary == {202503: (2, 2, 0), 202504: (10, 4, 6)}
