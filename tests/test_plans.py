"""Physical plans: what a scan reads, where limits and filters apply, no Python."""

from pyspark.sql import functions as F

from farebox.operators import versions
from farebox.plans import raw, stored


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_view_limits_before_the_shuffle(spark, sf001):
    plan = _plan(stored.driver_totals(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_scans_only_needed_columns(spark, sf001):
    df = stored.driver_totals(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "fare_amount" in read and "trip_distance" in read
    assert "cab_type" not in read and "tip_amount" not in read


def test_file_filter_reaches_the_raw_scan(spark, sf001):
    from farebox.sources.folder import TableFolder
    from farebox.sources.raw import select_files

    folder = TableFolder(spark, sf001)
    df = select_files(folder.raw("green_trips"), ["green_tripdata_2025-01.parquet"])
    pushed = _plan(df).split("PushedFilters: ")[1].split("]")[0]
    assert "source_file" in pushed


def test_month_filter_passes_the_view(spark, sf001):
    base = versions.with_month(stored._stored(spark, sf001))
    view = versions.latest_view(base).where(F.col("pickup_yyyymm") == 202407)
    optimized = view._jdf.queryExecution().optimizedPlan().toString()
    window_at = optimized.index("Window")
    assert "202407" in optimized[window_at:]


def test_no_python_in_batch_jobs(spark, sf001):
    for job in (stored.driver_utilization, stored.superseded_rows, raw.prepare_trips, raw.data_quality_counts):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan



def test_month_filter_prunes_partitions_of_the_table(spark):
    import uuid

    from farebox.plans import load
    from farebox.sources.trip_table import TripTable, create_database
    from farebox.sources.workspace import Workspace
    from tests.test_tables import T1, catalog, green, yellow

    ws = Workspace.create(spark, "pruning")
    db = create_database(spark, f"farebox_prune_{uuid.uuid4().hex[:8]}", ws.path("warehouse"))
    table = TripTable.create(spark, f"{db}.trips")
    raws = {"yellow_trips": yellow(spark), "green_trips": green(spark)}
    load.load_months(table, raws, catalog(spark), ["yellow", "green"], ["2025-03", "2025-04"], T1)
    view = versions.latest_view(table.rows()).where(F.col("pickup_yyyymm") == 202503)
    plan = _plan(view)
    assert "PartitionFilters: [isnotnull(pickup_yyyymm" in plan and "= 202503" in plan
    assert view.count() == 41
