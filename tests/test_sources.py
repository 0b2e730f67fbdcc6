"""Reading monthly raw files from a folder, with lineage from file metadata.

Every trip value below is made up for the tests.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farebox.operators import cleaning, loads
from farebox.sources.raw import list_monthly_files, read_monthly_files
from farebox.sources.workspace import Workspace

def _write_month(folder, month, n):
    """One raw monthly file under its published name, as a publisher ships it."""
    os.makedirs(folder, exist_ok=True)
    start = dt.datetime(2025, 4, 1, 8)
    table = pa.table(
        {
            "VendorID": pa.array([1] * n, pa.int32()),
            "tpep_pickup_datetime": pa.array([start + dt.timedelta(minutes=i) for i in range(n)], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([start + dt.timedelta(hours=1)] * n, pa.timestamp("us")),
            "fare_amount": pa.array([5.0 + i for i in range(n)], pa.float64()),
        }
    )
    path = f"{folder}/yellow_tripdata_{month}.parquet"
    pq.write_table(table, path)
    return path


def _local(path):
    return path.removeprefix("file:")


def test_monthly_files_carry_file_name_and_position(spark):
    folder = _local(Workspace.create(spark, "monthly").path("raw"))
    _write_month(folder, "2025-03", 3)
    _write_month(folder, "2025-04", 4)
    raw = read_monthly_files(spark, folder, "yellow", ["2025-03", "2025-04"])
    clean = cleaning.prepare_trips(raw).collect()
    by_file = {}
    for r in clean:
        by_file.setdefault((r.source_file, r.cab_type, r.source_month), []).append((r.source_row, r.fare_amount))
    assert by_file == {
        ("yellow_tripdata_2025-03.parquet", "yellow", "2025-03"): [(0, 5.0), (1, 6.0), (2, 7.0)],
        ("yellow_tripdata_2025-04.parquet", "yellow", "2025-04"): [(0, 5.0), (1, 6.0), (2, 7.0), (3, 8.0)],
    }
    assert read_monthly_files(spark, folder, "yellow", []) is None
    with pytest.raises(Exception):
        read_monthly_files(spark, folder, "yellow", ["2025-05"]).collect()


def test_listing_reads_names_not_contents(spark):
    folder = _local(Workspace.create(spark, "listing").path("raw"))
    _write_month(folder, "2025-03", 2)
    listing = list_monthly_files(spark, folder)
    plan = listing._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]
    rows = listing.collect()
    assert [(r.file_name, r.cab_type, r.data_month) for r in rows] == [
        ("yellow_tripdata_2025-03.parquet", "yellow", "2025-03")
    ]
    assert rows[0].size_bytes > 0


def test_due_files_skip_successful_loads(spark):
    catalog = spark.createDataFrame(
        [("a", "yellow", "2025-03"), ("b", "yellow", "2025-04"), ("c", "green", "2025-04")],
        "file_name string, cab_type string, data_month string",
    )
    log = spark.createDataFrame(
        [(1, "a", dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 1, 1), "success", None),
         (2, "b", dt.datetime(2025, 5, 1), None, "running", None)],
        "load_id long, file_name string, started_at timestamp, finished_at timestamp, status string, "
        "error_message string",
    )
    present = spark.createDataFrame([("a",), ("b",), ("b",)], "source_file string")
    assert sorted(r.file_name for r in loads.due_files(catalog, log, present).collect()) == ["b"]


def test_latency_of_a_republished_file_waits_for_its_reload(spark):
    day = lambda d, h=0: dt.datetime(2025, 4, d, h)
    files = [("again", "yellow", "2025-03", 1, day(5)), ("never", "yellow", "2025-02", 1, day(5)), ("once", "green", "2025-03", 1, day(1))]
    catalog = spark.createDataFrame(files, "file_name string, cab_type string, data_month string, size_bytes long, published_at timestamp")
    attempts = [(1, "again", day(2), day(2, 1), "success", None), (2, "again", day(6), day(6, 2), "success", None), (3, "never", day(2), day(2, 1), "success", None), (4, "once", day(1, 1), day(1, 3), "success", None)]
    log = spark.createDataFrame(attempts, "load_id long, file_name string, started_at timestamp, finished_at timestamp, status string, error_message string")
    assert {r.file_name: r.hours_to_load for r in loads.load_latency(catalog, log).collect()} == {"again": 26.0, "never": None, "once": 3.0}
