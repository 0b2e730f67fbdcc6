"""The command-line runner."""

from farebox.__main__ import available_jobs, main
from farebox.sources.workspace import Workspace


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "driver_totals" in listed and "pending_files" in listed and "prepare_trips" in listed


def test_runs_a_job_into_parquet(spark, sf0001):
    out = Workspace.create(spark, "cli").path("driver_totals")
    assert main(["driver_totals", sf0001, out]) == 0
    written = spark.read.parquet(out)
    expected = available_jobs()["driver_totals"](spark, sf0001)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
