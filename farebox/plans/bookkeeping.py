"""Jobs over the file catalog and the load log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import loads
from farebox.session import prepare_session
from farebox.sources.folder import TableFolder


def _folder(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(prepare_session(spark), data_dir)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published files that still need loading, with the reason, so failed or cut-off runs are resumed."""
    f = _folder(spark, data_dir)
    return loads.pending_files(f.catalog(), f.load_log())


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published file: attempts, successes, failures, last status and last success."""
    f = _folder(spark, data_dir)
    return loads.file_load_status(f.catalog(), f.load_log())


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged attempt: stored rows of its file versioned within its run, and whether that looks wrong."""
    f = _folder(spark, data_dir)
    return loads.load_reconciliation(f.load_log(), f.stored())


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published file: publication time, first successful load, hours between."""
    f = _folder(spark, data_dir)
    return loads.load_latency(f.catalog(), f.load_log())
