"""Column functions on small hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions import (
    checked_small_code,
    checked_unsigned_id,
    clean_name,
    driver_id_from_row,
    minutes_between,
    parse_strict_timestamp,
    snake_case,
    to_millis,
    year_month_key,
)
from farebox.functions.casts import float_measure, is_missing


def test_snake_case_rule():
    assert snake_case("VendorID") == "vendor_id"
    assert snake_case("RatecodeID") == "ratecode_id"
    assert snake_case("Airport_fee") == "airport_fee"
    assert snake_case("PULocationID") == "pulocation_id"
    assert snake_case("trip_distance") == "trip_distance"


def test_clean_name_aliases():
    assert clean_name("PULocationID") == "pu_location_id"
    assert clean_name("DOLocationID") == "do_location_id"
    assert clean_name("lpep_pickup_datetime") == "pickup_datetime"
    assert clean_name("tpep_dropoff_datetime") == "dropoff_datetime"
    assert clean_name("source_row") == "source_row"


def test_minutes_between_counts_boundaries(spark):
    rows = [
        ("2025-04-01 10:00:59", "2025-04-01 10:01:01", 1),
        ("2025-04-01 10:00:05", "2025-04-01 10:00:50", 0),
        ("2025-04-03 09:00:00", "2025-04-03 08:58:00", -2),
        ("2025-03-31 23:50:00", "2025-04-01 00:10:00", 20),
        ("2025-04-01 00:00:00", "2025-04-03 00:00:00", 2880),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want long")
    got = df.select(
        minutes_between(F.col("a").cast("timestamp"), F.col("b").cast("timestamp")).alias("m"), "want"
    ).collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_year_month_key_and_millis(spark):
    df = spark.createDataFrame([("2008-12-31 23:59:59.123999",)], "t string").select(
        F.col("t").cast("timestamp").alias("t")
    )
    row = df.select(year_month_key(F.col("t")).alias("k"), to_millis(F.col("t")).alias("ms")).first()
    assert row.k == 200812
    assert row.ms == dt.datetime(2008, 12, 31, 23, 59, 59, 123000)


def test_strict_text_times(spark):
    texts = [
        "2025-04-01 10:00:00",
        "2025-04-01 10:00:00.250",
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        " 2025-04-01 10:00:00",
        "2025-04-01 10:00:00 ",
        "01/12/2025 07:45",
        "NaT",
        "",
        "not recorded",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_strict_timestamp(F.col("s")).alias("t")).collect()]
    assert got[0] == dt.datetime(2025, 4, 1, 10, 0, 0)
    assert got[1] == dt.datetime(2025, 4, 1, 10, 0, 0, 250000)
    assert got[2:] == [None] * (len(texts) - 2)


def test_driver_id_range_and_repeatability(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "source_row")
    one = df.repartition(7).select("source_row", driver_id_from_row(F.col("source_row")).alias("d"))
    two = df.repartition(3).select("source_row", driver_id_from_row(F.col("source_row")).alias("d"))
    a = dict((r.source_row, r.d) for r in one.collect())
    b = dict((r.source_row, r.d) for r in two.collect())
    assert a == b
    assert min(a.values()) >= 1 and max(a.values()) <= 1000
    assert len(set(a.values())) > 900


def test_checked_id_cast(spark):
    ok = spark.createDataFrame([(4294967295.0,), (0.0,), (None,), (float("nan"),)], "v double")
    got = [r.v for r in ok.select(checked_unsigned_id(F.col("v"), ok.schema["v"].dataType, "x").alias("v")).collect()]
    assert got == [4294967295, 0, None, None]
    for bad in (4294967296.0, -1.0, 1.5):
        df = spark.createDataFrame([(bad,)], "v double")
        with pytest.raises(Exception):
            df.select(checked_unsigned_id(F.col("v"), df.schema["v"].dataType, "x")).collect()


def test_checked_small_code_cast(spark):
    df = spark.createDataFrame([(2.0,), (200.0,), (float("nan"),), (None,)], "v double")
    got = [r.v for r in df.select(checked_small_code(F.col("v"), df.schema["v"].dataType, "c").alias("v")).collect()]
    assert got == [2, 200, None, None]
    for bad in (1.5, 256.0, -3.0):
        one = spark.createDataFrame([(bad,)], "v double")
        with pytest.raises(Exception):
            one.select(checked_small_code(F.col("v"), one.schema["v"].dataType, "c")).collect()


def test_float_measure_and_missing(spark):
    df = spark.createDataFrame([(0.1,), (float("nan"),), (None,)], "v double")
    got = [r.v for r in df.select(float_measure(F.col("v"), df.schema["v"].dataType).alias("v")).collect()]
    assert got[0] == pytest.approx(0.1, rel=1e-7) and got[1] is None and got[2] is None
    fl = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v float")
    assert fl.where(is_missing(F.col("v"), fl.schema["v"].dataType)).count() == 2

