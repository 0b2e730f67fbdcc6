"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["yellow_trips", "green_trips", "trip_store", "file_catalog", "load_log"]


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalize(rows, digits=4):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_rows, duck_rows, digits=4, rel=1e-9):
    left = normalize([tuple(r) for r in spark_rows], digits)
    right = normalize(duck_rows, digits)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** (-digits + 1)), (a, b)
            else:
                assert x == y, (a, b)
