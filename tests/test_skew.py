"""Version operators and load checks when one key holds a third of all rows.

Rows are made up for the test; the answers are computed again in plain
Python from the same rows.
"""

import collections
import datetime as dt

from farebox.operators import quality, reports, versions
from tests.rows import stored_frame, stored_row

HOT = (7, "2025-04-01 08:00:00")


def _rows():
    rows = []
    for i in range(600):
        # Rows tied on version and position are copies, as the table promises.
        day, pos = i % 20, i % 50
        etl = f"2025-05-{1 + day:02d} 00:00:00"
        value = float(day * 100 + pos)
        rows.append(stored_row(HOT[0], HOT[1], "2025-04-01 08:30:00", value, value, etl, row_index=pos))
    for i in range(1200):
        pick = (dt.datetime(2025, 4, 2) + dt.timedelta(minutes=i)).isoformat(sep=" ")
        drop = (dt.datetime(2025, 4, 2, 0, 20) + dt.timedelta(minutes=i)).isoformat(sep=" ")
        rows.append(stored_row(1 + i % 9, pick, drop, 2.0, 5.0, "2025-05-01 00:00:00", row_index=1000 + i))
    return rows


def _brute_view(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        version = (r[23], r[24], r[25])
        if key not in best or version > best[key][0]:
            best[key] = (version, r)
    return sorted((v[1] for v in best.values()), key=str)


def test_view_and_superseded_with_a_hot_key(spark):
    rows = _rows()
    df = stored_frame(spark, rows).repartition(8)
    view = sorted(map(tuple, versions.latest_view(df).collect()), key=str)
    assert view == _brute_view(rows)
    sup = versions.superseded_rows(df).collect()
    assert len(sup) == len(rows) - len(view)
    left = collections.Counter(rows)
    left.subtract(collections.Counter(view))
    assert collections.Counter(map(tuple, sup)) == +left


def test_reports_with_a_hot_key(spark):
    rows = _rows()
    df = stored_frame(spark, rows).repartition(8)
    totals = {r.driver_id: r.trip_count for r in reports.driver_totals(versions.latest_view(df)).collect()}
    want = collections.Counter(r[0] for r in _brute_view(rows))
    assert totals == dict(want)
    coll = versions.key_collisions(df).collect()
    assert [(c.driver_id, c.positions, c.versions) for c in coll] == [(7, 50, 600)]


def test_load_conflicts_with_a_hot_key(spark):
    hot = dt.datetime(2025, 4, 1, 8, 0)
    clean = []
    for i in range(900):
        # One key holds a third of the clean rows, split over both files.
        source = f"yellow_tripdata_2025-0{4 + i % 2}.parquet"
        if i % 3 == 0:
            clean.append((source, 7, hot))
        else:
            clean.append((source, 1 + i % 5, hot + dt.timedelta(minutes=i)))
    stored = [(7, hot)] + [(1 + i % 5, hot + dt.timedelta(minutes=i)) for i in range(0, 900, 4)]
    clean_df = spark.createDataFrame(clean, "source_file string, driver_id long, pickup_datetime timestamp")
    stored_df = spark.createDataFrame(stored, "driver_id long, pickup_datetime timestamp")
    got = {
        r.source_file: (r.clean_rows, r.conflicting_rows, r.inner_conflicts)
        for r in quality.load_conflicts(clean_df.repartition(8), stored_df.repartition(4)).collect()
    }
    copies = collections.Counter((d, p) for _, d, p in clean)
    stored_keys = set(stored)
    want = {}
    for source, d, p in clean:
        rows, conflicting, inner = want.get(source, (0, 0, 0))
        want[source] = (rows + 1, conflicting + ((d, p) in stored_keys), inner + (copies[(d, p)] > 1))
    assert got == want
