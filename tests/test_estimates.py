"""Estimating jobs against exact answers on the stored tables of sf0.1 (over 100,000 rows) and sf0.01."""

import collections
import math
import os

import numpy as np

from pyspark.sql import functions as F

from farebox.functions import is_missing
from farebox.functions import miles_to_km
from farebox.plans import stored
from farebox.sources.folder import TableFolder
from farebox.sources.trip_table import session_settings


def test_sampled_profile_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = TableFolder(spark, data_dir).stored()
    total = rows.count()
    assert total >= 100_000
    exact = rows.agg(
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f.name) for f in rows.schema.fields]
    ).first().asDict()
    sample = stored.sampled_profile(spark, data_dir).collect()
    assert {r.column_name for r in sample} == set(exact)
    assert len({r.sampled_rows for r in sample}) == 1
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000000"}):
        assert sorted(stored.sampled_profile(spark, data_dir).collect()) == sorted(sample)
    assert abs(sample[0].sampled_rows - 0.01 * total) <= 0.2 * 0.01 * total
    n = sample[0].sampled_rows
    for r in sample:
        share = exact[r.column_name] / total
        # A share estimated from n independent draws has standard error sqrt(p(1-p)/n);
        # four of them bound a correct sampler's deviation with near certainty.
        bound = 4 * math.sqrt(max(share * (1 - share), 1 / n) / n)
        assert abs(r.null_fraction - share) <= bound, (r, share, bound)


def test_approx_drivers_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    approx = {r.pickup_yyyymm: r for r in stored.approx_distinct_drivers_by_month(spark, data_dir).collect()}
    view = stored.latest_per_key(spark, data_dir).withColumn(
        "m", (F.year("pickup_datetime") * 100 + F.month("pickup_datetime")).cast("int")
    )
    exact = {r.m: r for r in view.groupBy("m").agg(F.count_distinct("driver_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for month, r in approx.items():
        assert r.trips == exact[month].n
        assert abs(r.approx_drivers - exact[month].d) <= 0.05 * exact[month].d
        assert r.approx_drivers <= r.trips


def test_fare_percentiles_within_rank_error(spark, sf001):
    result = stored.fare_percentiles_by_month(spark, sf001).collect()
    view = stored.latest_per_key(spark, sf001).select(
        "cab_type",
        (F.year("pickup_datetime") * 100 + F.month("pickup_datetime")).cast("int").alias("m"),
        F.col("fare_amount").cast("double").alias("fare"),
        miles_to_km(F.col("trip_distance")).alias("km"),
    )
    values = collections.defaultdict(lambda: ([], []))
    trips = collections.Counter()
    for r in view.toLocalIterator():
        key = (r.cab_type, r.m)
        trips[key] += 1
        for column, v in zip(values[key], (r.fare, r.km)):
            if v is not None and not math.isnan(v):
                column.append(v)
    assert {(r.cab_type, r.pickup_yyyymm) for r in result} == set(trips)
    for r in result:
        key = (r.cab_type, r.pickup_yyyymm)
        assert r.trips == trips[key]
        for column, prefix in zip(values[key], ("fare", "distance_km")):
            exact = np.sort(np.array(column))
            n = len(exact)
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                got = r[f"{prefix}_{name}"]
                if n == 0:
                    assert got is None
                    continue
                below = np.searchsorted(exact, got, side="left")
                upto = np.searchsorted(exact, got, side="right")
                slack = n / 10_000 + 1
                assert below - slack <= q * n <= upto + slack, (key, prefix, name, got)
