"""Fare estimates on made-up trips and on the stored table."""

import os
import statistics

from pyspark.sql import functions as F

from farebox.operators import fares, versions
from farebox.plans import stored
from tests.rows import V1, stored_frame, stored_row


def test_estimates_fall_back_to_wider_groups(spark):
    trip = lambda i, miles, fare, minutes=10: stored_row(i, "2025-04-01 10:00:00", f"2025-04-01 10:{minutes}:00", miles, fare, V1, row_index=i)
    past = [trip(i, 1.0, 10.0) for i in range(6)] + [trip(i, 1.0, 30.0, 50) for i in range(10, 16)] + [trip(i, 5.0, 40.0) for i in range(20, 22)] + [trip(30, 1.0, float("nan"))]
    learned = fares.learn_fares(stored_frame(spark, past))
    new = [trip(1, 1.1, None), trip(2, 1.0, 99.0, 50), trip(3, 1.0, float("nan"), 30), trip(4, 5.0, 1.0), trip(5, float("nan"), 1.0), trip(6, None, 1.0), trip(7, 1e30, 1.0)]
    found = {r.driver_id: r.estimated_fare for r in fares.estimate_fares(stored_frame(spark, new), learned).collect()}
    assert found == {1: 10.0, 2: 30.0, 3: 10.0, 4: 30.0, 5: 30.0, 6: 30.0, 7: 30.0}
    nothing = fares.learn_fares(stored_frame(spark, []))
    assert {r.estimated_fare for r in fares.estimate_fares(stored_frame(spark, new), nothing).collect()} == {0.0}


def test_estimates_are_near_the_fares(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = stored.fare_estimates(spark, folder).collect()
    view = versions.latest_view(stored.latest_per_key(spark, folder))
    later = F.col("pickup_datetime") >= "2024-09-01"
    assert len(found) == view.where(later).count()
    usual = statistics.median(r[0] for r in view.where(~later).select("fare_amount").collect())
    error = lambda guess: statistics.median(abs(guess(r) - r.fare_amount) for r in found)
    assert error(lambda r: r.estimated_fare) < error(lambda r: usual) / 4
