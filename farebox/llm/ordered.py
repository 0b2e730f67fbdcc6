"""Dealing rows out in ranges of a key, to work through a table in order without one long task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import Steps

#: Rows that a range holds on average.
RANGE_ROWS = 4_000


def in_ranges(rows: DataFrame, key: str, range_rows: int = RANGE_ROWS) -> tuple[DataFrame, int]:
    """``rows`` with ``range_no``, which rises with ``key``, and the number of ranges.

    The bounds are quantiles of the key, so ranges are of similar size for any
    distribution of distinct keys; rows with equal keys share a range. A null
    key goes to the first range.
    """
    ranges = max(1, -(-rows.count() // range_rows))
    asked = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(rows.approxQuantile(key, asked, 0.1 / ranges)) if asked else np.zeros(0)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        found = np.searchsorted(bounds, keys.to_numpy(dtype="float64", na_value=-np.inf), side="right")
        return pd.Series(found.astype("int32"))

    return rows.withColumn("range_no", range_of(F.col(key))), len(bounds) + 1


def numbered(rows: DataFrame, group: str, order: list[str], steps: Steps) -> DataFrame:
    """``rows`` with ``position``, from 0 in ``order`` within each group, and the group's ``size``.

    Rows are saved in ranges of group and order. Only the number of rows that a
    range has of each group is counted up, so a group may be of any size.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The id is the range's number in the upper bits and the row's place in the range in the lower 33.
    saved = steps.save(ranged.withColumn("place", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("place", 33).alias("part")
    runs = saved.groupBy(group, part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    everything = Window.partitionBy(group)
    before = F.sum("rows").over(everything.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(group, "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(everything).alias("size"))
    return saved.withColumn("part", part).join(shifts, [group, "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift")
