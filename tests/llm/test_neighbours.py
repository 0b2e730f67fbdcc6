"""Approximate neighbours against all inner products."""

import math

import numpy as np
import pytest

from farebox.llm import neighbours
from farebox.llm.neighbours import chi_square, nearest, stop_ratio

VECTORS = "vec_id bigint, embedding array<float>, cell string"


def rows_of(vectors):
    return [(i, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("cell_bytes", [neighbours.CELL_BYTES, 60_000])
def test_most_neighbours_are_found(spark, monkeypatch, cell_bytes):
    monkeypatch.setattr(neighbours, "CELL_BYTES", cell_bytes)
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(30, 16)) * 3
    # Lengths differ, so that the inner product isn't the angle; the last 300 are one vector.
    vectors = (middles[draw.integers(0, 30, 3000)] + draw.normal(size=(3000, 16))).astype(np.float32)
    vectors[-300:] = vectors[0]
    table = spark.createDataFrame(rows_of(vectors), VECTORS)
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11)) and query not in [r[1] for r in rows]
        assert [r[2] for r in rows] == pytest.approx(exact[query, [r[1] for r in rows]].tolist(), rel=1e-12)
        assert [(-r[2], r[1]) for r in rows] == sorted((-r[2], r[1]) for r in rows)
        best = sorted((i for i in range(3000) if i != query), key=lambda i: (-round(exact[query, i], 9), i))[:10]
        hits += len({r[1] for r in rows} & set(best))
    assert hits >= 0.95 * 10 * len(found)


def test_vectors_without_a_direction_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [(i, v, "x") for i, v in enumerate(odd)] + [(10, [1.0, 0.0], "x"), (10, [1.0, 0.0], "again"), (11, [2.0, 5.0], "x"), (12, [3.0], "shorter"), (None, [9.0, 9.0], "x")]
    table = spark.createDataFrame(rows, VECTORS)
    found = sorted(tuple(r) for r in nearest(table, table, 5).collect())
    assert found == [(10, 1, 12, 3.0), (10, 2, 11, 2.0), (11, 1, 12, 6.0), (11, 2, 10, 2.0), (12, 1, 11, 6.0), (12, 2, 10, 3.0)]
    assert nearest(table.limit(0), table).collect() == [] and nearest(table, table.limit(0)).collect() == []
    assert nearest(table.where("vec_id = 10"), table.where("vec_id = 10")).collect() == []


def test_stopping_ratio_is_a_chi_square_quantile():
    draws = (np.random.default_rng(1).standard_normal((100_000, 8)) ** 2).sum(axis=1)
    assert np.mean(draws < stop_ratio(0.95, 8)) == pytest.approx(0.95, abs=0.005)
    assert chi_square(7.344, 8) == pytest.approx(0.5, abs=0.001)
