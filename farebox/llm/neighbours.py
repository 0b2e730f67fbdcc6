"""Approximate nearest neighbours through a few random projections.

Projecting a difference of vectors on normally distributed directions gives its
squared length times a chi-square variable. A vector that is near stays near in most
projections, so vectors are visited in the order of their projected distance, and the search stops
when the chi-square distribution says that a vector farther out is hardly
ever nearer than those found.

The projections are indexed by a kd-tree. Its upper part, split by a bounded sample, deals
the vectors out to cells, each a file in the shared working folder; its lower
part, within a cell, ends in leaves of about ``LEAF_ROWS`` vectors. A task takes a
block of queries that lie close together and reads only cells that one of them still needs.

Nearness is the inner product. With one more component, which brings all vectors
to the length of the longest, it orders them as the Euclidean distance does.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.files import NewFile, open_file
from farebox.llm.tables import Steps, read_table

#: Directions that vectors are projected on; even, as ``chi_square`` needs.
PROJECTIONS = 8

#: A search stops where a nearer vector would lie inside with this probability.
CONFIDENCE = 0.95

#: Vectors that the upper tree is fitted to, those with the smallest hashes; all vectors are indexed.
SAMPLE_ROWS = 20_000

CELL_BYTES = 8_000_000
LEAF_ROWS = 128
QUERY_BLOCK = 512


def chi_square(x: float, freedom: int) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    terms = [1.0]
    for i in range(1, freedom // 2):
        terms.append(terms[-1] * x / 2 / i)
    return 1 - math.exp(-x / 2) * sum(terms)


def stop_ratio(confidence: float, freedom: int) -> float:
    """The ratio of squared projected to squared true distance that is exceeded in ``1 - confidence`` of all cases."""
    low, high = 0.0, 1_000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < confidence else (low, middle)
    return high


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass(frozen=True)
class Projection:
    """Vectors of up to ``width`` components and at most ``longest`` long, in ``PROJECTIONS`` directions."""

    width: int
    longest: float

    def directions(self) -> np.ndarray:
        return np.random.default_rng(20240607).standard_normal((self.width + 1, PROJECTIONS))

    def of_rows(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest]) @ self.directions()

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return self.longest * queries / np.linalg.norm(queries, axis=1)[:, None] @ self.directions()[:-1]


def split(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Splits of a kd-tree in breadth-first order: the widest dimension of each part, and its median there."""
    parts, splits = [points], []
    for _ in range(depth):
        halves = []
        for part in parts:
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            splits.append((axis, value))
            right = part[:, axis] > value
            halves += [part[~right], part[right]]
        parts = halves
    return splits


def cell_of(points: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of the split tree that each point falls in."""
    at = np.zeros(len(points), dtype=np.int64)
    if splits:
        axes, values = np.array([s[0] for s in splits]), np.array([s[1] for s in splits])
        for _ in range((len(splits) + 1).bit_length() - 1):
            at = 2 * at + 1 + (points[np.arange(len(points)), axes[at]] > values[at])
    return at - len(splits)


def gap(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point (rows) to each box (columns)."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - p, p - high[:, axis]), 0) ** 2
    return total


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    leaves, parts = [], [np.arange(len(points))]
    while parts:
        part = parts.pop()
        if len(part) <= LEAF_ROWS:
            leaves.append(part)
            continue
        part = part[np.argpartition(points[part, int(np.ptp(points[part], axis=0).argmax())], len(part) // 2)]
        parts += [part[: len(part) // 2], part[len(part) // 2 :]]
    return leaves


class Found:
    """The ``k`` nearest vectors of each query so far, best first; a score of minus infinity stands for none yet."""

    def __init__(self, own: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries = own, queries
        self.scores = np.full((len(own), k), -np.inf)
        self.ids = np.full((len(own), k), -1)

    def offer(self, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score ``vectors[i]`` for ``query[i]`` and keep it if it is among the best; ties go to the smaller id."""
        k = self.ids.shape[1]
        other = ids != self.own[query]
        query, ids = query[other], ids[other]
        scores = (self.queries[query] * vectors[other]).sum(axis=1)
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, k), query])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[place < k]
        self.scores[touched], self.ids[touched] = scores[best].reshape(-1, k), ids[best].reshape(-1, k)


def _search_cell(found: Found, points: np.ndarray, asked: np.ndarray, within: np.ndarray, cell: dict[str, np.ndarray], limit) -> None:
    """Visit the cell's leaves, for each query of ``asked`` from the nearest outwards, until its limit."""
    away = gap(points[asked], cell["low"], cell["high"])
    turn = away.argsort(axis=1).argsort(axis=1)
    first = 0
    while first < turn.shape[1]:
        # One leaf, then two, four, ...: limits are tight after the first few.
        now = (turn >= first) & (turn < 2 * first + 1) & (away < limit(found, asked)[:, None])
        if not now.any():
            break
        hits = []
        for leaf in np.flatnonzero(now.any(axis=0)):
            rows = slice(cell["bounds"][leaf], cell["bounds"][leaf + 1])
            query = asked[now[:, leaf]]
            scores = found.queries[query] @ cell["vectors"][rows].T
            worst = found.scores[query, -1]
            # Matrix products round differently, so near ties are looked at again.
            who, which = np.nonzero(scores >= (worst - 1e-9 * within[query])[:, None])
            hits.append(np.stack([query[who], which + rows.start]))
        query, at = np.concatenate(hits, axis=1)
        found.offer(query, cell["ids"][at], cell["vectors"][at])
        first = 2 * first + 1


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null, empty nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _index(vectors: DataFrame, shape: Projection, rows: int, steps: Steps) -> tuple[list[dict], list[tuple[int, float]]]:
    """Write all vectors to cell files; returns the cells (path and projected bounds) and the splits between them."""
    depth = max(0, math.ceil(math.log2(rows * shape.width * 8 / CELL_BYTES)))
    sample = vectors.orderBy(F.xxhash64("vector", "id")).limit(SAMPLE_ROWS).select("vector").toArrow() if depth else None
    splits = split(shape.of_rows(matrix(sample["vector"].combine_chunks(), shape.width)), depth) if depth else []
    folder = steps.path("cells")

    def write(cell: pa.Table) -> pa.Table:
        vectors = matrix(cell["vector"].combine_chunks(), shape.width)
        points = shape.of_rows(vectors)
        leaves = _leaves(points)
        order = np.concatenate(leaves)
        low, high = (np.stack([edge(points[leaf], axis=0) for leaf in leaves]) for edge in (np.min, np.max))
        data = io.BytesIO()
        np.savez(data, vectors=vectors[order], ids=cell["id"].to_numpy()[order], bounds=np.cumsum([0, *map(len, leaves)]), low=low, high=high)
        path = f"{folder}/{cell['cell'][0].as_py()}.npz"
        file = NewFile(path)
        file.write(data.getvalue())
        file.finish()
        return pa.Table.from_pylist([{"path": path, "low": low.min(axis=0).tolist(), "high": high.max(axis=0).tolist()}])

    cells = _with_cell(vectors, shape.of_rows, shape.width, splits).groupBy("cell").applyInArrow(write, "path string, low array<double>, high array<double>")
    return [row.asDict() for row in steps.save(cells, "index").collect()], splits


def _with_cell(vectors: DataFrame, project, width: int, splits: list[tuple[int, float]]) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(cell_of(project(matrix(batch.column("vector"), width)), splits)))

    return vectors.mapInArrow(assign, "id bigint, vector array<double>, cell bigint")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, or nearly so.

    Both tables have vec_id and embedding (an array of floats or doubles). Returns
    query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id. Vectors with the query's own id are left
    out, and a query has fewer rows if there are fewer candidates. Vectors that are null, empty or zero
    or have null or non-finite components, and rows without an id, take no part; shorter vectors count as
    filled up with zeros. Rows repeated with their id count once.
    """
    steps = Steps(vectors.sparkSession, "neighbours")

    def cleaned(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))

    # Of equal vectors only those with the smallest ids can be among the k nearest of any query.
    same = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    kept = steps.save(cleaned(vectors).withColumn("same", same).where(F.col("same") <= k + 1).drop("same").dropDuplicates(), "vectors")
    length = lambda vector: F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    rows, longest, width = kept.agg(F.count("*"), F.max(length(F.col("vector"))), F.max(F.size("vector"))).first()
    asked = cleaned(queries).dropDuplicates()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], result)
    width = max(width, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    shape = Projection(width, longest)
    cells, splits = _index(kept, shape, rows, steps)
    low, high = np.array([c["low"] for c in cells]), np.array([c["high"] for c in cells])
    paths = [c["path"] for c in cells]
    ratio = stop_ratio(CONFIDENCE, PROJECTIONS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), QUERY_BLOCK):
                part = batch.slice(first, QUERY_BLOCK)
                own, block = part.column("id").to_numpy(), matrix(part.column("vector"), width)
                size = np.linalg.norm(block, axis=1) * longest
                found, points = Found(own, block, k), shape.of_queries(block)

                def limit(found: Found, asked: np.ndarray) -> np.ndarray:
                    """Squared projected distance beyond which the search of each query stops."""
                    return ratio * 2 * longest**2 * np.maximum(1 - found.scores[asked, -1] / size[asked], 1e-12)

                away = gap(points, low, high)
                for cell in np.argsort(away.mean(axis=0)):
                    asked = np.flatnonzero(away[:, cell] < limit(found, np.arange(len(own))))
                    if len(asked):
                        with open_file(paths[cell]) as file, np.load(io.BytesIO(file.read())) as arrays:
                            _search_cell(found, points, asked, size, dict(arrays), limit)
                some = np.isfinite(found.scores)
                query, rank = np.nonzero(some)
                yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array((rank + 1).astype(np.int32)), pa.array(found.ids[some]), pa.array(found.scores[some])], ["query_id", "rank", "vec_id", "score"])

    placed = steps.save(_with_cell(asked, shape.of_queries, width, splits), "queries")
    blocks = max(1, -(-placed.count() // QUERY_BLOCK))
    return placed.repartitionByRange(blocks, "cell", "id").sortWithinPartitions("cell", "id").select("id", "vector").mapInArrow(search, result)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of the folder's ``embeddings`` for every twentieth of them (by vec_id)."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
