"""Text quality by logistic regression over hashed word n-grams, trained online.

Training follows the regularised leader: each coordinate keeps the sum of its
gradients and of their squares, and its weight is the closed-form minimum of all
past losses with L1 and L2 terms, so that rare n-grams stay at exactly 0. A score
is the sparse dot product of a text's n-gram counts with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.tables import Steps, importable_on_workers, read_table
from farebox.llm.words import chunks, mix, split_words


@dataclass(frozen=True)
class Training:
    """Settings of a fit. At most about ``rows`` labelled texts are learned from."""

    rows: int = 20_000
    passes: int = 3
    bits: int = 20
    rate: float = 0.5
    smooth: float = 1.0
    l1: float = 0.5
    l2: float = 1.0


def _grams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all texts, and each text's first."""
    words = split_words(texts, punctuation=True)
    following = np.append(words.hashes[1:], np.uint64(0))
    following[words.starts[1:][words.starts[1:] > 0] - 1] = 1  # the end of a text
    pairs = np.where(following == words.hashes, np.uint64(2), words.hashes * np.uint64(3) + following)  # a word twice is one n-gram, whatever the word
    both = np.stack([words.hashes, mix(pairs)], axis=1).ravel()
    return (both >> np.uint64(64 - bits)).astype(np.int64), words.starts * 2


def _counted(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(batch.column(2)):
                grams, starts = _grams(batch.column(2).slice(first, last - first), bits)
                pairs = [np.unique(grams[starts[i] : starts[i + 1]], return_counts=True) for i in range(last - first)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first)]
                    + [pa.array([p[k].astype(np.int32).tobytes() for p in pairs], pa.binary()) for k in (0, 1)],
                    ["draw", "label", "buckets", "counts"],
                )

    return count


def _fitted(settings: Training):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (float(label), np.frombuffer(buckets, dtype=np.int32), np.frombuffer(counts, dtype=np.int32))
            for batch in batches for label, buckets, counts in zip(*(batch.column(c).to_pylist() for c in ("label", "buckets", "counts")))
        ]
        size = (1 << settings.bits) + 1  # the last one is the intercept
        leader, squares = np.zeros(size), np.zeros(size)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            z = leader[at]
            shrunk = np.where(np.abs(z) > settings.l1, z - np.sign(z) * settings.l1, 0.0)
            return -shrunk / ((settings.smooth + np.sqrt(squares[at])) / settings.rate + settings.l2)

        for _ in range(settings.passes):
            for label, buckets, counts in rows:
                at = np.append(buckets, size - 1)
                values = np.append(counts / np.sqrt(max(1, counts.sum())), 1.0)
                now = weights(at)
                gradient = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
                step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / settings.rate
                leader[at] += gradient - step * now
                squares[at] += gradient**2
        yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype(np.float32).tobytes()], pa.binary())], ["weights"])

    return fit


def fit_quality(labelled: DataFrame, settings: Training = Training()) -> np.ndarray:
    """Weights learned from ``labelled`` (key, text, label 0 or 1), in an order drawn from the key.

    Rows without a label are left out. Without any row all weights are 0.
    """
    steps = Steps(labelled.sparkSession, "quality")
    drawn = labelled.where("label is not null").select(F.xxhash64(F.lit(17), F.col("key")).alias("draw"), F.col("label").cast("int").alias("label"), "text")
    counted = steps.save(drawn.mapInArrow(_counted(settings.bits), "draw bigint, label int, buckets binary, counts binary"), "grams")
    in_order = counted.repartition(1).sortWithinPartitions("draw", "label", "buckets")
    learned = in_order.mapInArrow(_fitted(settings), "weights binary").first()
    return np.frombuffer(learned[0], dtype=np.float32) if learned else np.zeros((1 << settings.bits) + 1, dtype=np.float32)


def _scored(docs: DataFrame, weights: np.ndarray, text_column: str) -> DataFrame:
    """``row``, all columns of a document whatever their names, and its ``score``."""
    session = docs.sparkSession
    importable_on_workers(session)
    shared = session.sparkContext.broadcast(weights)
    bits = int(np.log2(len(weights) - 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            texts, scores = batch.column(0), []
            for first, last in chunks(texts):
                grams, starts = _grams(texts.slice(first, last - first), bits)
                sums = np.concatenate([[0.0], np.cumsum(learned[grams], dtype=np.float64)])
                total = (sums[starts[1:]] - sums[starts[:-1]]) / np.sqrt(np.maximum(1, np.diff(starts)))
                scores.append(1 / (1 + np.exp(-(total + learned[-1]))))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["row", "score"])

    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    plain = docs.select(quoted(text_column).alias("text"), F.struct(*map(quoted, docs.columns)).alias("row"))
    return plain.mapInArrow(score, T.StructType([plain.schema["row"], T.StructField("score", T.DoubleType())]))


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely label 1 is; it replaces a column of that name.

    Null and empty texts get the intercept's score, and an empty table gives no rows.
    """
    others = [F.col("row")[name].alias(name) for name in docs.columns if name != "score"]
    return _scored(docs, weights, text_column).select(*others, "score")


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_weights(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> np.ndarray:
    """Learn ``labels.quality`` from the texts of documents that aren't held out.

    With more than ``settings.rows`` labels a hash of doc_id picks about that many.
    """
    usable = labels.where("quality is not null").where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("label"))
    share = min(1.0, settings.rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return fit_quality(docs.select(F.col("doc_id").alias("key"), "text").join(F.broadcast(chosen.withColumnRenamed("doc_id", "key")), "key"), settings)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality; rows with a score of at least 0.3 are predicted to be good.

    Returns doc_id, held_out, score and predicted. A null id counts as not held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_weights(docs, read_table(spark, folder, "labels")))
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text isn't predicted to be of low quality, with their columns, whatever their names.

    Each row is judged by its text alone, so null and repeated ids don't matter; null and empty texts share one score.
    """
    scored = _scored(docs, quality_weights(docs, read_table(spark, folder, "labels")), "text")
    return scored.where("score >= 0.3").select(*[F.col("row")[name].alias(name) for name in docs.columns])
