"""Document fingerprints from the middle of the vocabulary.

Only terms within a band of inverse document frequency count: rarer ones are
mostly typos and names, more frequent ones say little. A fingerprint has a part
for each of several lexicons, random subsets of the band: the hash of the sorted
distinct terms of the text that the lexicon holds. An edit changes only the
parts whose lexicons hold an edited term.

Lexicons come in densities, each half of the one before. A text uses the two
densities that leave it about one term per lexicon, so that short and long texts
keep comparable parts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.ordered import in_ranges
from farebox.llm.tables import Steps, importable_on_workers, read_table
from farebox.llm.words import chunks, mix, split_words

#: Band of ln(documents / documents with the term). Its upper end bounds the
#: lexicon: at most e**9 times the mean number of distinct terms of a text.
LEAST_IDF, MOST_IDF = 3.0, 9.0

LEXICONS = 32

_SEEDS = mix(np.arange(1, LEXICONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]

#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 2_000_000


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    for first, last in chunks(texts):
        words = split_words(texts.slice(first, last - first), punctuation=True)
        yield from (np.unique(words.hashes[words.starts[i] : words.starts[i + 1]]) for i in range(last - first))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "texts"])

    for batch in batches:
        for terms in _terms(batch.column(0)):
            held.append(terms)
            size += len(terms)
            if size > HELD_TERMS:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def band_terms(texts: DataFrame, least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> np.ndarray:
    """Sorted hashes of the terms in the band, from counts over all rows of ``texts`` (one text column)."""
    total = texts.count()
    counts = texts.mapInArrow(_term_counts, "term bigint, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts"))
    band = counts.where(F.col("texts").between(math.ceil(total * math.exp(-most_idf)), math.floor(total * math.exp(-least_idf)) or 1))
    found = Steps(texts.sparkSession, "lexicon").save(band.select("term"), "terms").toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def fingerprint(terms: np.ndarray, text: str) -> str:
    """The fingerprint of a text whose sorted distinct band terms are ``terms``.

    A text without any is known by the hash of its characters instead.
    """
    if not len(terms):
        return "=" + hashlib.sha256(text.encode()).hexdigest()[:16]
    level = max(0, math.ceil(math.log2(len(terms))))
    draws = mix(terms[None, :] ^ _SEEDS)
    parts = []
    for density in (level, level + 1):
        inside = draws >> np.uint64(63 - density) >> np.uint64(1) == 0
        hashes = mix(np.where(inside, mix(draws + np.uint64(density)), np.uint64(0)).sum(axis=1, dtype=np.uint64)) >> np.uint64(48)
        parts.append("".join(f"{h:04x}" if some else "...." for h, some in zip(hashes.tolist(), inside.any(axis=1))))
    return f"{level:02d}:{parts[0]}:{parts[1]}"


def likeness(a: str, b: str) -> float:
    """The share of equal parts among those that either fingerprint has, at a density that both use."""
    if a == b:
        return 1.0
    if "=" in (a[0], b[0]):
        return 0.0
    (level_a, *parts_a), (level_b, *parts_b) = a.split(":"), b.split(":")
    shared = [(parts_a[i], parts_b[j]) for i in (0, 1) for j in (0, 1) if int(level_a) + i == int(level_b) + j]
    same = some = 0
    for x, y in shared:
        for k in range(0, 4 * LEXICONS, 4):
            p, q = x[k : k + 4], y[k : k + 4]
            some += p != "...." or q != "...."
            same += p == q != "...."
    return same / some if some else 0.0


def _fingerprints(texts: list[str], lexicon: np.ndarray) -> list[str]:
    def in_band(terms: np.ndarray) -> np.ndarray:
        at = np.searchsorted(lexicon, terms)
        return terms[np.take(lexicon, at, mode="clip") == terms] if len(lexicon) else terms[:0]

    return [fingerprint(in_band(terms), text) for terms, text in zip(_terms(pa.array(texts, pa.large_string())), texts)]


def text_fingerprints(texts: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row of ``texts`` (doc_id, text); a null text counts as empty."""
    importable_on_workers(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _fingerprints([t or "" for t in batch.column(1).to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return texts.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, fingerprint string")


def _edited(lexicon):
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple | None = None
        for batch in batches:
            for first, last in chunks(batch.column("text")):
                part = batch.slice(first, last - first)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = list(zip(part.column("range_no").to_pylist(), part.column("lead").to_pylist(), part.column("doc_id").to_pylist(), texts, _fingerprints(texts, lexicon.value)))
                rows = [waiting, *rows] if waiting else rows
                waiting = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
                changed = []
                for (*_, text, _), (*_, after, _) in pairs:
                    half = len(text) // 2
                    changed.append(text[: len(text) - half] + after[:half])
                out = []
                for (*_, doc_id, text, own), (*_, following), edited, print_of_edited in zip([p[0] for p in pairs], [p[1] for p in pairs], changed, _fingerprints(changed, lexicon.value)):
                    out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, print_of_edited, likeness(own, print_of_edited), likeness(own, following)))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=pa.schema(list(zip(names, [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2))))

    return compare


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints hold when the end of each text is overwritten.

    In descending order of doc_id, the last half of each text (rounded down) is
    replaced by the first as many characters, or all, of the next text; the last
    text is followed by the first. Returns doc_id, n_chars, edited_sha256, both
    fingerprints, and the likeness of the text's fingerprint to that of the
    edited text and to that of the next one. Null texts count as empty, rows
    with equal ids follow each other in the order of their texts, null ids come
    last, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    lexicon = docs.sparkSession.sparkContext.broadcast(band_terms(docs.select("text")))
    ranged, ranges = in_ranges(docs, "doc_id")
    # The row after a range's last one is the first of the range below; it goes to both.
    tops = ranged.groupBy("range_no").agg(F.max("doc_id").alias("doc_id")).orderBy(F.desc("range_no")).collect()
    above = {row.doc_id: tops[i - 1].range_no for i, row in enumerate(tops)}
    rows = docs.sparkSession.createDataFrame(list(above.items()), "top bigint, above int")
    own = F.struct(F.col("range_no"), F.lit(False).alias("lead"))
    placed = ranged.join(F.broadcast(rows), F.col("doc_id").eqNullSafe(F.col("top")), "left").select(
        "doc_id", "text", F.explode(F.when(F.col("above").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("above").alias("range_no"), F.lit(True).alias("lead"))))).alias("place")
    )
    dealt = placed.select("place.*", "doc_id", "text").repartition(ranges, "range_no")
    in_order = dealt.sortWithinPartitions("range_no", "lead", F.desc_nulls_last("doc_id"), "text")
    return in_order.mapInArrow(
        _edited(lexicon), "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the folder's ``documents`` and of their edited texts."""
    return compare_with_edits(read_table(spark, folder, "documents"))
