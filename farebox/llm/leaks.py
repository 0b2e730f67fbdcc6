"""Find documents that hold benchmark questions, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so that a question and a copy
with other values have the same template. Windows of template words are joined
by their hashes. Matched windows of a document and an item count only if the
values that fill the item's slots are replaced consistently: equal values by equal ones.
Replacements may have more or fewer words. The parts of a number or name share one
slot, and what still shifts the later words is met by adding up the windows of neighbouring alignments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import Steps, importable_on_workers, read_table
from farebox.llm.words import Words, chunks, mix, shingles, split_words

#: Words in a window. Shorter items are one window, down to ``LEAST_WORDS``; still shorter ones identify nothing.
WINDOW, LEAST_WORDS = 8, 4

#: Share of an item's windows that a document has to hold.
LEAST_SHARE = 0.5

#: Number words and units that become placeholders; a unit counts after a number only.
NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
)
UNIT_WORDS = (
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles "
    "mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons "
    "s second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent mph kmh"
)

#: Bits of the filter that keeps windows no item has out of the join; its size is fixed.
FILTER_BITS = 24

_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))


def _hashes(words: str) -> np.ndarray:
    return np.sort(split_words(pa.array([words])).hashes)


#: How capital letters are read: a name unless a sentence begins there, the same but with the
#: text's first word inside a sentence, or always a name.
USUAL, QUOTED, ALL_NAMES = range(3)


def template(texts: pa.Array, reading: int = USUAL, words: Words | None = None) -> tuple[Words, np.ndarray, np.ndarray]:
    """The texts' words as template words, each one's value, 0 where it isn't in a slot, and its number in the text.

    Punctuation is left out and not numbered. Parts of a number or name with only white space or only
    punctuation between them are one template word. ``words`` are the texts' words with punctuation, if known.
    """
    words = words or split_words(texts, punctuation=True)
    data = np.append(words.data, np.zeros(2, np.uint8))
    first, second = data[words.begins], data[words.begins + 1]
    mark = (first < 128) & ~((first >= 48) & (first <= 57) | (first >= 65) & (first <= 90) | (first >= 97) & (first <= 122))
    stop = mark & np.isin(data[np.maximum(words.ends - 1, 0)], np.frombuffer(b".!?:\"", np.uint8))
    after_stop = np.append(True, stop[:-1])[: len(stop)]
    after_stop[words.starts[:-1][words.starts[:-1] < len(stop)]] = reading != QUOTED
    kept = np.flatnonzero(~mark)
    counts = np.concatenate([[0], np.cumsum(~mark)])
    starts, hashes, first, second, after_stop = counts[words.starts], words.hashes[kept], first[kept], second[kept], after_stop[kept]
    number = (first >= 48) & (first <= 57) | np.isin(hashes, _hashes(NUMBER_WORDS))
    upper = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    unit = np.append(False, number[:-1])[: len(number)] & np.isin(hashes, _hashes(UNIT_WORDS))
    kind = np.select([number, unit, upper & (~after_stop | (reading == ALL_NAMES))], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    begins, ends = words.begins[kept], words.ends[kept]
    number_in_text = np.arange(len(kept)) - np.repeat(starts[:-1], np.diff(starts))
    marks_between = np.diff(kept, prepend=-1) - 1
    spaces_between = begins - np.append(0, ends[:-1])[: len(ends)] - np.where(marks_between > 0, words.ends[kept - 1] - words.begins[kept - 1], 0)
    joined = (kind == np.append(np.uint64(0), kind[:-1])[: len(kind)]) & np.isin(kind, [_NUMBER, _NAME]) & (number_in_text > 0)
    joined &= (marks_between == 0) | (marks_between == 1) & (spaces_between == 0)
    heads = np.flatnonzero(~joined)
    values = np.where(kind > 0, hashes, np.uint64(0))
    if len(heads) < len(kept):
        part = np.arange(len(kept)) - np.repeat(heads, np.diff(np.append(heads, len(kept))))
        values = np.add.reduceat(np.where(part > 0, mix(values + part.astype(np.uint64)), values), heads)
    counts = np.concatenate([[0], np.cumsum(~joined)])
    lasts = np.append(heads[1:], len(kept))[: len(heads)] - 1
    found = Words(np.where(kind > 0, kind, hashes)[heads], counts[starts], begins[heads], ends[lasts], words.data, words.offsets)
    return found, values, number_in_text[heads]


def _windows(made: tuple[Words, np.ndarray, np.ndarray], size: int, all_names: bool) -> tuple[np.ndarray, ...]:
    """Text number, place, first word's number, hash and slot values of each window of exactly ``size`` template words.

    A window that is mostly slots says nothing by its template; its hash covers the values.
    """
    words, values, numbers = made
    runs, starts = shingles(words, size)
    exact, _ = shingles(Words(np.where(values > 0, values, words.hashes), *(getattr(words, f) for f in ("starts", "begins", "ends", "data", "offsets"))), size)
    counts = np.diff(words.starts)
    text = np.repeat(np.arange(len(words)), np.diff(starts))
    place = np.arange(len(runs)) - starts[text]
    whole = counts[text] >= size
    text, place, runs, exact = text[whole], place[whole], runs[whole], exact[whole]
    slots = np.lib.stride_tricks.sliding_window_view(np.append(values, np.zeros(size, np.uint64)), size)[words.starts[text] + place]
    number = numbers[words.starts[text] + place]
    return text, place, number, np.where((slots > 0).sum(axis=1) * 2 > size, exact, runs) ^ mix(np.uint64([2 * size + all_names])), slots


_WINDOWS = "id bigint, place int, word int, all_names boolean, items_windows int, hash bigint, slots array<bigint>"


def _rows(ids: pa.Array, all_names: bool, text: np.ndarray, place: np.ndarray, number: np.ndarray, of: np.ndarray, hashes: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(slots) + 1, dtype=np.int32) * (slots.shape[1] if len(slots) else 0))
    values = pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(slots).ravel().view(np.int64)))
    columns = [ids.take(pa.array(text)), pa.array(place.astype(np.int32)), pa.array(number.astype(np.int32)), pa.array(np.full(len(text), all_names)), pa.array(of.astype(np.int32)), pa.array(hashes.view(np.int64)), values]
    return pa.RecordBatch.from_arrays(columns, ["id", "place", "word", "all_names", "items_windows", "hash", "slots"])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in chunks(batch.column(1)):
            texts, ids = batch.column(1).slice(first, last - first), batch.column(0).slice(first, last - first)
            # A document may quote an item in the middle of a sentence, where its first word looks like a name.
            for reading in (USUAL, QUOTED, ALL_NAMES):
                made, all_names = template(texts, reading), reading == ALL_NAMES
                lengths = np.diff(made[0].starts)
                for size in range(LEAST_WORDS, WINDOW + 1):
                    text, place, number, hashes, slots = _windows(made, size, all_names)
                    own = ((lengths[text] == size) | (size == WINDOW) & (lengths[text] > size)) & ((reading != QUOTED) | (place == 0))
                    yield _rows(ids, all_names, text[own], place[own], number[own], lengths[text[own]] - size + 1, hashes[own], slots[own])


def _document_windows(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, wanted = shared.value
        for batch in batches:
            for first, last in chunks(batch.column(1)):
                texts, ids = batch.column(1).slice(first, last - first), batch.column(0).slice(first, last - first)
                words = split_words(texts, punctuation=True)
                made = {all_names: template(texts, ALL_NAMES if all_names else USUAL, words) for all_names in (False, True)}
                for size, all_names in product(sizes, made):
                    text, place, number, hashes, slots = _windows(made[all_names], size, all_names)
                    bits = hashes >> np.uint64(64 - FILTER_BITS)
                    likely = wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1
                    yield _rows(ids, all_names, text[likely], place[likely], number[likely], np.zeros(likely.sum()), hashes[likely], slots[likely])

    return find


def _filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << FILTER_BITS, bool)
    for batch in batches:
        bits[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["bits"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that hold items of ``benchmark`` (item_id, text), a row per pair.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's windows that the
    document holds in neighbouring alignments), ``place`` (number of the document's word at
    which the item begins, not counting punctuation) and ``exact`` (no slot has another value).
    Null and empty texts match nothing, and so do items of fewer than four
    words. Rows with equal ids count as one document or item.
    """
    session = docs.sparkSession
    importable_on_workers(session)
    steps = Steps(session, "leaks")
    items = steps.save(benchmark.select(F.col("item_id").cast("bigint"), "text").distinct().mapInArrow(_item_windows, _WINDOWS), "items")
    merged = items.select("hash").mapInArrow(_filter_bits, "bits binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint8))
    wanted = merged.treeReduce(np.bitwise_or, depth=2) if not items.isEmpty() else np.zeros(1 << FILTER_BITS - 3, np.uint8)
    sizes = sorted(row[0] for row in items.select(F.size("slots")).distinct().collect())
    shared = session.sparkContext.broadcast((sizes, wanted))
    found = steps.save(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_document_windows(shared), _WINDOWS), "windows")
    item = items.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), F.col("word").alias("item_word"), "items_windows", "hash", F.col("slots").alias("item_slots"))
    matched = found.drop("items_windows").withColumnRenamed("id", "doc_id").join(item, "hash")
    pair = ["doc_id", "item_id", "all_names"]
    slots = F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["item_slots"] != 0)
    aligned = matched.groupBy(*pair, (F.col("place") - F.col("item_place")).alias("start")).agg(
        F.max("items_windows").alias("of"), F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("filled"),
        F.min(F.struct("item_place", (F.col("word") - F.col("item_word")).alias("begin"))).alias("first"),
    )
    aligned = aligned.where(F.size("filled") == F.size(F.array_distinct("filled.item_slots")))
    # Alignments at most ``reach`` words apart share one of two overlapping ranges.
    reach = F.greatest(F.lit(4), F.floor(F.col("of") / 4))
    ranges = F.array(*(F.struct(F.lit(k).alias("k"), F.floor((F.col("start") + k * reach) / (2 * reach)).alias("n")) for k in range(2)))
    near = aligned.withColumn("range", F.explode(ranges)).groupBy(*pair, "range").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.max("of")).alias("share"),
        F.bool_and(F.forall("filled", lambda s: s["item_slots"] == s["slots"])).alias("exact"), F.min("first")["begin"].alias("place"),
    )
    best = F.max(F.struct("share", "exact", (-F.col("place")).alias("before"))).alias("best")
    judged = near.where(F.col("share") >= LEAST_SHARE).groupBy("doc_id", "item_id").agg(best)
    return judged.select("doc_id", "item_id", "best.share", (-F.col("best.before")).alias("place"), "best.exact")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` that hold items of its ``benchmark``."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaked = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")
