"""Find passages that several documents share, by the least hashes of their paragraphs.

Copied passages often begin and end within a line, so a paragraph here doesn't
depend on line breaks: texts are cut before the words whose hash is the least
among their neighbours. A copy is cut at the same words wherever it stands.

Most paragraphs occur once. So only keys of all paragraphs are shuffled at first, the least hashes
of their shingles: so many that two paragraphs with a Jaccard similarity of at least 0.8 always share one.
Texts are fetched only of paragraphs that share a key with another one, and the distinct texts among them
are joined exactly.
Linked texts form groups, and neighbouring repeated paragraphs of a document make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.near_texts import SHINGLE_WORDS, first_shingles, linked_sets
from farebox.llm.tables import Steps, read_table
from farebox.llm.words import Words, chunks, mix, shingles, split_words

#: A cut's word has the least hash among this many words on either side.
NEIGHBOURS = 5

#: Words of a passage, from its first whole repeated paragraph to its last. The outer cuts of a copy
#: lie some words inside it, so copied passages of over 50 words nearly always keep this many.
LEAST_WORDS = 20

#: Words between two repeated paragraphs of one passage, such as a paragraph in which a word was changed.
GAP_WORDS = 24

#: Bits of a key. Different shingles with the same key only cause a needless comparison.
KEY_BITS = 40

_SEED = mix(np.array([0xD6E8FEB86659FD93], dtype=np.uint64))[0]


def cut(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word and end of every paragraph."""
    counts = np.diff(words.starts)
    text = np.repeat(np.arange(len(words)), counts)
    own = mix(words.hashes ^ _SEED)
    # A gap before each text keeps its cuts independent of the texts around it.
    at = np.arange(len(own)) + NEIGHBOURS * (text + 1)
    padded = np.full(len(own) + NEIGHBOURS * (len(words) + 2), np.iinfo(np.uint64).max)
    padded[at] = own
    least = np.lib.stride_tricks.sliding_window_view(padded, NEIGHBOURS).min(axis=1)
    begins = (own < least[at - NEIGHBOURS]) & (own <= least[at + 1])
    begins[words.starts[:-1][counts > 0]] = True
    first = np.flatnonzero(begins)
    return text[first], first, np.append(first[1:], len(own))[: len(first)]


def _numbered(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and paragraphs of some texts, with each paragraph's number in its text; those shorter than a shingle are left out."""
    words = split_words(texts)
    text, first, end = cut(words)
    number = np.arange(len(text)) - np.searchsorted(text, text)
    long = end - first >= SHINGLE_WORDS
    return words, text[long], number[long], first[long], end[long]


def _least(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the paragraphs whose shingles are ``hashes[begin:end]``, and which paragraph each is of."""
    counts = end - begin
    owner = np.repeat(np.arange(len(counts)), counts)
    own = mix(hashes[np.arange(len(owner)) + np.repeat(begin - np.cumsum(counts) + counts, counts)])
    # One sort of whole numbers: the paragraph in the upper bits, 40 bits of the hash below.
    own = np.sort((owner.astype(np.uint64) << np.uint64(KEY_BITS)) | (own >> np.uint64(64 - KEY_BITS)))
    own = own[np.append(True, own[1:] != own[:-1])]
    owner = (own >> np.uint64(KEY_BITS)).astype(np.int64)
    distinct = np.bincount(owner, minlength=len(counts))
    rank = np.arange(len(own)) - (np.cumsum(distinct) - distinct)[owner]
    least = rank < first_shingles(distinct)[0][owner]
    return own[least] & np.uint64((1 << KEY_BITS) - 1), owner[least]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in chunks(batch.column(1)):
            words, text, number, first, end = _numbered(batch.column(1).slice(low, high - low))
            if not len(text):
                continue
            hashes, starts = shingles(words, SHINGLE_WORDS)
            begin = starts[text] + first - words.starts[text]
            stop = begin + end - first - SHINGLE_WORDS + 1
            for some in range(0, len(text), 1 << (64 - KEY_BITS)):
                part = slice(some, some + (1 << (64 - KEY_BITS)))
                keys, owner = _least(hashes, begin[part], stop[part])
                doc_ids = batch.column(0).slice(low, high - low).take(pa.array(text[part][owner]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), doc_ids, pa.array(number[part][owner])], ["key", "doc_id", "number"])


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and places of the paragraphs whose numbers come with each text."""
    names = ["doc_id", "first_word", "end_word", "begin", "end", "text"]
    for batch in batches:
        for low, high in chunks(batch.column(1)):
            part = batch.slice(low, high - low)
            words, text, number, first, end = _numbered(part.column(1))
            numbers = part.column(2).to_pylist()
            asked = np.concatenate([np.array(n, np.int64) + (i << 40) for i, n in enumerate(numbers)])
            found = np.isin((text << 40) + number, asked)
            text, first, end = text[found], first[found], end[found]
            # Characters before each byte: all but the later bytes of a character count.
            characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            begin, stop, data = words.begins[first], words.ends[end - 1], words.data.tobytes()
            base = characters[words.offsets[text]]
            columns = [first - words.starts[text], end - words.starts[text], characters[begin] - base, characters[stop] - base]
            texts = pa.array([data[a:b].decode() for a, b in zip(begin.tolist(), stop.tolist())], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), *map(pa.array, columns), texts], names)


def _groups(texts: DataFrame) -> DataFrame:
    """``group_id`` of each distinct text (content, text): the same for all that links join."""
    sets, components = linked_sets(texts.select(F.col("content").alias("doc_id"), "text"))
    return sets.join(components, "text_set", "left").select(F.col("doc_id").alias("content"), F.coalesce("component", "text_set").alias("group_id"))


def _colliding(docs: DataFrame, steps: Steps) -> DataFrame:
    """The paragraphs, with their texts, that share a key with another paragraph."""
    keys = docs.mapInArrow(_keys, "key bigint, doc_id bigint, number bigint")
    # Links within a document count too: they can join a paragraph to a group of others.
    place = F.xxhash64("doc_id", "number")
    shared = steps.save(keys.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("key"), "keys")
    wanted = steps.save(keys.join(shared, "key").groupBy("doc_id").agg(F.collect_set("number").alias("numbers")), "wanted")
    # As words are compared: white space and the case of A-Z don't matter.
    plain = F.translate(F.regexp_replace("text", "[ \\t-\\r]+", " "), ascii_uppercase, ascii_lowercase)
    columns = "doc_id bigint, first_word bigint, end_word bigint, begin bigint, end bigint, text string"
    return steps.save(docs.join(wanted, "doc_id").select("doc_id", "text", "numbers").mapInArrow(_wanted, columns).withColumn("content", F.xxhash64(plain)), "paragraphs")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages of ``docs`` (doc_id, text) that occur in other documents too, equal or nearly so.

    Returns ``doc_id``, ``begin`` and ``end`` (characters), ``n_words``, ``group_id`` (the smallest
    group among the passage's paragraphs) and ``removed``: false if the passage is the
    first of all its groups, in the document with the smallest id. Documents without such a passage give no
    row. A passage begins and ends with a paragraph that another document has word for word, if
    it has one. Null and empty texts have no paragraphs, rows without an id take no part, and repeats
    within a single doc_id don't count. Rows that repeat both id and text count once.
    """
    steps = Steps(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    kept = _colliding(docs, steps)
    texts = steps.save(kept.groupBy("content").agg(F.any_value("text").alias("text"), (F.min("doc_id") != F.max("doc_id")).alias("equal")), "texts")
    placed = steps.save(kept.drop("text").join(_groups(texts).join(texts.select("content", "equal"), "content"), "content"), "grouped")
    shared = placed.groupBy("group_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last").drop("last")
    in_text = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_word") - reached > GAP_WORDS, F.lit(True))
    passage = F.sum(F.col("apart").cast("int")).over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    inner = lambda edge, column: F.coalesce(edge(F.when(F.col("equal"), F.col(column))), edge(column))
    passages = placed.join(shared, "group_id").withColumn("apart", apart).withColumn("passage", passage).groupBy("doc_id", "passage").agg(
        inner(F.min, "begin").alias("begin"),
        inner(F.max, "end").alias("end"),
        (inner(F.max, "end_word") - inner(F.min, "first_word")).alias("n_words"),
        F.min("group_id").alias("group_id"),
        F.bool_or(F.col("doc_id") != F.col("first")).alias("removed"),
    )
    return passages.where(F.col("n_words") >= LEAST_WORDS).drop("passage")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several of the folder's ``documents`` share."""
    return repeated_passages(read_table(spark, folder, "documents"))
