"""Mix the documents of several sources so that each source has a wanted share of all words.

The documents of a source are dealt into blocks by a hash. Its quota is a number
of blocks: whole passes over the source, then part of one. A splitting tree
divides the quotas of all sources among the output shards: every node draws from a
multivariate hypergeometric distribution how many of its blocks go left, so that
each shard gets an exact number of blocks and a fair share of every source. A
shard's blocks are a stretch of each source's permuted blocks, which no other
shard has, and its documents are shuffled within the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import Steps, importable_on_workers, read_table

#: Blocks of a source, and words that an output shard holds on average.
BLOCKS = 1024
SHARD_WORDS = 20_000_000

#: No document is drawn more often.
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, newline, vertical tab, form feed and carriage return."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", " " * 5))
    return F.coalesce(F.when(spaced == "", 0).otherwise(F.regexp_count(spaced, F.lit("[ ]+")) + 1), F.lit(0)).cast("bigint")


def cyclic_weights(sources: int) -> list[float]:
    return [1.0 + i % 3 for i in range(sources)]


def targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight, no source above ``most`` times its size; others take on the excess."""
    wanted, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            wanted[i] = float(most * sizes[i] if full else weights[i] * unit)
            left -= wanted[i]
        open_ = open_ - full if full else set()
    return wanted


def shard_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """By source, the first drawn block of ``shard`` and how many it has.

    Every shard walks down the tree alone; nodes draw alike for all of them.
    """
    low, high, start = 0, shards, np.zeros(len(quotas), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        part = int(quotas.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quotas, part, method="marginals")
        if shard < middle:
            high, quotas = middle, left
        else:
            low, start, quotas = middle, start + left, quotas - left
    return start, quotas


def _draw_blocks(plan: list[tuple[int, int]], shards: int, seed: int):
    """Rows (source_no, block, pass_no, shard) of every drawn block; ``plan`` has each source's whole passes and blocks of the last."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quotas = np.array([passes * BLOCKS + rest for passes, rest in plan], np.int64)
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                rows = [(np.zeros(0, int),) * 3]
                for source, (start, length) in enumerate(zip(*shard_quotas(quotas, shards, shard, seed))):
                    at = np.arange(start, start + length)
                    rows.append((np.full(length, source), at % BLOCKS, at // BLOCKS))
                columns = [pa.array(np.concatenate(c).astype(np.int32)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(columns[0]), shard, np.int32))], ["source_no", "place", "pass_no", "shard"])

    return draw


def plan_mix(docs: DataFrame, weights=cyclic_weights, seed: int = 11, shard_words: int = SHARD_WORDS) -> DataFrame:
    """How often and where the mix takes each document of ``docs`` (doc_id, text, source).

    ``weights`` gives the weights of so many sources, which are in the order of their
    code points, null last. Returns a row per input row: doc_id, source, text_hash, size (words), source_size, target (of
    its source, in words) and ``draws``, an array of (pass_no, shard). A source
    misses its target by about half a document at most. A null text has size 0. Equal rows are drawn
    alike, and the same input gives the same mix. Totals per source pass through the driver.
    """
    session = docs.sparkSession
    importable_on_workers(session)
    steps = Steps(session, "mix")
    text_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = steps.save(docs.select("doc_id", F.col("source").cast("string").alias("source"), text_hash.alias("text_hash"), word_count(F.col("text")).alias("size")), "sizes")
    totals = sorted(((r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    wanted = targets([size for _, size in totals], weights(len(totals)))
    passes = [int(min(w // size, MOST_REPEATS)) if size else 0 for w, (_, size) in zip(wanted, totals)]
    rows = [(i, source, size, w, w - p * size) for i, ((source, size), w, p) in enumerate(zip(totals, wanted, passes))]
    sources = F.broadcast(session.createDataFrame(rows, "source_no int, its_source string, source_size bigint, target double, rest double"))
    # A block's place among those of its source, the same in every pass, is its number after hashing.
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source").withColumn("place", F.pmod("text_hash", F.lit(BLOCKS)).cast("int"))
    in_source = Window.partitionBy("source_no").orderBy("place")
    blocks = placed.groupBy("source_no", "place", "rest").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(in_source) - F.col("words"))
    last = steps.save(blocks.where("before < rest and before + words >= rest").select("source_no", "place", (F.col("rest") - F.col("before")).alias("room")), "last")
    in_block = Window.partitionBy("source_no").orderBy("text_hash")
    partly = placed.join(F.broadcast(last), ["source_no", "place"]).withColumn("upto", F.sum("size").over(in_block))
    cuts = {r.source_no: (r.place, r.cut) for r in partly.where("upto - size / 2 <= room").groupBy("source_no", "place").agg(F.max("text_hash").alias("cut")).collect()}
    open_blocks = {r.source_no: r.place for r in last.collect()}
    plan = [(p, open_blocks[i] + 1 if i in open_blocks else 0) for i, p in enumerate(passes)]
    shards = max(1, round(sum(wanted) / shard_words))
    drawn = session.range(shards).mapInArrow(_draw_blocks(plan, shards, seed), "source_no int, place int, pass_no int, shard int")
    by_block = drawn.groupBy("source_no", "place").agg(F.array_sort(F.collect_list(F.struct("pass_no", "shard"))).alias("draws"))
    limits = [(i, passes[i], place, cuts.get(i, (place, None))[1]) for i, place in open_blocks.items()]
    limits = F.broadcast(session.createDataFrame(limits, "source_no int, last_pass int, last_place int, cut bigint"))
    found = placed.join(by_block, ["source_no", "place"], "left").join(limits, "source_no", "left")
    beyond = (F.col("place") == F.col("last_place")) & (F.col("cut").isNull() | (F.col("text_hash") > F.col("cut")))
    whole = F.filter("draws", lambda d: ~(F.coalesce(beyond, F.lit(False)) & (d["pass_no"] == F.col("last_pass"))))
    return found.select("doc_id", "source", "text_hash", "size", "source_size", "target", F.coalesce(whole, F.array().cast("array<struct<pass_no:int,shard:int>>")).alias("draws"))


def mix_documents(docs: DataFrame, weights=cyclic_weights, seed: int = 11, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mixed documents with the columns of ``docs``; repeats are rows of their own.

    Each output partition holds whole shards, shuffled within. ``docs`` needs doc_id,
    text and source; its other columns are carried along.
    """
    columns = docs.columns
    plan = plan_mix(docs, weights, seed, shard_words).where("size(draws) > 0").select("doc_id", "text_hash", "draws").dropDuplicates(["doc_id", "text_hash"])
    rows = docs.select("doc_id", F.xxhash64(F.lit(seed), "doc_id", "text").alias("text_hash"), F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    same = rows["doc_id"].eqNullSafe(plan["doc_id"]) & (rows["text_hash"] == plan["text_hash"])
    drawn = rows.join(plan, same).select("row", rows["text_hash"], F.explode("draws").alias("draw"))
    shuffled = drawn.repartition("draw.shard").sortWithinPartitions("draw.shard", F.xxhash64("text_hash", "draw"))
    return shuffled.select("row.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the folder's ``documents`` the mix takes."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"))
