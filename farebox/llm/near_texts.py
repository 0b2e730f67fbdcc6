"""Exact join of texts whose word shingles have a Jaccard similarity of at least 0.8.

The join filters by prefixes. All shingles have one fixed order. Two linked
texts can lack only a bounded number of each other's first shingles in it, so each text is
filed under just so many of its own, and every linked pair meets under at least one of them: in a region.
The order puts shingles that many texts share last, so that common passages
open few regions.

Regions are joined in two passes. The first compares each text with a few
neighbours and merges what is linked; the second takes the regions that still
hold several groups and compares the members of different groups, all of them.
Texts that stay outside a large group are compared with its members in blocks,
which yield links and never a row for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import Steps, read_table, with_value_of_key
from farebox.llm.words import chunks, mix, shingles, split_words

SHINGLE_WORDS = 5

#: Texts link when 100 * common shingles >= 80 * all shingles of both. With sizes
#: a <= b this means 9 * common >= 4 * (a + b), hence 5 * a >= 4 * b.
LEAST_COMMON = (4, 9)

#: Shingles are counted in 2**18 bins to find those that many texts share.
BIN_BITS = 18

#: Tasks hand their counts on in parts of so many bins, so that no task sums those of all bins.
PART_BINS = 1 << 10

#: Orders in which the first pass looks for neighbours, and texts in a block of the second.
ORDERS = 16
BLOCK_TEXTS = 512

#: A table of ids is broadcast up to this many rows (16 bytes each), shuffled beyond.
BROADCAST_ROWS = 1_000_000



def _distinct(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """By chunk of texts: its first text, all shingles, and each text's sorted distinct ones."""
    for first, last in chunks(texts):
        runs, starts = shingles(split_words(texts.slice(first, last - first)), SHINGLE_WORDS)
        yield first, runs, [np.unique(runs[starts[i] : starts[i + 1]]) for i in range(last - first)]


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sample(tokens: np.ndarray) -> bytes:
    """The shingles from a fixed quarter of all possible ones, shortened to 32 bits."""
    few = tokens[: np.searchsorted(tokens, np.uint64(1 << 62))]
    return np.unique((few >> np.uint64(30)).astype(np.uint32)).tobytes()


def _bins(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and sample of each text's set; at the end the task's counts by bin, in parts."""
    names = ["doc_id", "text_key", "n_shingles", "text_set", "sample", "first_bin", "bins"]
    counts = np.zeros(1 << BIN_BITS, dtype=np.int64)
    for batch in batches:
        for first, runs, sets in _distinct(batch.column(1)):
            counts += np.bincount(_bins(runs), minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(sets)), batch.column(2).slice(first, len(sets)), pa.array(map(len, sets), pa.int64()), pa.array(map(_set_id, sets), pa.int64()),
                    pa.array(map(_sample, sets), pa.binary()), pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary()),
                ],
                names,
            )
    parts = range(0, len(counts), PART_BINS)
    counted = [pa.array(parts, pa.int64()), pa.array([counts[first : first + PART_BINS].tobytes() for first in parts], pa.binary())]
    yield pa.RecordBatch.from_arrays([*(pa.nulls(len(parts), pa.int64()) for _ in range(4)), pa.nulls(len(parts), pa.binary()), *counted], names)


def _summed(rows: pa.Table) -> pa.Table:
    """The sum of all tasks' counts for one part of the bins."""
    total = np.zeros(PART_BINS, dtype=np.int64)
    for part in rows["bins"]:
        total += np.frombuffer(part.as_buffer(), dtype=np.int64)
    return pa.table({"first_bin": rows["first_bin"].slice(0, 1), "bins": pa.array([total.tobytes()], pa.binary())})


def _lateness(bins: DataFrame) -> np.ndarray:
    """By bin, 0 for usual counts and more the further a count is above them.

    Any fixed order of the shingles gives all links; this one, from the counts
    of the whole corpus, keeps regions small.
    """
    counts = np.zeros(1 << BIN_BITS, dtype=np.int64)
    # Summed by the Python workers that the join uses anyway; those of an RDD would be further processes beside them.
    for first, part in bins.select("first_bin", "bins").groupBy("first_bin").applyInArrow(_summed, "first_bin bigint, bins binary").collect():
        counts[first : first + PART_BINS] = np.frombuffer(part, dtype=np.int64)
    usual = np.median(counts)
    excess = np.maximum((counts - usual) / (4 * (np.sqrt(usual) + 1)), 0)
    return np.where(excess < 1, 0, 1 + np.minimum(61, 2 * np.log2(np.maximum(excess, 1)))).astype(np.uint8)


def first_shingles(n):
    """How many first shingles, in any one order, a set of ``n`` is filed under to meet all smaller sets that it links with, and all larger ones."""
    return n - -(-4 * n // 5) + 1, n - -(-8 * n // 9) + 1


def _entries(lateness) -> callable:
    """The regions that each text enters: ``near`` marks those that it enters as the smaller of a pair too."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = lateness.value.astype(np.uint64) << np.uint64(58)
        for batch in batches:
            for _, _, sets in _distinct(batch.column(0)):
                regions, keys, sizes, near = [], [], [], []
                for tokens in sets:
                    n = len(tokens)
                    if not n:
                        continue
                    as_larger, as_smaller = first_shingles(n)
                    order = np.sort((mix(tokens) >> np.uint64(6)) | late[_bins(tokens)])[:as_larger]
                    regions.append(order), keys.append(np.full(len(order), _set_id(tokens)))
                    sizes.append(np.full(len(order), n)), near.append(np.arange(len(order)) < as_smaller)
                if regions:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(regions).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (keys, sizes, near))],
                        ["region", "text_set", "n", "near"],
                    )

    return entries


def _least_common(a: int, b: int) -> int:
    top, bottom = LEAST_COMMON
    return -(-top * (a + b) // bottom)


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose samples don't differ by more than whole sets within the linking distance may."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "sample_a", "sample_b")))
        keep = []
        for n_a, n_b, a, b in rows:
            a, b = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(len(a) + len(b) - 2 * common <= n_a + n_b - 2 * _least_common(n_a, n_b))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("tokens_a").to_pylist(), batch.column("tokens_b").to_pylist()):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            keep.append(len(np.intersect1d(a, b, assume_unique=True)) >= _least_common(len(a), len(b)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked_to_block(rows: pa.Table) -> pa.Table:
    """For each text outside a group (``asks``), one linked member of the group's block, if there is one."""
    asks, sets, tokens = rows["asks"].to_numpy(), rows["text_set"].to_numpy(), [np.frombuffer(t, dtype=np.uint64) for t in rows["tokens"].to_pylist()]
    members = np.flatnonzero(~asks)
    found = []
    if len(members):
        sizes = np.array([len(tokens[i]) for i in members])
        held, owner = np.concatenate([tokens[i] for i in members]), np.repeat(np.arange(len(members)), sizes)
        order = np.argsort(held)
        held, owner = held[order], owner[order]
        for i in np.flatnonzero(asks):
            low, high = np.searchsorted(held, tokens[i], side="left"), np.searchsorted(held, tokens[i], side="right")
            hits = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            common = np.bincount(owner[hits], minlength=len(members))
            top, bottom = LEAST_COMMON
            linked = np.flatnonzero(bottom * common >= top * (sizes + len(tokens[i])))
            if len(linked):
                found.append((sets[i], sets[members[linked[0]]]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, sets in _distinct(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["text_set", "tokens"])


class _Join:
    """The steps of one join over ``texts`` (doc_id, text).

    ``bands``, if given, is a function from Arrow batches of texts to the regions that
    they enter, as ``_entries`` makes it, and replaces the pivots.
    """

    def __init__(self, texts: DataFrame, bands=None):
        self.texts = texts.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        self.steps = Steps(texts.sparkSession, "near-texts")
        schema = "doc_id bigint, text_key bigint, n_shingles bigint, text_set bigint, sample binary, first_bin bigint, bins binary"
        described = self.steps.save(self.texts.mapInArrow(_describe, schema), "texts")
        self.members = described.where("bins is null").select("doc_id", "n_shingles", "text_set")
        self.sets = described.where("n_shingles > 0").groupBy("text_set").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("row"), F.any_value("n_shingles").alias("n"), F.any_value("sample").alias("sample")
        )
        enter = bands or _entries(texts.sparkSession.sparkContext.broadcast(_lateness(described.where("bins is not null"))))
        entries = texts.select("text").mapInArrow(enter, "region bigint, text_set bigint, n bigint, near boolean")
        in_order = Window.partitionBy("region").orderBy("draw", "text_set")
        # Copies of a text enter a region once, before the order decides which texts are neighbours.
        once = entries.groupBy("region", "text_set").agg(F.any_value("n").alias("n"), F.bool_or("near").alias("near"))
        drawn = once.withColumn("draw", F.xxhash64("text_set", F.pmod("region", F.lit(ORDERS))))
        sides = drawn.withColumns({"before": F.lag("text_set").over(in_order), "after": F.lead("text_set").over(in_order), "n_before": F.lag("n").over(in_order)})
        self.regions = self.steps.save(sides.where("before is not null or after is not null").drop("after", "draw"), "regions")

    def tokens(self, needed: DataFrame) -> DataFrame:
        """The whole shingle sets of some ``text_set`` values, from one text each."""
        ids = self.steps.save(self.sets.select("text_set", F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key")).join(needed.distinct(), "text_set"), "ids")
        small = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
        # An id may be null or have several texts.
        texts = self.texts.join(small, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))).select("text_set", "text")
        return self.steps.save(texts.mapInArrow(_tokens, "text_set bigint, tokens binary"), "tokens").dropDuplicates(["text_set"])

    def verify(self, pairs: DataFrame) -> DataFrame:
        """The linked ones of some pairs of sets, by their whole shingle sets."""
        sample = lambda side: self.sets.select(F.col("text_set").alias(side), F.col("n").alias(f"n_{side}"), F.col("sample").alias(f"sample_{side}"))
        likely = self.steps.save(pairs.join(sample("a"), "a").join(sample("b"), "b").mapInArrow(_may_link, "a bigint, b bigint"), "likely")
        tokens = self.tokens(likely.select(F.col("a").alias("text_set")).union(likely.select("b")))
        side = lambda name: tokens.select(F.col("text_set").alias(name), F.col("tokens").alias(f"tokens_{name}"))
        return self.steps.save(likely.join(side("a"), "a").join(side("b"), "b").mapInArrow(_linked, "a bigint, b bigint"), "linked")

    def first_pass(self) -> DataFrame:
        """Compare each text with its neighbours in the regions, in one of several random orders."""
        near = self.regions.where("before is not null and least(n, n_before) * 5 >= greatest(n, n_before) * 4")
        return self.verify(near.select(F.least("text_set", "before").alias("a"), F.greatest("text_set", "before").alias("b")).distinct())

    def second_pass(self, groups: DataFrame) -> DataFrame:
        """Compare all members of different groups that meet in a region."""
        grouped = self.regions.select("region", "text_set", "n", "near").join(groups.withColumnRenamed("node", "text_set"), "text_set", "left")
        grouped = grouped.withColumn("component", F.coalesce("component", "text_set"))
        sizes = grouped.groupBy("region", "component").agg(F.count("*").alias("members"))
        largest = F.max(F.struct("members", "component"))
        open_regions = sizes.groupBy("region").agg(largest["component"].alias("main"), largest["members"].alias("main_members"), F.count("*").alias("groups")).where("groups > 1")
        members = self.steps.save(grouped.join(open_regions.drop("groups"), "region"), "open")
        in_blocks = F.col("main_members") > 8
        rest = members.where("component != main")
        pairs = rest.alias("x").join(members.alias("y"), F.expr("""x.region = y.region and x.component != y.component
            and (if(y.component = y.main, y.main_members <= 8, x.text_set < y.text_set))
            and ((x.near and x.n <= y.n and 4 * y.n <= 5 * x.n) or (y.near and y.n <= x.n and 4 * x.n <= 5 * y.n))"""))
        single = self.verify(pairs.select(F.least("x.text_set", "y.text_set").alias("a"), F.greatest("x.text_set", "y.text_set").alias("b")).distinct())
        return single.union(self.against_groups(rest.where(in_blocks).select("text_set", F.col("main").alias("component")).distinct(), groups))

    def against_groups(self, asking: DataFrame, groups: DataFrame) -> DataFrame:
        """Links between texts and the groups that they are to be compared with, one for each block at most."""
        asking = self.steps.save(asking, "asking")
        asked = self.steps.save(groups.withColumnRenamed("node", "text_set").join(asking.select("component").distinct(), "component"), "asked")
        blocks = lambda rows, name: rows.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias(name))
        grid = blocks(asking, "ask_blocks").join(blocks(asked, "member_blocks"), "component")
        tokens = self.tokens(asking.select("text_set").union(asked.select("text_set")))

        def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
            block = F.pmod(F.xxhash64("text_set"), F.col(f"{own}_blocks")).alias(own)
            every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
            return rows.join(grid, "component").select("component", "text_set", block, every).select("component", "ask", "member", "text_set", F.lit(asks).alias("asks"))

        both = dealt(asking, "ask", "member", True).union(dealt(asked, "member", "ask", False)).join(tokens, "text_set")
        return self.steps.save(both.groupBy("component", "ask", "member").applyInArrow(_linked_to_block, "a bigint, b bigint"), "links")


def linked_sets(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingle set (``text_set``) of each of some texts (doc_id, text), and the ``component`` of each set that has links.

    For texts without many copies; ``near_text_groups`` names the groups of any.
    """
    join = _Join(texts)
    near = join.first_pass()
    links = near.union(join.second_pass(connected_components(near, join.steps)))
    return join.members.select("doc_id", "text_set"), connected_components(links, join.steps).withColumnRenamed("node", "text_set")


def near_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bands=None) -> DataFrame:
    """Group texts that links join: a link is a Jaccard similarity of 5-word shingles of 0.8 or more.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (distinct shingles;
    a text of fewer than five words has one, its whole sequence) and
    ``component_id``, the smallest doc_id that links reach, itself included.

    Null texts, empty texts and texts of white space have no shingles and link
    with nothing. Equal texts link, also under a repeated id. A row with a null
    id can pass links on but gives no component its name. An empty table gives
    an empty result, and other columns of ``docs`` play no part. Shingles and
    sets are compared as 64-bit hashes.
    """
    join = _Join(docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text")), bands)
    groups = connected_components(join.first_pass(), join.steps)
    named = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    between = join.second_pass(groups).join(named("a"), "a", "left").join(named("b"), "b", "left")
    merged = connected_components(between.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")), join.steps)
    # Groups are named over distinct texts; the names reach the rows, copies included, at the end.
    full = join.members.where("n_shingles > 0")
    sets = full.groupBy("text_set").agg(F.min("doc_id").alias("least")).join(groups.withColumnRenamed("node", "text_set"), "text_set", "left")
    sets = join.steps.save(sets.withColumn("component", F.coalesce("component", "text_set")), "grouped")
    parts = sets.groupBy("component").agg(F.min("least").alias("least")).join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
    parts = join.steps.save(parts.withColumn("whole", F.coalesce("whole", "component")), "parts")
    names = parts.groupBy("whole").agg(F.min("least").alias("component_id"))
    part_names = join.steps.save(with_value_of_key(parts.select("component", "whole"), names, "whole", join.steps).select("component", "component_id"), "names")
    set_names = join.steps.save(with_value_of_key(sets.select("text_set", "component"), part_names, "component", join.steps).select("text_set", "component_id"), "names")
    named = with_value_of_key(full, set_names, "text_set", join.steps).select("doc_id", "n_shingles", "component_id")
    return named.union(join.members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group of near-equal texts.

    Rows that repeat both doc_id and text are kept once.
    """
    first = near_text_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def near_text_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal texts in the folder's ``documents``."""
    return near_text_groups(read_table(spark, folder, "documents"))
