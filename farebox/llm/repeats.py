"""Runs of words that repeat with a fixed period, found through a grammar of the text.

Re-Pair turns the word ids into a grammar: the most frequent pair of neighbours
becomes a new symbol, over and over, until no pair occurs twice; what is left is
joined two by two. Every run lies across the middle of some symbol that holds
all of it. So each symbol is searched once, for runs across its own middle, and
what it holds is carried over to all places where the symbol stands for the text.
Of the runs found for a place, those within a longer one of the same period are merged into it.

Words are compared by 64-bit hashes, stretches of words by two hashes modulo a prime.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import importable_on_workers
from farebox.llm.words import chunks, split_words

#: A run has at least this many words and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Pairs of a place and a period that are tried at once; bounds working memory.
TRIED = 1_000_000

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _most_frequent(rank: np.ndarray) -> np.ndarray:
    """Pairs of neighbours to replace at once: none shares a symbol with a more frequent one (``rank``; -1: none)."""
    steps = np.arange(len(rank))
    begins = np.maximum.accumulate(np.where(np.diff(rank, prepend=-2) != 0, steps, 0))
    left = np.where((steps - begins) % 2 == 0, rank, -1)
    chosen = np.zeros(len(rank), dtype=bool)
    for _ in range(3):
        around = np.concatenate([[-1], left, [-1]])
        best = (left >= 0) & (left > around[:-2]) & (left > around[2:])
        chosen |= best
        left[best] = -1
        left[1:][best[:-1]] = -1
        left[:-1][best[1:]] = -1
    return chosen


def pair_up(words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Build the grammar of texts whose words are ``words[starts[i]:starts[i + 1]]``.

    Yields, step by step, where each new symbol stands: its first word, its
    middle (the first word of its second part), its end and the symbol's number.
    """
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
    fresh = len(words)
    place = np.append(np.arange(len(words)), len(words))
    last = np.zeros(len(words), dtype=bool)
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    # A pair that occurs once never occurs again unless one of its symbols is new.
    hopeful = ~last
    while not last.all():
        rank = np.full(len(symbols), -1)
        at = np.flatnonzero(hopeful)
        kinds, counts = np.unique(symbols[at] << 32 | symbols[np.minimum(at + 1, len(symbols) - 1)], return_inverse=True, return_counts=True)[1:]
        if len(counts) and counts.max() > 1:
            order = np.empty(len(counts), dtype=np.int64)
            order[np.argsort(counts, kind="stable")] = np.arange(len(counts))
            rank[at] = np.where(counts > 1, order, -1)[kinds]
            chosen = np.flatnonzero(_most_frequent(rank))
            new = np.unique(rank[chosen], return_inverse=True)[1]
        else:
            first = np.maximum.accumulate(np.where(np.append(True, last[:-1]), np.arange(len(last)), 0))
            chosen = np.flatnonzero(~last & ((np.arange(len(last)) - first) % 2 == 0))
            new = np.arange(len(chosen))
        yield place[chosen], place[chosen + 1], place[chosen + 2], new
        hopeful = rank >= 0
        symbols[chosen] = fresh + new
        fresh += len(chosen)
        changed = np.zeros(len(symbols), dtype=bool)
        changed[chosen] = len(counts) and counts.max() > 1
        last[chosen] = last[chosen + 1]
        stays = np.ones(len(symbols), dtype=bool)
        stays[chosen + 1] = False
        symbols, last, hopeful, changed, place = symbols[stays], last[stays], hopeful[stays], changed[stays], place[np.append(stays, True)]
        hopeful = (hopeful | changed | np.append(changed[1:], False)) & ~last


class Stretches:
    """Compares stretches of words of any length in constant time."""

    PRIME = np.uint64(2**31 - 1)

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for base, shift in ((1_234_577, 0), (7_654_337, 32)):
            powers = np.ones(1, dtype=np.uint64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * (powers[-1] * np.uint64(base) % self.PRIME) % self.PRIME])
            terms = (words >> np.uint64(shift)) % self.PRIME * powers[: len(words)] % self.PRIME
            self.powers.append(powers)
            self.sums.append(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms) % self.PRIME]))

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``at`` are those ``shift`` words later."""
        same = np.ones(len(at), dtype=bool)
        for sums, powers in zip(self.sums, self.powers):
            here = (sums[at + length] + self.PRIME - sums[at]) % self.PRIME
            there = (sums[at + shift + length] + self.PRIME - sums[at + shift]) % self.PRIME
            same &= here * powers[shift] % self.PRIME == there
        return same

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``shift`` later, up to ``most``."""
        known = np.zeros(len(at), dtype=np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            tried = known + (1 << bit)
            fits = np.flatnonzero(tried <= most)
            length = tried[fits]
            held = fits[self.equal(at[fits] - (length if back else 0), shift[fits], length)]
            known[held] = tried[held]
        return known


def _across(first: np.ndarray, middle: np.ndarray, end: np.ndarray, pairs: np.ndarray, words: Stretches) -> np.ndarray:
    """Runs across the middle of each symbol: columns symbol, start, end and period, within the symbol.

    A run of four periods has two of them on one side of the middle. ``pairs``
    hashes each word with the next; most periods fail on the pair at the middle.
    """
    found = []
    for right in (True, False):
        most = np.minimum((end - middle if right else middle - first) // 2, (end - first) // LEAST_PERIODS)
        most[end - first < LEAST_WORDS] = 0
        total = np.cumsum(most)
        for begin in range(0, int(total[-1]) if len(total) else 0, TRIED):
            tried = np.arange(begin, min(begin + TRIED, total[-1]))
            symbol = np.searchsorted(total, tried, side="right")
            period = tried - total[symbol] + most[symbol] + 1
            at = middle[symbol] - 1
            hit = np.flatnonzero(pairs[at] == pairs[at + period if right else at - period])
            symbol, period, at = symbol[hit], period[hit], at[hit]
            at = at if right else at - period
            square = words.equal(at if right else at + 1 - period, period, period + 1)
            symbol, period, at = symbol[square], period[square], at[square]
            start = at - words.reach(at, period, at - first[symbol], back=True)
            stop = at + period + words.reach(at, period, end[symbol] - at - period, back=False)
            long = stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([symbol, start - first[symbol], stop - first[symbol], period], axis=1)[long])
    runs = np.concatenate(found) if found else np.zeros((0, 4), dtype=np.int64)
    # A run with period p has the periods 2p, 3p, ... too: only the smallest counts.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :3], axis=0) != 0).any(axis=1))] if len(runs) else runs


def find_runs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All maximal runs in texts whose words are ``hashes[starts[i]:starts[i + 1]]``.

    Returns first word, end and smallest period of each, in that order. No run spans two texts.
    """
    if not len(hashes):
        return np.zeros((0, 3), dtype=np.int64)
    words = Stretches(hashes)
    pairs = hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15)
    placed = []
    for first, middle, end, symbol in pair_up(hashes, starts):
        one = np.unique(symbol, return_index=True)[1]
        runs = _across(first[one], middle[one], end[one], pairs, words)
        if not len(runs):
            continue
        order = np.argsort(symbol, kind="stable")
        low, high = (np.searchsorted(symbol[order], runs[:, 0], side=side) for side in ("left", "right"))
        times = high - low
        run = np.repeat(np.arange(len(runs)), times)
        at = first[order[np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times) + low[run]]]
        placed.append(np.stack([at + runs[run, 1], at + runs[run, 2], runs[run, 3]], axis=1))
    if not placed:
        return np.zeros((0, 3), dtype=np.int64)
    runs = np.concatenate(placed)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reached = np.maximum.accumulate(runs[:, 2] * (len(hashes) + 1) + runs[:, 1])
    runs = runs[np.append(True, reached[1:] > reached[:-1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the texts without repeats."""
    found = split_words(texts, fold=False)
    runs = find_runs(found.hashes, found.starts)
    change = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    bounds = np.searchsorted(runs[:, 0], found.starts)
    left = []
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = (text or b"").split()
        left.append(b" ".join(compress(words, kept[found.starts[i] : found.starts[i + 1]].tolist()) if bounds[i] < bounds[i + 1] else words))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    structs = pa.StructArray.from_arrays([pa.array(runs[:, 0] - found.starts[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs).cast(RUNS), pa.array(left, pa.binary()).cast(pa.string())


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Find periodic runs of words in whole texts and keep one period of each.

    Words are what lies between spaces, tabs and line ends, and equal only if
    every character is. A run is a stretch with smallest period p (words p apart
    are equal), of ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods at least,
    that can't be extended on either side.

    Takes doc_id and text, returns doc_id, ``runs`` (start, length, period, in
    this order; word numbers begin with 0) and ``text``: the words that no run holds after
    its first period, joined by single spaces. A null text counts as empty. Rows are
    independent, so null and repeated ids just come back.
    """
    importable_on_workers(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(batch.column("text")):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_collapsed(part.column("text"))], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        collapse, "doc_id bigint, runs array<struct<start bigint, length bigint, period bigint>>, text string"
    )
