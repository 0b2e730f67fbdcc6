"""Runs of words against a search with every period."""

import random

import numpy as np
import pytest

from farebox.llm.repeats import collapse_repeats, find_runs


def expected(words):
    """Start, length and period of every run, by comparing the text with itself at each distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            at = start
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            start = at + 1
    return sorted((*run, period) for run, period in found.items())


def stutter(draw, size):
    """Made-up words, of which stretches repeat now and then."""
    words = []
    while len(words) < size:
        if words and draw.random() < 0.5:
            at, period = draw.randrange(len(words)), draw.randint(1, 12)
            words += (words[at : at + period] * draw.randint(2, 9))[: draw.randint(1, 60)]
        else:
            words += [draw.choice("abcde") for _ in range(draw.randint(1, 10))]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_a_search_with_every_period(seed):
    draw = random.Random(seed)
    for _ in range(40):
        texts = [stutter(draw, draw.randrange(150)) for _ in range(draw.randint(1, 5))]
        starts = np.cumsum([0, *map(len, texts)])
        hashes = np.array([ord(w) for text in texts for w in text], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found = [(a - starts[i], b - a, p) for a, b, p in find_runs(hashes, starts).tolist() for i in [np.searchsorted(starts, a, side="right") - 1]]
        assert found == [run for text in texts for run in expected(text)]


def test_very_long_runs():
    for period in (1, 7):
        assert find_runs(np.arange(200_000, dtype=np.uint64) % np.uint64(period) + np.uint64(5), np.array([0, 200_000])).tolist() == [[0, 200_000, period]]


def test_one_period_of_each_run_stays(spark):
    draw = random.Random(9)
    long = stutter(draw, 20_000)
    rows = [(1, "a b  a b\ta b a b a c"), (2, None), (3, ""), (3, " \n"), (None, "x x x x x"), (4, "No no no no no no no"), (5, "é é é é"), (6, " ".join(long))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, runs string")
    found = sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in collapse_repeats(docs).collect()), key=lambda r: (r[0] or 0, r[1]))
    assert found[:7] == [
        (None, "x x x x x", []),
        (1, "a b c", [(0, 9, 2)]),
        (2, "", []),
        (3, "", []),
        (3, "", []),
        (4, "No no", [(1, 6, 1)]),
        (5, "é é é é", []),
    ]
    runs = expected(long)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    assert found[7][1:] == (" ".join(w for i, w in enumerate(long) if i not in gone), runs)
    assert collapse_repeats(docs.limit(0)).collect() == []
