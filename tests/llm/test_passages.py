"""Shared passages in made-up documents."""

import random

import pyarrow as pa
import pytest

from farebox.llm import passages
from farebox.llm.passages import repeated_passages
from farebox.llm.words import mix, split_words


def words(draw, n):
    return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(3, 9))) for _ in range(n)]


@pytest.mark.parametrize("size,changed,least", [(51, False, 0.95), (60, False, 0.98), (80, False, 0.98), (51, True, 0.7), (60, True, 0.85), (80, True, 0.95)])
def test_most_passages_are_found(spark, size, changed, least):
    draw = random.Random(size)
    rows, pairs = [], 250
    for i in range(pairs):
        passage = words(draw, size)
        for copy in range(2):
            own = list(passage)
            if copy and changed:
                own[draw.randrange(size // 5, size - size // 5)] = "changed"
            rows.append((2 * i + copy, " ".join([*words(draw, draw.randrange(20, 60)), *own, *words(draw, draw.randrange(20, 60))])))
    rows += [(10_000 + i, " ".join(words(draw, 200))) for i in range(200)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.doc_id < 10_000 for r in found)
    assert len({r.doc_id for r in found}) >= least * 2 * pairs


def test_places_and_odd_rows(spark):
    draw = random.Random(1)
    passage = "  ".join(words(draw, 80))
    filler = [" ".join(words(draw, 70)) for _ in range(4)]
    rows = [
        (1, f"é {filler[0]}\n{passage} {filler[1]}"),
        (2, f"{filler[2]} {passage.upper()}"),
        (2, f"{filler[2]} {passage.upper()}"),
        (3, None),
        (4, ""),
        (None, passage),
        (5, f"{filler[3]} {filler[3]}"),  # repeats itself only
        (6, "la " * 300),
        (7, "la " * 500),
    ]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, content string, number int")
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {1, 2, 6, 7}
    assert [found[i].removed for i in (1, 2, 6, 7)] == [False, True, False, True]
    for i in (1, 2):
        text = rows[i - 1][1][found[i].begin : found[i].end]
        assert text.lower() in passage and len(text.split()) == found[i].n_words >= 50
    assert found[1].group_id == found[2].group_id
    assert repeated_passages(docs.limit(0)).collect() == []


def test_every_pair_at_the_least_similarity_is_linked(spark):
    draw = random.Random(7)
    rows, pairs = [], 300
    for i in range(pairs):
        # In the order of the hashes that make cuts, a text is a single paragraph.
        drawn = words(draw, 29)
        hashes = mix(split_words(pa.array(drawn)).hashes ^ passages._SEED)
        text = [drawn[k] for k in hashes.argsort()]
        rows += [(2 * i, " ".join(text[:24])), (2 * i + 1, " ".join(text))]  # 20 of 25 shingles in common
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.removed) for r in found) == [(i, 29 if i % 2 else 24, i % 2 == 1) for i in range(2 * pairs)]
    assert len({r.group_id for r in found}) == pairs
    groups = {r.doc_id: r.group_id for r in found}
    assert all(groups[2 * i] == groups[2 * i + 1] for i in range(pairs))
