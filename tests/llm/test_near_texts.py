import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from farebox.llm.near_texts import PART_BINS, _describe, _distinct, _set_id, near_text_groups


def expected_groups(rows):
    """Compare every pair of texts and follow the links."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def made_up_rows(seed=7):
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefghij") + str(draw.randrange(400))
    passage = [word() for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \t\n\x0b "), (4, "one two"), (5, "ONE  two"), (6, "one two three four five"), (7, "é É"), (8, "É é")]
    base = [word() for _ in range(200)]
    for _ in range(60):  # near copies of one text, more and less alike
        copy = list(base)
        for _ in range(draw.randrange(12)):
            copy[draw.randrange(len(copy))] = word()
        rows.append((100 + len(rows), " ".join(copy)))
    for _ in range(60):  # texts that share a passage only
        rows.append((100 + len(rows), " ".join([word() for _ in range(draw.randrange(10, 150))] + passage)))
    rows += [(500, rows[20][1]), (501, rows[20][1].upper()), (502, " ".join(word() for _ in range(30_000)))]
    return rows


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, component_id string, region int").repartition(5)
    assert sorted(map(tuple, near_text_groups(docs).collect())) == expected_groups(rows)


def test_repeated_ids_and_empty_table(spark):
    schema = "doc_id bigint, text string"
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)]
    found = near_text_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (2, 0, 2)], key=str)
    assert near_text_groups(spark.createDataFrame([], schema)).collect() == []


def test_near_copies_under_null_and_shared_ids(spark):
    draw = random.Random(12)
    a, b, c = ([f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(3))
    near = lambda words: " ".join(["changed", *words[1:]])
    rows = [(None, " ".join(a)), (5, near(a)), (7, " ".join(b)), (7, " ".join(c)), (8, near(b)), (9, near(c))]
    found = near_text_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == [(5, 5), (7, 7), (7, 7), (8, 7), (9, 7), (None, 5)]


def test_copied_texts_meet_all_others_of_their_region(spark):
    draw = random.Random(11)
    rows, expected = [], {}
    for i in range(0, 160, 4):  # a text, its copy, an unrelated text and a near copy, together in one region only
        text, other = ([f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(2))
        rows += [(i + k, " ".join([*words, str(i)])) for k, words in enumerate((text, text, other, ["changed", *text[1:]]))]
        expected |= {i: i, i + 1: i, i + 2: i + 2, i + 3: i}

    def one_region(batches):
        for batch in batches:
            for first, _, sets in _distinct(batch.column(0)):
                regions = [int(batch.column(0)[first + k].as_py().split()[-1]) for k in range(len(sets))]
                ids = [_set_id(s) for s in sets]
                yield pa.RecordBatch.from_pydict({"region": regions, "text_set": ids, "n": [len(s) for s in sets], "near": [True] * len(sets)})

    found = near_text_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), bands=one_region).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_counts_of_shingles_leave_a_task_in_parts():
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(300)) for i in range(1, 40)])
    ids = pa.array(range(len(texts)), pa.int64())
    rows = pa.Table.from_batches(_describe(iter([pa.RecordBatch.from_arrays([ids, texts, ids], ["doc_id", "text", "text_key"])])))
    parts = [part for part in rows["bins"].to_pylist() if part is not None]
    assert max(map(len, parts)) <= 8 * PART_BINS
    assert sum(int(np.frombuffer(part, dtype=np.int64).sum()) for part in parts) == 296 * len(texts)


def test_working_memory_stays_small_over_many_texts():
    texts = pa.array([" ".join(f"word{i * j % 9973}" for j in range(400)) for i in range(1, 1001)])
    list(_distinct(texts.slice(0, 1)))
    tracemalloc.start()
    for _ in _distinct(texts):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
