"""Manifests against trees that are hashed as a whole in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from farebox.llm.manifest import check_records, fold, grow, proof_digest, record_digest, siblings, with_leaf


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def others(levels, at):
    """The sibling of each ancestor with its side, or None."""
    found = []
    for level in levels[:-1]:
        found.append((at % 2 == 1, level[at ^ 1]) if at ^ 1 < len(level) else None)
        at //= 2
    return found


def up(digest, steps):
    for step in steps:
        digest = sha(digest) if step is None else sha(step[1], digest) if step[0] else sha(digest, step[1])
    return digest


def expected(rows):
    """By leaf: subroot, root, root with the leaf as found, and the digest of the proof."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    trees = {g: levels_over([r[2] for r in members[g]]) for g in groups}
    top = levels_over([trees[g][-1][0] for g in groups])
    out = {}
    for i, g in enumerate(groups):
        for j, (_, _, leaf, found) in enumerate(members[g]):
            steps = others(trees[g], j) + others(top, i)
            out[leaf] = (trees[g][-1][0], top[-1][0], up(found or leaf, steps), sha(*[s[1] for s in steps if s]))
    return out


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_whole_trees(spark, levels):
    sizes = {None: 1, "": 2, "en": 70, "fr": 16, "ä": 17, "z": 5}
    rows = [(g, i * 3, sha(str(g), str(i)), sha("changed", str(i)) if i % 5 == 0 else None) for g, n in sizes.items() for i in range(n)]
    rows += [("en", 3, sha("same key"), None), ("en", None, sha("no key"), None)]
    records = spark.createDataFrame(rows, "tree string, key bigint, leaf string, found string").withColumn("position", F.lit("a column of that name"))
    found = check_records(records, levels).withColumn("digest", proof_digest(F.col("proof"))).collect()
    assert len(found) == len(rows)
    assert {r.leaf: (r.subroot, r.root, r.found_root, r.digest) for r in found} == expected(rows)
    assert all((r.found_root != r.root) == (r.key is not None and r.key % 15 == 0) for r in found)


def test_empty_table_has_no_manifest(spark):
    assert check_records(spark.createDataFrame([], "tree string, key bigint, leaf string, found string")).collect() == []


def test_record_digest_marks_nulls_and_byte_counts(spark):
    row = spark.sql("select 7L id, 'é:' name, cast(null as string) nothing, '' empty")
    digest = record_digest(*[F.col(c) for c in row.columns])
    assert row.select(digest).first()[0] == sha("1:7", "3:é:", "-", "0:")


def test_versions_share_all_nodes_but_the_ancestors():
    tree = grow([sha(str(i)) for i in range(11)], 4)
    version = with_leaf(tree, 4, 10, sha("other"))
    assert version.parts[0] is tree.parts[0] and version.digest != tree.digest
    assert with_leaf(version, 4, 10, sha("10")) == tree
    assert all(fold(sha(str(i)), siblings(tree, 4, i)) == tree.digest for i in range(11))
