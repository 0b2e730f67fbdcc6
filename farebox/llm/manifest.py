"""Merkle manifests: one digest that fixes every record of a table, and a short proof for each.

The records of a group (say, a language) are the leaves of one tree, in key
order; the groups' roots, in group order, are the leaves of the tree above. Two
neighbouring nodes, or a last one alone, are hashed into their parent until one
node is left.

Trees are persistent: a changed record gives a new version of the tree that
copies its ancestors and shares all other nodes. Positions are cut into aligned
blocks of ``2 ** LEVELS`` leaves, and a task holds the tree of one block. The roots of
blocks are the leaves of the next, much smaller pass, so no task holds a
whole tree, and a version goes on through the upper blocks by their proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.ordered import numbered
from farebox.llm.tables import Steps

#: Levels of a block's tree.
LEVELS = 12


def record_digest(*fields: Column) -> Column:
    """Hex SHA-256 of a record: ``-`` for each null field, else its UTF-8 byte count, ``:`` and its value."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Node(NamedTuple):
    """A node that never changes, so that versions of a tree can share it."""

    digest: str
    parts: tuple["Node", ...] = ()


def parent(*parts: Node) -> Node:
    return Node(hashlib.sha256("".join(p.digest for p in parts).encode()).hexdigest(), parts)


def grow(leaves: list[str], levels: int) -> Node:
    """The tree over ``leaves``, of exactly ``levels`` levels above them."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(levels):
        nodes = [parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def with_leaf(tree: Node, levels: int, at: int, leaf: str) -> Node:
    """A version of ``tree`` with another leaf: new ancestors of it, all other nodes shared."""
    if not levels:
        return Node(leaf)
    parts = list(tree.parts)
    side = at >> (levels - 1) & 1
    parts[side] = with_leaf(parts[side], levels - 1, at, leaf)
    return parent(*parts)


def siblings(tree: Node, levels: int, at: int) -> list[str]:
    """From the leaf up, the other part of each ancestor: ``<`` or ``>`` for its side, then its digest; '' for none."""
    found = []
    for level in range(levels - 1, -1, -1):
        side = at >> level & 1
        found.append("".join("<>"[not side] + p.digest for i, p in enumerate(tree.parts) if i != side))
        tree = tree.parts[side]
    return found[::-1]


def fold(digest: str, proof: list[str]) -> str:
    """The root that a node with this digest has under the ancestors of ``proof``."""
    for step in proof:
        other = Node(step[1:])
        own = Node(digest)
        digest = parent(*([own] if not step else [other, own] if step[0] == "<" else [own, other])).digest
    return digest


@dataclass(frozen=True)
class Blocks:
    """Work on trees cut into aligned blocks of ``levels`` levels, one block at a time.

    Nodes have (tree, position, size, digest); ``size`` counts the tree's nodes on their level.
    """

    steps: Steps
    levels: int

    def each(self, nodes: DataFrame, work: Callable, columns: str, above: DataFrame | None = None) -> DataFrame:
        """Apply ``work`` to each block, together with the row of ``above`` that its root has there."""
        blocks = nodes.groupBy("tree", F.shiftright("position", self.levels).alias("block"))
        levels = self.levels

        def alone(nodes: pa.Table) -> pa.Table:
            return _in_block(work, levels, nodes, None)

        def together(nodes: pa.Table, above: pa.Table) -> pa.Table:
            return _in_block(work, levels, nodes, above.to_pylist()[0])

        if above is None:
            return blocks.applyInArrow(alone, columns)
        return blocks.cogroup(above.groupBy("tree", F.col("position").alias("block"))).applyInArrow(together, columns)

    def roots(self, nodes: DataFrame) -> DataFrame:
        return self.steps.save(self.each(nodes, _root, "tree string, position bigint, size bigint, digest string"), "blocks")

    def paths(self, nodes: DataFrame) -> DataFrame:
        """``proof``, from each node up to its tree's root, and ``root``."""
        if nodes.where("size > 1").isEmpty():
            return nodes.select("tree", "position", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("root"))
        above = self.paths(self.roots(nodes))
        return self.steps.save(self.each(nodes, _proofs, "tree string, position bigint, proof array<string>, root string", above), "proofs")


def _in_block(work: Callable, levels: int, nodes: pa.Table, above: dict | None) -> pa.Table:
    """A block has all its levels if its tree has other blocks, else those up to a single node."""
    nodes = nodes.sort_by("position")
    levels = min(levels, (nodes["size"][0].as_py() - 1).bit_length())
    return work(nodes, levels, grow(nodes["digest"].to_pylist(), levels), above)


def _root(nodes: pa.Table, levels: int, tree: Node, above: None) -> pa.Table:
    first = nodes.slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist([{"tree": first["tree"], "position": first["position"] >> levels, "size": -(-first["size"] >> levels), "digest": tree.digest}])


def _proofs(nodes: pa.Table, levels: int, tree: Node, above: dict) -> pa.Table:
    proofs = pa.array([siblings(tree, levels, at) + above["proof"] for at in range(len(nodes))], pa.list_(pa.string()))
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "proof": proofs, "root": [above["root"]] * len(nodes)})


def _versions(nodes: pa.Table, levels: int, tree: Node, above: dict) -> pa.Table:
    found = [f or leaf for f, leaf in zip(nodes["found"].to_pylist(), nodes["digest"].to_pylist())]
    versions = [fold(with_leaf(tree, levels, at, leaf).digest, above["proof"]) for at, leaf in enumerate(found)]
    shared = {name: [above[name]] * len(nodes) for name in ("subroot", "root")}
    return pa.table({"key": nodes["key"], "leaf": nodes["digest"], "proof": _proofs(nodes, levels, tree, above)["proof"], **shared, "found_root": versions})


def check_records(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``records`` and hold a second reading of them against it.

    ``records`` has ``tree`` (string, the group), ``key`` (bigint, its order within the
    group), ``leaf`` (the record's digest) and ``found`` (its digest in the second
    reading, null if that is the same). Returns for each record:

    * ``key`` and ``leaf``;
    * ``proof``: level by level up to the root, the nodes that the record's ancestors
      are hashed with, as ``<`` (it stands on the left) or ``>`` and its digest, or ''
      where an ancestor has no other part;
    * ``subroot`` of its group and ``root`` of all;
    * ``found_root``: the root of the version in which only this record is as found.
      It differs from ``root`` exactly if the record does.

    Groups are in the order of their UTF-8 bytes, null first. Records with equal
    keys stand in the order of their digests, null keys first. An empty table gives no rows.
    """
    steps = Steps(records.sparkSession, "manifest")
    blocks = Blocks(steps, levels)
    # A null group needs a name of its own that comes before all others.
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree")
    leaves = steps.save(records.select(tree, "key", F.col("leaf").alias("digest"), "found"), "leaves")
    leaves = numbered(leaves, "tree", ["key", "digest"], steps)
    within = blocks.paths(blocks.roots(leaves))
    groups = within.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    groups = steps.save(numbered(groups, "tree", ["name"], steps), "groups")
    across = blocks.paths(groups).withColumnsRenamed({"proof": "upper", "root": "top"}).join(groups, ["tree", "position"])
    above = within.join(across.select(F.col("name").alias("tree"), "upper", "top"), "tree").select(
        "tree", "position", F.concat("proof", "upper").alias("proof"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )
    return blocks.each(leaves, _versions, "key bigint, leaf string, proof array<string>, subroot string, root string, found_root string", steps.save(above, "above"))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: the hex SHA-256 of its nodes' digests, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)
