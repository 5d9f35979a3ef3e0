"""Merkle manifest of a dataset: one digest that vouches for every document.

Each document is a leaf. Within a group of documents (a language), every run of
``FANOUT`` consecutive nodes is hashed into a parent until one node, the
group's subroot, is left; the subroots form a last tree whose top is the root.
Whoever holds the root can check one document of a copy from its siblings
alone.

A parent keeps a copy of its running hash before each child (a midstate). To
see what a changed child does to the parent, hashing resumes from the copy at
that child's place and takes in the new digest and the siblings to its right;
those to its left are never hashed again. A document's path to the root is
folded this way, level by level.

Trees are built in blocks of ``BLOCK`` neighbouring nodes, one task's
worth each, and the blocks' tops again as a tree, so neither a task nor the
driver holds more than a block, however large a group is. Only digests are
shuffled, never texts.

Null and odd input: a null column counts as ``-``. Documents without doc_id come
first, as does the group without a name; rows that share a doc_id are ordered
by digest. Empty and very long texts are leaves like others. Columns that the
leaf does not name have no influence. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.prefix import running_sums
from stockroom.session import materialize, share_code

FANOUT = 8
#: Neighbouring nodes that one task turns into a subtree.
BLOCK = FANOUT ** 4
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<slot: int, run: array<string>>>"
_PATH_ARROW = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))]))


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over the columns' values, each led by its length in bytes, so no two rows read alike."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


class Parent:
    """A node over a run of digests, with the hash states before each of them."""

    def __init__(self, children: Sequence[str]):
        self.children = [c.encode() for c in children]
        self.states = []
        running = hashlib.sha256()
        for child in self.children:
            self.states.append(running.copy())
            running.update(child)
        self.digest = running.hexdigest()

    def folded(self, slot: int, replacement: str) -> str:
        """The digest with another child at ``slot``."""
        running = self.states[slot].copy()
        running.update(replacement.encode())
        for child in self.children[slot + 1:]:
            running.update(child)
        return running.hexdigest()


def parents_by_level(digests: Sequence[str], size: int, block: int) -> list[list[Parent]]:
    """The levels above a block of nodes from a tree of ``size`` nodes; a whole tree ends in one parent."""
    levels: list[list[Parent]] = []
    left = min(size, block)
    while left > 1:
        levels.append([Parent(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [p.digest for p in levels[-1]]
        left = -(-left // FANOUT)
    return levels


def _with_paths(nodes: DataFrame, block: int) -> DataFrame:
    """Add to nodes (tree, place, size, digest) their ``path`` to the tree's top and the ``top`` digest.

    A step of the path is a node's slot in its run and the whole run.
    """
    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests = table.column("digest").to_pylist()
        levels = parents_by_level(digests, table.column("size")[0].as_py(), block)
        paths = [[{"slot": (i // FANOUT ** level) % FANOUT,
                   "run": [c.decode() for c in parents[i // FANOUT ** (level + 1)].children]}
                  for level, parents in enumerate(levels)] for i in range(len(digests))]
        top = levels[-1][0].digest if levels else digests[0]
        return (table.select(["tree", "place", "size", "digest"]).append_column("path", pa.array(paths, _PATH_ARROW))
                .append_column("top", pa.array([top] * len(digests))))

    own_block = F.floor(F.col("place") / block).cast("bigint")
    climbed = materialize(nodes.groupBy("tree", own_block.alias("_block")).applyInArrow(
        climb, f"tree string, place bigint, size bigint, digest string, path {_PATH}, top string"), "merkle-nodes")
    if climbed.where(F.col("size") > block).isEmpty():
        return climbed
    blocks = climbed.where(F.col("place") % block == 0).select(
        "tree", own_block.alias("place"), F.ceil(F.col("size") / block).cast("bigint").alias("size"),
        F.col("top").alias("digest"))
    above = _with_paths(blocks, block).select("tree", F.col("place").alias("_block"), F.col("path").alias("_above"),
                                       F.col("top").alias("_top"))
    return (climbed.withColumn("_block", own_block).join(above, ["tree", "_block"])
            .select("tree", "place", "size", "digest", F.concat("path", "_above").alias("path"),
                    F.col("_top").alias("top")))


def prove_documents(documents: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, group: str = "lang",
                    copy: Mapping[str, str] | None = None, block: int = BLOCK) -> DataFrame:
    """Build the manifest of ``documents`` and check a copy of every document against its root.

    ``copy`` names, for columns of the leaf, the column that holds the copy's value. Returns doc_id, leaf,
    subroot, root, proof_sha256 (over all siblings from the leaf up to the root), folded_root (the root that the
    copy leads to) and verified. ``block`` is a power of ``FANOUT``; it changes no digest.
    """
    share_code(documents.sparkSession)
    current = [(copy or {}).get(c, c) for c in columns]
    # A name for each group that no two share: null is "", others have a mark in front.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), tree.alias("tree"),
                              leaf_digest(columns).alias("leaf"), leaf_digest(current).alias("current"))
    one = F.lit(1).cast("bigint")
    placed = running_sums(leaves, ["tree"], [F.col("doc_id").asc_nulls_first(), "leaf"], {"place": one}, {"size": one})
    placed = materialize(placed.withColumn("place", F.col("place") - 1)
                         .withColumn("block", F.floor(F.col("place") / block).cast("bigint")), "merkle-leaves")

    def block_top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests, size = table.column("leaf").to_pylist(), table.column("size")[0].as_py()
        levels = parents_by_level(digests, size, block)
        return pa.table({"tree": table.column("tree")[:1], "place": table.column("block")[:1],
                         "size": pa.array([-(-size // block)]), "digest": [levels[-1][0].digest if levels else digests[0]]})

    blocks = _with_paths(placed.select("tree", "place", "block", "size", "leaf").groupBy("tree", "block").applyInArrow(
        block_top, "tree string, place bigint, size bigint, digest string"), block)
    subroots = blocks.where("place = 0").select(F.col("tree").alias("name"), F.col("top").alias("digest"))
    named = running_sums(subroots.withColumn("tree", F.lit("")), ["tree"], ["name"], {"place": one}, {"size": one})
    top = _with_paths(named.withColumn("place", F.col("place") - 1), block)
    names = named.select("name", (F.col("place") - 1).alias("place"))
    groups = top.join(names, "place").select(F.col("name").alias("tree"), F.col("path").alias("_above"),
                                             F.col("top").alias("root"))
    paths = blocks.join(groups, "tree").select("tree", F.col("place").alias("block"), F.col("top").alias("subroot"),
                                               "root", F.concat("path", "_above").alias("path"))

    def fold(table: pa.Table, above: pa.Table) -> pa.Table:
        table, shared = table.sort_by("place"), above.to_pylist()[0]
        leaves = table.column("leaf").to_pylist()
        levels = parents_by_level(leaves, table.column("size")[0].as_py(), block)
        higher = [(step["slot"], Parent(step["run"])) for step in shared["path"]]
        folded, proofs = [], []
        for i, digest in enumerate(table.column("current").to_pylist()):
            siblings = hashlib.sha256()
            steps = [((i // FANOUT ** k) % FANOUT, parents[i // FANOUT ** (k + 1)]) for k, parents in enumerate(levels)]
            for slot, parent in steps + higher:
                siblings.update(b"".join(parent.children[:slot] + parent.children[slot + 1:]))
                digest = parent.folded(slot, digest)
            folded.append(digest)
            proofs.append(siblings.hexdigest())
        same = [shared[c] for c in ("subroot", "root")]
        return pa.table({"doc_id": table.column("doc_id"), "leaf": table.column("leaf"),
                         **{c: [v] * len(folded) for c, v in zip(("subroot", "root"), same, strict=True)},
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == same[1] for f in folded]})

    return (placed.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        fold, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean"))
