"""A dataset manifest: one digest for a whole table, and a proof for each of its rows.

The rows of a source are the leaves of a hash tree, in order of their id. Every ``WIDTH``
consecutive nodes have their digests hashed to one node above, until one is left, the
source's root. The roots of all sources form a last tree in the same way. With its
siblings on the way up, a row shows that it belongs to the dataset: folding them
together gives the root again, unless the row was changed.

Trees are cut into superblocks of ``WIDTH ** HEIGHT`` leaves, so a source of any size
spreads over all tasks:

1. each superblock is reduced to its top; the tops form a tree that is smaller by that
   factor, which is treated the same way;
2. each superblock needs few nodes outside it, the siblings of the nodes above its top.
   Leaves and outer nodes are cogrouped by superblock, and one function finishes the
   local reduction, joins the proofs and folds them. Only digests are shuffled.

Nulls and odd rows: a null has a digest form of its own, apart from an empty text. Rows
without an id come first in their source, rows with the same id are ordered by their
digests. Rows without a source form a source, the first one. A tree of one leaf is that
leaf. An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.operators.grouped import Asc, with_position
from tessera.operators.keys import surrogate_keys
from tessera.session import materialize

#: Nodes that are hashed to one node above.
WIDTH = 16
#: Levels of a tree that one superblock holds.
HEIGHT = 3
#: The siblings of one node, at each level from the bottom, as joined digests.
PATH = "array<struct<before: string, after: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels(nodes: list[str], height: int | None) -> list[list[str]]:
    """The nodes and those above them: so many levels, or up to the root."""
    found = [nodes]
    while len(found[-1]) > 1 if height is None else len(found) <= height:
        last = found[-1]
        found.append([digest(last[i:i + WIDTH]) for i in range(0, len(last), WIDTH)])
    return found


def paths(nodes: list[str], height: int | None, outer: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each node the siblings before and behind it, level by level, and then ``outer``."""
    found = [outer]
    for level in reversed(levels(nodes, height)[:-1]):
        above, found = found, []
        for i in range(len(level)):
            start = i - i % WIDTH
            siblings = ("".join(level[start:i]), "".join(level[i + 1:start + WIDTH]))
            found.append([siblings, *above[i // WIDTH]])
    return found


def _in_superblocks(nodes: DataFrame, height: int) -> DataFrame:
    """Add each node's superblock, and whether that is the whole tree."""
    size = WIDTH**height
    # Written out, so that Spark can split a tree that holds very many of the nodes.
    large = materialize(nodes.groupBy("tree").agg((F.max("at") < size).alias("whole")), "manifest")
    return nodes.join(large, "tree").withColumn("superblock", F.floor(F.col("at") / size))


def _outer_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """``(tree, superblock, root, path)`` of the trees of ``nodes`` (tree, at, digest, ...)."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        whole = bool(block["whole"].iloc[0])
        tops = levels(block["digest"].tolist(), None if whole else height)[-1]
        return pd.DataFrame({
            "tree": block["tree"].iloc[:1], "at": block["superblock"].iloc[:1], "digest": tops, "whole": whole,
        })

    tops = materialize(
        nodes.select("tree", "superblock", "at", "digest", "whole").groupBy("tree", "superblock")
        .applyInPandas(top, "tree string, at bigint, digest string, whole boolean"),
        "manifest",
    )
    done = tops.where("whole").select(
        "tree", F.col("at").alias("superblock"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path")
    )
    rest = tops.where("NOT whole").drop("whole")
    if rest.isEmpty():
        return done
    return done.unionByName(_with_paths(rest, height).withColumnRenamed("at", "superblock"))


def _with_paths(nodes: DataFrame, height: int) -> DataFrame:
    """``(tree, at, root, path)`` of each of ``nodes`` (tree, at, digest)."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        outer = [(s["before"], s["after"]) for s in above["path"].iloc[0]]
        found = paths(block["digest"].tolist(), None if block["whole"].iloc[0] else height, outer)
        return pd.DataFrame({
            "tree": block["tree"], "at": block["at"], "root": above["root"].iloc[0],
            "path": [[{"before": b, "after": a} for b, a in path] for path in found],
        })

    nodes = materialize(_in_superblocks(nodes, height), "manifest")
    found = nodes.groupBy("tree", "superblock").cogroup(_outer_nodes(nodes, height).groupBy("tree", "superblock"))
    return materialize(found.applyInPandas(join, f"tree string, at bigint, root string, path {PATH}"), "manifest")


def with_proofs(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Proofs for ``leaves`` with the columns ``source, id, leaf, offered``.

    ``offered`` is the digest that a row has when it is checked, equal to ``leaf`` if
    nothing changed. Returns ``(id, leaf, subroot, root, proof_sha256, folded_root)``: the
    roots of the source and the dataset, a digest of all siblings from the bottom to the
    root, and the root that follows from ``offered`` and these siblings.
    """
    # A null source comes first, and sorts apart from every text.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    rows = materialize(leaves.select(tree.alias("tree"), "id", F.col("leaf").alias("digest"), "offered"), "manifest")
    placed = with_position(rows, ["tree"], [Asc("id", nulls_first=True), Asc("digest")], "at")
    placed = materialize(_in_superblocks(placed.withColumn("at", F.col("at") - 1), height), "manifest")

    within = materialize(_outer_nodes(placed, height), "manifest")
    subroots = within.groupBy("tree").agg(F.first("root").alias("digest"))
    numbered = materialize(surrogate_keys(subroots, ["tree"], "at").withColumn("at", F.col("at") - 1), "manifest")
    last = _with_paths(numbered.select(F.lit("").alias("tree"), "at", "digest"), height).select(
        "at", F.col("root").alias("top"), F.col("path").alias("last")
    )
    outer = within.join(numbered.select("tree", "at").join(last, "at"), "tree").select(
        "tree", "superblock", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("path", "last").alias("path"),
    )

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        outer = [(s["before"], s["after"]) for s in above["path"].iloc[0]]
        proofs, folded = [], []
        found = paths(block["digest"].tolist(), None if block["whole"].iloc[0] else height, outer)
        for node, path in zip(block["offered"], found, strict=True):
            proofs.append(digest(part for siblings in path for part in siblings))
            for before, after in path:
                node = digest((before, node, after))
            folded.append(node)
        return pd.DataFrame({
            "id": block["id"], "leaf": block["digest"], "subroot": above["subroot"].iloc[0],
            "root": above["root"].iloc[0], "proof_sha256": proofs, "folded_root": folded,
        })

    kind = leaves.schema["id"].dataType.simpleString()
    return placed.groupBy("tree", "superblock").cogroup(outer.groupBy("tree", "superblock")).applyInPandas(
        finish, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )


def documents_with_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof, checked after the letters A-Z of one text in five were changed.

    A document is verified if its proof still leads to the root, so exactly the changed
    ones fail.
    """
    documents = read_table(spark, source_dir, "documents")
    fields = {f: F.col(f) for f in FIELDS}
    leaf = leaf_digest(fields.values())
    lowered = fields | {"text": F.translate("text", ascii_uppercase, ascii_lowercase)}
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = with_proofs(documents.select(
        "source", F.col("doc_id").alias("id"), leaf.alias("leaf"),
        F.when(changed, leaf_digest(lowered.values())).otherwise(leaf).alias("offered"),
    ))
    return found.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
