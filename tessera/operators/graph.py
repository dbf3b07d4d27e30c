"""Connected components of an entity graph with the large-star / small-star method.

Nodes are entity ids (orderable); a link value (a shared customer number)
joins every id that carries it. Each link value's ids are first attached to
the smallest of them, a star, so a link shared by many ids adds one edge per
id rather than one per pair. The id graph is then shrunk by alternating two
rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):

* large-star: every node attaches its larger neighbours to the smallest node
  of its neighbourhood;
* small-star: every node attaches itself and its smaller neighbours to the
  smallest of them.

Edges are kept as (larger, smaller) pairs. The alternation reaches a fixed
point after O(log^2 n) rounds, where every component is a star around its
smallest id. Each round is a grouped minimum (partial aggregation) and a join,
and its edge set is written to the shared checkpoint folder, so lineage stays
one round long and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    n = _both_directions(edges)
    m = n.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        n.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    n = _both_directions(edges).where(F.col("v") <= F.col("u"))
    m = n.groupBy("u").agg(F.min("v").alias("m"))
    attached = n.join(m, "u")
    return (
        attached.select(F.col("v").alias("a"), F.col("m").alias("b"))
        .unionByName(attached.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free hash of an edge set, to see whether a round changed it."""
    h = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(h)).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` but the roots themselves.

    ``edges`` has columns ``a`` and ``b`` with ``a > b``; the root is the
    smallest node that can be reached.
    """
    current = materialize(edges.select("a", "b").distinct(), "graph-edges")
    state = _state(current)
    while state[0]:
        step = materialize(_small_star(materialize(_large_star(current), "graph-edges")), "graph-edges")
        before, state, current = state, _state(step), step
        if before == state:
            break
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, component)``: each node's smallest connected node.

    ``edges`` holds ``node`` (orderable ids) and ``link`` columns; rows with a
    NULL link still introduce their node, as a component of its own.
    """
    edges = edges.where(F.col(node).isNotNull())
    links = edges.where(F.col(link).isNotNull()).select(F.col(node).alias("a"), link)
    centre = links.groupBy(link).agg(F.min("a").alias("b"))
    roots = component_roots(links.join(centre, link).where("a != b"))
    nodes = edges.select(F.col(node).alias("node")).distinct()
    return nodes.join(roots, "node", "left").select(
        F.col("node").alias(node), F.coalesce("root", "node").alias("component")
    )
