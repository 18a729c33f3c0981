"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.session import materialize_once


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (columns ``a``, ``b``) can reach.

    Returns ``node`` and ``component``, one row for each node.  Every round
    ties all neighbours of a node to the least of them, first the greater
    neighbours and then the lesser ones, until each component is a star around
    its least node.  The number of rounds grows with the logarithm of the
    longest path.  A node that is tied to many others is never gathered: its
    least neighbour is an aggregate that is joined back.

    Edges with a null end are ignored; an edge from a node to itself makes the
    node a component.
    """
    nodes = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    single = nodes.where("a = b").select("a", "b")
    links = materialize_once(nodes.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        links = materialize_once(_lesser_star(_greater_star(links)))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (stars.unionAll(links.select("b", "b")).unionAll(single.select("a", "b"))
            .groupBy("node").agg(F.min("component").alias("component")))


def _greater_star(links: DataFrame) -> DataFrame:
    """Tie each node's greater neighbours to the least of the node and its neighbours."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())


def _lesser_star(links: DataFrame) -> DataFrame:
    """Tie each node and its lesser neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
