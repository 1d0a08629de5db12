"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from membermart.session import written


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the least node that it can reach: node, component.

    Alternates two steps on the list of links until it no longer changes: each node hands
    its larger neighbours, then its smaller ones, over to its least neighbour. Chains halve
    with every round, so rounds grow with the logarithm of a chain's length. A node with
    very many links costs one aggregation and a join that Spark can split; its pairs of
    neighbours are never formed. Each round is written to the shared checkpoint folder.
    Links with a null end are left out; a node linked only with itself gets no row.
    """
    edges = written(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(nearest, "u")
                  .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = (larger.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                   .select("e.*").where("hi != lo").distinct())
        edges = written(smaller, "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of a set of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", ident: str = "ident") -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` holds one column ``node``; ``edges`` says which identifiers a node has
    (``node``, ``ident``). Nodes are connected when a chain of shared identifiers links
    them. All nodes of an identifier are linked with its least node, not with each other,
    so an identifier shared by millions of nodes adds as many links as it has nodes.
    """
    pairs = edges.select(F.col(node).alias("_node"), F.col(ident).alias("_ident")).distinct()
    least = pairs.groupBy("_ident").agg(F.min("_node").alias("_least"))
    labels = link_components(pairs.join(least, "_ident"), "_node", "_least")
    return (nodes.select(F.col(node).alias("node")).distinct().join(labels, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))
