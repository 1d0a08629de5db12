"""Connected components: long chains, shared identifiers, random graphs."""

import random

from pyspark.sql import functions as F

from membermart.operators.graph import connected_components, link_components


def plain_components(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_random_graphs(spark):
    rng = random.Random(9)
    edges = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(330)]
    got = {r.node: r.component for r in link_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = plain_components(edges)
    assert {x: got.get(x, x) for x in expected} == expected


def test_long_chain_and_shared_identifier(spark):
    chain = spark.range(1000).select(F.explode(F.array("id", F.col("id") + 1)).alias("node"),
                                     F.concat(F.lit("c"), "id").alias("ident"))
    shared = spark.range(5000, 105000).select(F.col("id").alias("node"), F.lit("phone").alias("ident"))
    edges = chain.union(shared)
    labels = connected_components(edges.select("node"), edges)
    assert {(r.component, r["count"]) for r in labels.groupBy("component").count().collect()} == \
        {(0, 1001), (5000, 100000)}
