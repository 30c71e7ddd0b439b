"""Connected components of a large undirected graph, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import saved


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. Edges have a > b."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
            .unionByName(smallest.select("a", F.col("m").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long); root is the component's smallest node.

    Alternates two star operations until the edges are stars around each component's smallest node;
    their number grows with the logarithm of the longest path. Neighbour lists are never gathered:
    a node with very many edges is an aggregation key and a splittable join key. Null or equal ends
    add nothing; an empty table gives an empty result.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = saved(_smaller_to_smallest(_to_smallest(edges).distinct()).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
