"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges(a, b)``: columns ``node`` and
    ``component``, the component's smallest node.

    Alternates two steps until the graph is a set of stars: link each node's
    larger neighbours to its smallest neighbour, then its smaller neighbours
    and itself to the smallest. Either step keeps the components and the number of
    edges in bounds, and a hub's neighbours are reduced to their minimum
    before the shuffle. Every round is checkpointed to the shared folder, so
    a lost executor costs one round. Edges with a NULL end are ignored.
    """
    edges = _checkpoint(_distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                  .where("a is not null and b is not null")))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = linked.groupBy("a").agg(F.min("b").alias("least"))
        joined = linked.join(least, "a")
        edges = _checkpoint(_distinct(joined.select("a", F.col("least").alias("b"))
                                      .union(joined.select(F.col("b").alias("a"), F.col("least").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
