"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.session import saved


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``low``, the smallest b of each a; a join, so that a hub's edges stay spread."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def _settled(edges: DataFrame) -> bool:
    """Whether each first end has one edge, to an id that is no first end: then every component is a star."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into"))
    ends = ends.union(edges.select(F.col("b").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    return not ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).agg(F.count_if(F.expr("out > 1 or out = 1 and into = 1"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component): for each end of a link, the smallest id that it reaches.

    ``links`` has two long columns ``a`` and ``b``.  Ids without a link to
    another id do not appear.  Alternates two steps that keep all components:
    larger neighbours, then smaller ones, are tied to the smallest neighbour,
    until every component is a star.  Each round is written to the checkpoint
    folder, so a lost executor costs one round at most.
    """
    edges = saved(links.select("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        smaller = _with_smallest(larger)
        edges = saved(smaller.select("a", F.col("low").alias("b")).union(smaller.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
