"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import written


def _links(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _links(both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a vertex and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _links(moved.union(least.select("u", F.col("m").alias("v"))))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected links.

    ``edges`` has two columns of one type, the ends of each link; nulls, loops and
    repeated links are ignored. Returns ``vertex`` and ``component`` (the smallest vertex
    reachable) for every vertex that is not the smallest of its component. The steps run
    until the links no longer change, in a number of rounds that grows with the logarithm
    of the size. Minima are combined before the shuffle, and the joins have one row per
    vertex on one side, so adaptive execution can split a vertex with very many links.
    """
    u, v = edges.columns
    now = written(_links(edges.select(F.col(u).alias("u"), F.col(v).alias("v")).dropna()), "components")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = None
    while (current := state(now)) != before:
        before = current
        now = written(_small_star(_large_star(now)), "components")
    return now.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
