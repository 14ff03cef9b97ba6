"""Graph jobs over link tables: connected components and PageRank.

Both iterate joins and aggregations over an edge DataFrame. Lineage is cut in the cluster's
shared folder every round, so a lost executor recomputes at most one round and the plan does
not grow with the rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.tags import split_tags
from feedloom.session import BROADCAST_LIMIT_BYTES, broadcast_if_small, use_shared_checkpoints, written
from feedloom.operators.components import components
from feedloom.operators.events import events
from feedloom.operators.tags import questions

#: upper bound of one (vertex number, share) row's size, and rounds that ranks usually take
SHARE_BYTES, USUAL_ROUNDS = 48, 20


def _labels(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``left`` and ``label``, the smallest vertex linked with it, for every row of ``vertices``."""
    found = components(links).select(F.col("vertex").alias("left"), "component")
    return vertices.select("left").distinct().join(found, "left", "left").select("left", F.coalesce("component", "left").alias("label"))


def bipartite_components(edges: DataFrame, left_vertices: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph, labelled by the smallest left vertex.

    ``edges`` has columns ``left`` and ``right``; ``left_vertices``
    has ``left`` for every left vertex, linked or not. Each right vertex is replaced by links from its
    neighbours to the smallest of them, which connects the same vertices. Returns ``left``, ``label``.
    """
    least = written(edges.groupBy("right").agg(F.min("left").alias("least")), "components")
    return _labels(left_vertices, edges.join(broadcast_if_small(least), "right").select("left", "least"))


def repo_actor_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actors grouped into communities linked through the repositories they act on;
    each component is labelled by its smallest actor id."""
    ev = events(spark, base_dir).select(F.col("actor.id").alias("left"), F.col("repository.url").alias("right"))
    links = written(ev.where(F.col("left").isNotNull()).distinct(), "components")
    return bipartite_components(links.where(F.col("right").isNotNull()), links).select(
        F.col("left").alias("actor_id"), F.col("label").alias("component_id"))


def tag_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags grouped into components linked by shared questions; each component is
    labelled by its smallest tag by code point. Links are made within each question's row."""
    tags = F.filter(split_tags(F.col("tags")), lambda t: t != F.lit(""))
    links = questions(spark, base_dir).select(tags.alias("tags")).select(F.explode("tags").alias("left"), F.array_min("tags").alias("least"))
    links = written(links.distinct(), "components")
    return _labels(links, links).select(F.col("left").alias("tag"), F.col("label").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-4,
             check_every: int = 5) -> DataFrame:
    """PageRank on an undirected graph given as distinct ``src``/``dst`` pairs (each
    pair once; both directions are used). Returns ``vertex``, ``rank``, summing to 1; a graph
    without edges has no ranks.

    Every round joins ranks to edges, sends ``rank / degree`` along each edge and sums per
    vertex (combined map-side). Ranks start proportional to degree, the exact answer without
    damping on an undirected graph. Each round then goes beyond the sums, away from the ranks
    two rounds ago (Chebyshev's acceleration of the power iteration), which takes about a third
    of the rounds. Every ``check_every`` rounds the ranks are compared with their sums; iteration stops once
    none differs by more than ``tol`` of itself. The error left is at most ``tol / (1 - damping)``
    of a rank, inside 0.1%.
    """
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    # rounds work on numbers in place of the vertices
    vertices = both.groupBy(F.col("u").alias("vertex")).agg(F.count("*").alias("deg")).withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()
    n, total_degree = vertices.agg(F.count("*"), F.sum("deg")).first()
    if not n:
        return vertices.select("vertex", F.lit(0.0).alias("rank"))
    links = edges.join(vertices.select(F.col("vertex").alias("src"), F.col("id").alias("a")), "src").join(
        vertices.select(F.col("vertex").alias("dst"), F.col("id").alias("b")), "dst").select("a", "b").checkpoint()
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    base = (1.0 - damping) / n
    # shares are broadcast only where those of all rounds together fit the limit; the hint keeps
    # larger ones from being broadcast in every round
    small = n * SHARE_BYTES * USUAL_ROUNDS <= BROADCAST_LIMIT_BYTES
    start = F.col("deg") / F.lit(float(total_degree))
    ranks = vertices.select("id", "deg", start.alias("rank"), start.alias("before"))
    weight = 1.0
    for i in count(1):
        share = ranks.select(F.col("id").alias("u"), (F.col("rank") / F.col("deg")).alias("share"))
        sums = both.join(share.hint("broadcast" if small else "shuffle_hash"), "u").groupBy(F.col("v").alias("id")).agg(F.sum("share").alias("s"))
        new = F.lit(base) + F.lit(damping) * F.col("s")  # every vertex has an edge
        ranks = ranks.join(sums.hint("shuffle_hash"), "id").select(
            "id", "deg", (F.col("before") + F.lit(weight) * (new - F.col("before"))).alias("rank"), F.col("rank").alias("before"),
            (F.abs(new - F.col("rank")) / new).alias("gap")).checkpoint()
        weight = 1 / (1 - damping ** 2 * (0.5 if i == 1 else weight / 4))
        if i % check_every == 0 and ranks.agg(F.max("gap")).first()[0] < tol:
            break
    return ranks.join(vertices, "id").select("vertex", "rank")


def actor_repo_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of actors and repositories on the graph linking actors to the
    repositories they act on (one undirected edge per distinct pair)."""
    use_shared_checkpoints(spark)
    ev = events(spark, base_dir).where(F.col("actor.id").isNotNull() & F.col("repository.url").isNotNull())
    edges = ev.select(
        F.concat(F.lit("a:"), F.col("actor.id").cast("string")).alias("src"),
        F.concat(F.lit("r:"), F.col("repository.url")).alias("dst"),
    ).distinct()
    ranks = pagerank(edges)
    return ranks.select(
        F.when(F.col("vertex").startswith("a:"), F.lit("actor")).otherwise(F.lit("repo")).alias("kind"),
        F.substring(F.col("vertex"), 3, 1 << 30).alias("vertex"),
        "rank",
    )
