"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree halves its nodes again and again near the median of a random projection; vectors
close to a cut go to both sides. Vectors are compared only inside leaves. The recursion
works on projections alone, so vectors are read once for these and once for the leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.components import components
from feedloom.llm.storage import saved
from feedloom.sources.tables import read_table

LEAST_COSINE = 0.98
TREES = 8
#: nodes with more vectors are split
LEAF_ROWS = 512
#: vectors of a leaf that cannot be split are compared in blocks of this size
BLOCK_ROWS = 1024
#: standard deviation of the projected distance of a pair that is just linked
PAIR_SPREAD = math.sqrt(2 * (1 - LEAST_COSINE))
#: a node whose middle half is narrower than this many of these deviations to both sides is a
#: group of near copies and is not cut on that line
LEAST_SPREAD = 1.5


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _projections(levels: int):
    """A task's function that adds, per tree and level, the projection on a random line, in
    units of a linked pair's spread."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            out = np.zeros((batch.num_rows, TREES * levels), dtype=np.float32)
            for n in np.unique(size):
                at = np.flatnonzero(size == n)
                lines = np.random.default_rng(int(n)).standard_normal((int(n), TREES * levels))
                out[at] = _unit(batch.column("vector").take(pa.array(at))) @ lines / PAIR_SPREAD
            offsets = np.arange(0, out.size + 1, TREES * levels, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("node"), pa.ListArray.from_arrays(offsets, out.ravel())],
                names=["id", "node", "places"])

    return run


def _spill(cuts: int) -> float:
    """Half the spill zone of every cut where vectors pass ``cuts`` of them.

    The zone around the median of a projection, about normal with deviation 1, holds 0.8 times
    this half width of the rows. Narrowing it as trees get deeper lets a vector end in two leaves
    of a tree on average, at any size of the table."""
    return min(LEAST_SPREAD, math.log(2) / (0.8 * max(1, cuts)) / PAIR_SPREAD)


def _forest(vectors: DataFrame) -> DataFrame:
    """The leaves (``id``, ``leaf``) of every vector in all trees."""
    cuts = max(0, math.ceil(math.log2(max(1, vectors.count()) / LEAF_ROWS)))
    levels, spill = cuts + 6, _spill(cuts)
    placed = (vectors.select("id", "vector", "size", F.xxhash64("label", "size").alias("node"))
              .mapInArrow(_projections(levels), "id long, node long, places array<float>"))
    trees = F.explode(F.array(*[
        F.struct(F.xxhash64("node", F.lit(t)).alias("node"), F.slice("places", 1 + t * levels, levels).alias("places"))
        for t in range(TREES)])).alias("t")
    rows, leaves = saved(placed.select("id", trees).select("id", "t.*"), "near_vectors"), None
    for level in range(levels):
        place = F.col("places")[level]
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.percentile_approx(place, [0.25, 0.5, 0.75]).alias("q"))
        # a cut through a group of near copies is left to the next level
        cut = F.when((F.col("q")[0] < F.col("q")[1] - LEAST_SPREAD) & (F.col("q")[2] > F.col("q")[1] + LEAST_SPREAD), F.col("q")[1])
        rows = rows.join(nodes.select("node", "n", cut.alias("cut")), "node")
        done = rows.where(F.col("n") <= LEAF_ROWS).select("id", F.col("node").alias("leaf"))
        leaves = done if leaves is None else leaves.union(done)
        sides = (F.when(F.col("cut").isNull(), F.array("node"))
                 .when(place < F.col("cut") - spill, F.array(F.xxhash64("node", F.lit(0))))
                 .when(place > F.col("cut") + spill, F.array(F.xxhash64("node", F.lit(1))))
                 .otherwise(F.array(F.xxhash64("node", F.lit(0)), F.xxhash64("node", F.lit(1)))))
        rows = saved(rows.where(F.col("n") > LEAF_ROWS).select("id", F.explode(sides).alias("node"), "places"), "near_vectors")
        if rows.isEmpty():
            return leaves
    return leaves.union(rows.select("id", F.col("node").alias("leaf")))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches through links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(table: pa.Table) -> pa.Table:
    """Links inside one leaf, or between two of its blocks. A pair that shares several
    leaves counts in the first of them only."""
    table = table.combine_chunks().sort_by("id")
    ids, own, copies = (table.column(c).to_numpy() for c in ("id", "own", "copies"))
    leaf, i, j = (table.column(c)[0].as_py() for c in ("leaf", "i", "j"))
    unit = _unit(table.column("vector").combine_chunks())
    a, b = np.nonzero(np.triu(unit @ unit.T >= LEAST_COSINE, 1))
    if i != j:
        a, b = (x[own[a] != own[b]] for x in (a, b))
    root = _roots(len(ids), a, b)
    lists = table.column("leaves").to_pylist()
    width = max(map(len, lists))
    # padding differs by row, so it never matches
    grid = np.array([[*x, *[None] * (width - len(x))] for x in lists], dtype=object)
    known = np.array([[v is not None for v in x] for x in grid])
    grid = np.where(known, grid, 0).astype(np.int64)
    others = np.zeros(len(ids), dtype=np.int64)
    for k in range(0, len(a), 20_000):
        x, y = a[k:k + 20_000], b[k:k + 20_000]
        shared = (grid[x][:, :, None] == grid[y][:, None, :]) & known[x][:, :, None] & known[y][:, None, :]
        first = np.where(shared.any(axis=2), grid[x], np.iinfo(np.int64).max).min(axis=1) == leaf
        np.add.at(others, x[first], copies[y[first]])
        np.add.at(others, y[first], copies[x[first]])
    linked = np.unique(np.concatenate([a, b]))
    return pa.table({"id": ids[linked], "others": others[linked], "root": ids[root[linked]]})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is 0.98 or more, and group them.

    Equal vectors are compared as one. Returns one row per input row: the id, ``n_links``
    (other rows linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (true where that is the own id). Vectors that are null, empty, zero or hold a
    null or non-finite component, and rows without label, link with nothing; vectors of
    different length are never linked. Every link that is reported has been computed in
    double precision; a linked pair is missed only if all trees separate it. For a pair at the
    limit of 0.98 that is expected once in thousands at a million vectors, and for 3 in 100
    at ten billion; closer pairs are missed less.
    """
    infinite = float("inf")
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd & F.exists("vector", lambda x: x != 0)
    classes = saved(source.where(usable & F.col("id").isNotNull()).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("size", F.size("vector")), "near_vectors")

    leaves = saved(_forest(classes).distinct(), "near_vectors")
    of_vector = leaves.groupBy("id").agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
    n_blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    sizes = leaves.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
    tasks = (leaves.join(sizes, "leaf").withColumn("own", F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
             .select("id", "leaf", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    rows = tasks.join(classes.select("id", "vector", "copies").join(of_vector, "id"), "id")
    links = saved(rows.groupBy("leaf", "i", "j").applyInArrow(_compare, "id long, others long, root long"), "near_vectors")

    counts = links.groupBy("id").agg(F.sum("others").alias("others"))
    groups = components(links.select("id", "root")).withColumnRenamed("vertex", "id")
    found = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return source.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
