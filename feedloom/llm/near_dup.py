"""Near-duplicate documents by MinHash with banding, confirmed on full shingle sets.

1. Every text becomes its set of distinct five-word shingles; equal sets form one class.
2. A class gets 128 universal-hash minima, cut into 32 bands of 4. Classes that agree on a
   band share a bucket: two sets with similarity 0.75 miss every bucket five times in a
   million.
3. In each bucket every class is compared with the smallest one: minima first, then, if
   these allow the similarity, the full sets. Connected components follow.
4. Buckets still spread over several components are compared in full, in blocks, so a link
   is found although neither end is near the bucket's smallest class.

No step expands a group into its pairs, and a bucket of any size is read in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from feedloom.llm import words
from feedloom.operators.components import components
from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
#: classes of one bucket compared with one another in a task
BLOCK_ROWS = 2000
#: agreeing minima of 128 below which a similarity of 0.75 is over five deviations away
LEAST_AGREEING = 70

_random = np.random.default_rng(75)
_FACTORS = _random.integers(0, 2**63, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**64, (BANDS * ROWS, 1), dtype=np.uint64)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = words.Words(texts, words.WHITE_SPACE)
    runs = found.runs(SHINGLE_WORDS)
    for first, last in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(runs[first:last - SHINGLE_WORDS + 1])
        elif last > first:
            yield np.array([found.text_run(first, last)])
        else:
            yield np.zeros(0, dtype=np.uint64)


def _minima(shingles: np.ndarray) -> bytes:
    """The upper halves of the smallest value of each universal hash function."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS * shingles[k:k + 1024] + _SHIFTS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u4").tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.parts(batch, "text"):
            sets = list(_shingle_sets(part.column("text")))
            prints = [(int(words.mix(s).sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(words.mix(s + np.uint64(1))))) for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([f"{a:016x}{b:016x}" if len(s) else None for s, (a, b) in zip(sets, prints, strict=True)], pa.string()),
                pa.array([_minima(s) if len(s) else None for s in sets], pa.binary()),
            ], names=["id", "n_shingles", "content", "minima"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.parts(batch, "text"):
            sets = [words.signed(s) for s in _shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


@F.pandas_udf(IntegerType())
def _agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many minima two signatures have in common."""
    if not len(a):
        return pd.Series([], dtype="int32")
    x, y = (np.frombuffer(b"".join(s), dtype="<u4").reshape(len(s), -1) for s in (a, b))
    return pd.Series((x == y).sum(axis=1).astype("int32"))


def _similar(common, a, b):
    return 100 * common >= SIMILARITY_PERCENT * (a + b - common)


def _links_between(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different components among the classes of one bucket's block pair.

    Every class outside the largest component is held against all others through the
    postings of its shingles; one link is enough to join two components.
    """
    rows = rows.drop_duplicates("id")
    sets = rows["shingles"].to_list()
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    owner, at = owner[order], np.concatenate([[0], np.cumsum(np.bincount(codes))])
    ids, part = rows["id"].to_numpy(), rows["component"].to_numpy()
    kinds, of = np.unique(part, return_inverse=True)
    largest = np.bincount(of).argmax()
    begins = np.concatenate([[0], np.cumsum(sizes)])
    out = []
    for x in np.flatnonzero(of != largest):
        own = codes[begins[x]:begins[x + 1]]
        common = np.bincount(np.concatenate([owner[at[c]:at[c + 1]] for c in own]), minlength=len(sets))
        near = np.flatnonzero(_similar(common, sizes[x], sizes) & (of != of[x]))
        for y in near[np.unique(of[near], return_index=True)[1]]:
            out.append((ids[x], ids[y]))
    return pd.DataFrame(out, columns=["u", "v"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or
    more, directly or through others.

    Words are runs without white space, A-Z taken as a-z. A text of one to four words is a
    single shingle; a null, empty or blank text has none and is like no other. Returns one
    row per input row: the id, ``n_shingles``, ``component_id`` (smallest id of the group,
    the own id if alone) and ``kept`` (true for the row that stands for its group). Rows
    that repeat an id and text are the same document and stay together; a row without id
    joins its equals' group but never stands for it. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = saved(source.mapInArrow(_sketch, "id long, n_shingles long, content string, minima binary"), "near_dup")
    classes = saved(
        sketches.where(F.col("content").isNotNull() & F.col("id").isNotNull())
        .groupBy("content").agg(F.min(F.struct("id", "minima")).alias("least")).select("content", "least.*"),
        "near_dup")

    width = 4 * ROWS
    bands = classes.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.substring("minima", 1 + b * width, width)) for b in range(BANDS)])).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    members = saved(bands.join(shared, "bucket"), "near_dup")

    involved = members.select("id").distinct()
    shingles = saved(source.join(broadcast_if_small(involved), "id", "left_semi").dropDuplicates(["id"])
                     .mapInArrow(_sets, "id long, shingles array<long>"), "near_dup")
    a, b = (classes.select(F.col("id").alias(k), F.col("minima").alias(f"minima_{k}")) for k in ("id", "first"))
    likely = (members.where("id != first").select("id", "first").distinct().join(a, "id").join(b, "first")
              .where(_agreeing("minima_id", "minima_first") >= LEAST_AGREEING).select("id", "first"))
    common = F.size(F.array_intersect("shingles", "others"))
    stars = (likely.join(shingles, "id")
             .join(shingles.select(F.col("id").alias("first"), F.col("shingles").alias("others")), "first")
             .where(_similar(common, F.size("shingles"), F.size("others"))).select("id", "first"))
    stars = saved(stars, "near_dup")

    linked = components(stars)
    placed = members.join(linked.withColumnRenamed("vertex", "id"), "id", "left").select(
        "bucket", "id", "size", F.coalesce("component", "id").alias("component"))
    # buckets with the same members are compared once
    open_buckets = (placed.groupBy("bucket")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.first("size").alias("size"),
                         F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
                    .where("low < high").groupBy("size", "who").agg(F.min("bucket").alias("bucket")).select("bucket"))
    n_blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), n_blocks).cast("int")
    blocks = (placed.join(open_buckets, "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
              .select("bucket", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    rest = (blocks.join(shingles, "id").groupBy("bucket", "i", "j")
            .applyInPandas(_links_between, "u long, v long"))
    groups = components(linked.select(F.col("vertex").alias("u"), F.col("component").alias("v")).union(rest))

    by_content = classes.select("content", "id").join(groups.withColumnRenamed("vertex", "id"), "id", "left").select(
        "content", F.coalesce("component", "id").alias("component"))
    return sketches.join(by_content, "content", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
