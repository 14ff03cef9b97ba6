"""Benchmark passages in training documents, found by winnowing.

Both sides keep, for each window of ten words, the smallest hash of its six five-word
grams. Equal windows keep equal hashes, so joining on them misses no shared run of ten
words; a hit is then extended to the whole window. Items of fewer than ten words are
windows of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: benchmark fingerprints up to which tasks drop windows without a partner by themselves
SHARED_PRINTS = 4_000_000

_WINDOWS = "array<struct<print: long, whole: long, first: int, length: int>>"
_WINDOW_TYPE = pa.list_(pa.struct([("print", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()), ("length", pa.int32())]))


def _windows(text: words.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and full hash of the window at each word position."""
    whole = text.runs(length)
    if length < WINDOW_WORDS:
        return whole, whole
    grams = text.runs(GRAM_WORDS)
    prints = grams[:len(whole)].copy()
    for k in range(1, length - GRAM_WORDS + 1):
        np.minimum(prints, grams[k:k + len(whole)], out=prints)
    return prints, whole


def _fingerprints(lengths: list[int] | None, known) -> object:
    """A task's function. ``lengths``: the windows wanted of each text; None: ten words, or
    all of a shorter text. ``known``: broadcast sorted fingerprints to keep, or None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = None if known is None else known.value
        for part in (p for b in batches for p in words.parts(b, "text")):
            text = words.Words(part.column("text"), words.NOT_ALPHANUMERIC)
            counts = np.diff(text.bounds)
            found = []
            for length in lengths or [*range(1, WINDOW_WORDS + 1)]:
                prints, whole = _windows(text, length)
                at = np.arange(len(whole)) if keep is None else np.flatnonzero(
                    keep[np.minimum(np.searchsorted(keep, prints), len(keep) - 1)] == prints)
                owner = np.searchsorted(text.bounds, at, side="right") - 1
                fits = at + length <= text.bounds[owner + 1]
                if lengths is None and length < WINDOW_WORDS:
                    fits &= counts[owner] == length
                at, owner = at[fits], owner[fits]
                found.append((owner, prints[at], whole[at], at - text.bounds[owner], np.full(len(at), length)))
            owner, prints, whole, first, length = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(owner, kind="stable")
            values = pa.StructArray.from_arrays([
                pa.array(words.signed(prints[order])), pa.array(words.signed(whole[order])),
                pa.array(first[order].astype(np.int32)), pa.array(length[order].astype(np.int32))], fields=list(_WINDOW_TYPE.value_type))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=["id", "n_words", "windows"])

    return run


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", least_words: int = 1) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, A-Z taken as a-z. A passage
    is ten consecutive words of an item, or a whole item of fewer words (left out if it has
    fewer than ``least_words``). Returns one row per document: the id, ``n_words``, ``hits``
    (word positions of the passages, sorted, ends exclusive), ``n_hit`` (words in any of
    them) and ``items`` (ids of the items hit, as sorted strings). Null or empty texts and
    items have no words and hit nothing; repeated items count once by their id. Ids of
    documents should be unique: rows that share an id share their hits.
    """
    def source(df: DataFrame, key: str, text: str) -> DataFrame:
        return df.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text"))

    schema = f"id string, n_words long, windows {_WINDOWS}"
    wanted = saved(
        source(items, item_id_col, item_text_col).mapInArrow(_fingerprints(None, None), schema)
        .select(F.col("id").alias("item"), F.explode("windows").alias("w"))
        .select("item", "w.print", "w.whole", "w.length").where(F.col("length") >= least_words).distinct(),
        "decontamination")
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect()) or [WINDOW_WORDS]
    prints = wanted.select("print").distinct()
    known = None
    if prints.count() <= SHARED_PRINTS:
        values = np.array([r[0] for r in prints.collect()] or [0], dtype=np.int64).view(np.uint64)
        known = docs.sparkSession.sparkContext.broadcast(np.sort(values))

    kind = docs.schema[id_col].dataType.simpleString()
    scanned = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(_fingerprints(lengths, known), f"id {kind}, n_words long, windows {_WINDOWS}"), "decontamination")
    passages = (scanned.select("id", F.explode("windows").alias("w")).select("id", "w.*")
                .join(broadcast_if_small(wanted), ["print", "whole", "length"])
                .select("id", "item", "first", (F.col("first") + F.col("length")).alias("end")))
    hits = passages.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("hits"),
        F.sort_array(F.collect_set("item")).alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, h: F.struct((a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["first"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], h["end"]).alias("upto")))["n"]
    return scanned.select("id", "n_words").join(hits, "id", "left").select(
        F.col("id").alias(id_col), "n_words", "hits", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
