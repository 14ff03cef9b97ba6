"""Splitting labelled rows between learning and measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, target: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """Ids and 0/1 labels to learn from (``id``, ``label``), at most about ``limit`` rows
    spread evenly over the ids. Null labels and held-out ids are left out; an id with
    several labels has the largest."""
    rows = (labels.select(F.col(id_col).alias("id"), F.col(target).cast("double").alias("label"))
            .where(F.col("label").isNotNull() & F.col("id").isNotNull() & ~held_out(F.col("id")))
            .groupBy("id").agg(F.max("label").alias("label")))
    every = max(1, -(-rows.count() // limit))
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
