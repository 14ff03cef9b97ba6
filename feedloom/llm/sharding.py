"""Contiguous shards of nearly equal byte size, cut at targets of a global prefix sum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.storage import saved
from feedloom.sources.tables import read_table

DEFAULT_SHARDS = 24
#: bytes a row takes besides its text
ROW_BYTES = 8


def byte_shards(docs: DataFrame, n_shards: int = DEFAULT_SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the rows, in order of their id, into ``n_shards`` runs of nearly equal bytes.

    The rows (without their texts) are dealt out by ranges of the id. Each range's total
    gives the bytes before it, and a running sum inside the range gives every row its
    place in the whole; a row goes to the shard in which its middle byte falls. So no
    shard is off its target by more than about one row. Returns the id, ``size`` (UTF-8
    bytes plus 8 for the row), ``text_crc32``, ``shard`` and ``slot``, the row's position
    in its shard from 0 on. A null text has no bytes and checksum 0; rows without id come
    first; repeated ids keep separate places. With fewer rows than shards some stay empty.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ranged = saved(rows.repartitionByRange("id", "tie").withColumn("range", F.spark_partition_id()), "sharding")

    # one row per range, so the unpartitioned window stays small at any input size
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = totals.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    total = ranged.agg(F.sum("size")).first()[0] or 1

    inside = Window.partitionBy("range").orderBy("id", "tie")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = saved(ranged.join(F.broadcast(before), "range").select(
        "id", "size", "text_crc32",
        F.least(F.floor(middle / total * n_shards), F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside)).alias("position")), "sharding")
    starts = placed.groupBy("shard").agg(F.min("position").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents as one folder per shard, in slot order. Ids must be unique."""
    placed = docs.join(shards.select(id_col, "shard", "slot"), id_col)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    shards = byte_shards(read_table(spark, base_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
