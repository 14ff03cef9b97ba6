"""What a repeated delivery changes against the delivery before it.

Most lines of a redelivered file are unchanged, and they need not be compared one by one: each
file's lines are dealt into buckets by their text, and a bucket whose checksums agree in both
files holds the same lines. Only lines of differing buckets are shuffled and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import broadcast_if_small, written
from feedloom.sources.feeds import FeedSource

BUCKETS = 256


def repeated_deliveries(src: FeedSource) -> DataFrame:
    """file_id and previous_file_id of every file that follows another one of the same feed,
    sender and period. Files whose path names no period are left out."""
    before = Window.partitionBy("feed_id", "sender", "period").orderBy("delivered_at", "file_id")
    return src.catalog().where("period is not null").select(
        "file_id", F.lag("file_id").over(before).alias("previous_file_id")).where("previous_file_id is not null")


def diff_files(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Lines that occur a different number of times in the files of each pair.

    ``lines`` has file_id and text, ``pairs`` file_id and previous_file_id. Order does not matter.
    Returns file_id, previous_file_id, line, n_before and n_after; equal files give no rows.
    """
    # every file of a pair with the part it plays there
    after = pairs.select(F.col("file_id").alias("of"), "file_id", "previous_file_id", F.lit(1).alias("side"))
    before = pairs.select(F.col("previous_file_id").alias("of"), "file_id", "previous_file_id", F.lit(-1).alias("side"))
    parts = written(after.union(before), "file_diff")
    dealt = lines.withColumnRenamed("file_id", "of").withColumn("bucket", F.pmod(F.xxhash64("text"), F.lit(BUCKETS)).cast("int"))

    def checksum(seed: int):
        return F.sum(F.xxhash64("text", F.lit(seed)).cast("decimal(38,0)")).alias(f"sum{seed}")

    buckets = written(dealt.join(broadcast_if_small(parts.select("of").distinct()), "of", "left_semi")
                      .groupBy("of", "bucket").agg(checksum(1), checksum(2), F.count("*").cast("decimal(38,0)").alias("n")), "file_diff")
    differing = buckets.join(broadcast_if_small(parts), "of").groupBy("file_id", "previous_file_id", "bucket").agg(
        *[F.sum(F.col(c) * F.col("side")).alias(c) for c in ("sum1", "sum2", "n")]).where("sum1 != 0 or sum2 != 0 or n != 0")
    wanted = broadcast_if_small(written(differing.select("file_id", "previous_file_id", "bucket").join(parts, ["file_id", "previous_file_id"]), "file_diff"))
    counts = dealt.join(wanted, ["of", "bucket"]).groupBy("file_id", "previous_file_id", F.col("text").alias("line")).agg(
        F.count_if(F.col("side") < 0).alias("n_before"), F.count_if(F.col("side") > 0).alias("n_after"))
    return counts.where("n_before != n_after")


def feed_file_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that each repeated delivery of a period adds or removes."""
    src = FeedSource.from_dir(spark, base_dir)
    return diff_files(src.lines().select("file_id", "text"), repeated_deliveries(src))
