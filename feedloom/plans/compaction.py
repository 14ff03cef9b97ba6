"""Compacting target tables: few large files instead of many small ones, without replaced rows.

Every load adds at least one file per partition, and a reload leaves the rows it replaces in
their files, hidden from readers. Compaction writes what readers see to a new version of the
table and then switches to it, so readers see either version whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.plans.replay import DAILY_REQUIRED, PARTITION, Replay, new_replay
from feedloom.session import broadcast_if_small, written
from feedloom.sources.tables import read_table

#: a partition of up to so many bytes becomes one file
FILE_BYTES = 128 * 1024 * 1024


def partition_files(table: DataFrame) -> DataFrame:
    """n_files, n_bytes and n_rows of each partition of a stored table, hidden rows included."""
    files = table.groupBy(PARTITION, F.col("_metadata.file_path").alias("path")).agg(
        F.max("_metadata.file_size").alias("size"), F.count("*").alias("n"))
    return files.groupBy(PARTITION).agg(F.count("*").alias("n_files"), F.sum("size").alias("n_bytes"), F.sum("n").alias("n_rows"))


def compact_target(replay: Replay, schema: str, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite one target and report partition, n_rows, n_files_before and n_files.

    Partitions larger than ``file_bytes`` are spread evenly over as many files as they need.
    Rows keep all columns, and each file is sorted by the cluster columns of its table."""
    warehouse = replay.warehouse
    grain = warehouse.grain(schema, table)
    cluster_by = DAILY_REQUIRED if grain == dates.DAY else ()
    before = written(partition_files(replay.spark.table(warehouse.qualified(schema, table))), "compaction")
    pieces = broadcast_if_small(before.select(F.col(PARTITION).alias("_of"), F.ceil(F.col("n_bytes") / file_bytes).alias("_pieces")))
    rows = replay.visible(schema, table)
    columns = rows.columns
    dealt = (rows.join(pieces, F.col(PARTITION).eqNullSafe(F.col("_of")))
             .withColumn("_piece", F.pmod(F.xxhash64("_file_id", "_line_no"), F.col("_pieces")))
             .repartition(PARTITION, "_piece").sortWithinPartitions(PARTITION, "_piece", *cluster_by))
    warehouse.replace(dealt.select(columns), schema, table, grain, PARTITION, cluster_by)
    after = partition_files(replay.spark.table(warehouse.qualified(schema, table)))
    return after.join(before.select(F.col(PARTITION).alias("_of"), F.col("n_files").alias("n_files_before")),
                      F.col(PARTITION).eqNullSafe(F.col("_of"))).select(PARTITION, "n_rows", "n_files_before", "n_files")


def compact_targets(replay: Replay, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact every target of a replay; rows and files per table and partition."""
    out = replay.spark.createDataFrame([], "table_schema string, table_name string, partition date, n_rows bigint, n_files_before bigint, n_files bigint")
    targets = replay.targets()
    # targets are independent tables: they are rewritten by concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=max(1, min(len(targets), 8))) as pool:
        reports = list(pool.map(lambda t: compact_target(replay, *t, file_bytes), targets))
    for (schema, table), report in zip(targets, reports, strict=True):
        out = out.unionByName(report.select(F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "*"))
    return out


def target_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all load requests month by month, each replacing what its path loaded before, then
    compact every target table."""
    replay = new_replay(spark, base_dir, "compaction", reload_paths=True)
    replay.run(read_table(spark, base_dir, "load_requests"), batch_by="month")
    return compact_targets(replay)
