"""Laying out target tables so that a filter on any one of several columns reads few files.

Files sorted by one column after another only help filters on the first. Here each column's
values are ranked into 64 places that hold about equally many rows, and rows are ordered by the
interleaved bits of their places (a Z-order curve). Each file then holds a short stretch of the
curve, and with it a narrow range of every column.
"""

from __future__ import annotations

import operator
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedloom.plans.compaction import FILE_BYTES, partition_files
from feedloom.plans.loads import DAILY_CLUSTER, LINEAGE, LOAD_DATE, PARTITION, load_feed_files
from feedloom.session import broadcast_if_small, new_label, new_work_dir, written
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import FeedSource

#: columns that daily tables are filtered by
KEYS = (*DAILY_CLUSTER, "id_number")
PLACE_BITS = 6
#: bytes of a text, after the beginning that all texts share, by which it is ranked
RANKED_BYTES = 6


def _numbers(table: DataFrame, keys: tuple[str, ...]) -> dict[str, Column]:
    """A number per key that grows with its value; texts count by their first differing bytes."""
    texts = [k for k in keys if not isinstance(table.schema[k].dataType, NumericType)]
    ends = table.agg(F.lit(0), *[f(F.col(k).cast("string")).cast("binary").alias(f"{f.__name__}_{k}") for k in texts for f in (F.min, F.max)]).first()
    out = {k: F.col(k).cast("double") for k in keys}
    for k in texts:
        shared = len(os.path.commonprefix([bytes(ends[f"{f}_{k}"] or b"") for f in ("min", "max")]))
        rest = F.substring(F.col(k).cast("string").cast("binary"), shared + 1, RANKED_BYTES)
        out[k] = F.conv(F.rpad(F.hex(rest), 2 * RANKED_BYTES, "0"), 16, 10).cast("double")
    return out


def _place(number: Column, borders: list[float], first: int = 0) -> Column:
    """``first`` plus how many of the sorted borders lie below the number, found by halving."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    return F.when(number > borders[middle], _place(number, borders[middle + 1:], first + middle + 1)).otherwise(
        _place(number, borders[:middle], first))


def key_places(table: DataFrame, keys: tuple[str, ...] = KEYS) -> Callable[[DataFrame], DataFrame]:
    """Learn the places of each key from the whole table, whose quantiles are the borders between
    them. The function returned adds them, 0 to 63, as columns ``_place_<key>``; a missing value
    has none."""
    numbers = _numbers(table, keys)
    n = 1 << PLACE_BITS
    borders = table.agg(F.lit(0), *[F.percentile_approx(x, [i / n for i in range(1, n)], 10000).alias(k) for k, x in numbers.items()]).first()

    def add(rows: DataFrame) -> DataFrame:
        # each step has its own projection, so that Spark computes a number only once a row
        rows = rows.withColumns({f"_number_{k}": x for k, x in numbers.items()})
        number = {k: F.col(f"_number_{k}") for k in keys}
        rows = rows.withColumns({f"_place_{k}": F.when(x.isNotNull(), _place(x, borders[k] or [])) for k, x in number.items()})
        return rows.drop(*[f"_number_{k}" for k in keys])

    return add


def curve_position(places: list[Column]) -> Column:
    """The interleaved bits of all places, the first one's leading; missing places count as 0."""
    bits = [F.shiftleft(F.shiftright(F.coalesce(p, F.lit(0)), bit).bitwiseAND(1).cast("long"), (bit + 1) * len(places) - 1 - at)
            for at, p in enumerate(places) for bit in range(PLACE_BITS)]
    return reduce(operator.add, bits)


def files_per_lookup(table: DataFrame, add_places: Callable[[DataFrame], DataFrame], keys: tuple[str, ...] = KEYS) -> DataFrame:
    """key, n_files, and n_read: how many files, by their smallest and largest place, may hold the
    value of a row, on average over all rows."""
    rows = add_places(table.select(F.col("_metadata.file_path").alias("_file"), *keys)).select(F.col("_file").alias("file"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("key"), F.col(f"_place_{k}").alias("place")) for k in keys])))
    held = written(rows.groupBy("key", "file", "place").agg(F.count("*").alias("n")), "clustering")
    ranges = held.groupBy("key", "file").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    sought = held.where("place is not null").groupBy("key", "place").agg(F.sum("n").alias("n"))
    read = ranges.join(broadcast_if_small(sought), "key").where("place between low and high").groupBy("key").agg(F.sum("n").alias("hits"))
    totals = sought.groupBy("key").agg(F.sum("n").alias("n"))
    return (ranges.groupBy("key").agg(F.count("*").alias("n_files")).join(totals, "key").join(read, "key")
            .select("key", "n_files", (F.col("hits") / F.col("n")).alias("n_read")))


def cluster_table(warehouse: Warehouse, schema: str, table: str, keys: tuple[str, ...] = KEYS,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite a table along the curve through ``keys`` in files of about ``file_bytes``, and report
    per key how many files a lookup reads before and after. Rows and partitions stay the same.

    Spark deals rows out by ranges of partition, position and line, so a large day, or one value
    that fills many files, is split between tasks. Keys that the table lacks are left out."""
    spark, name, grain = warehouse.spark, warehouse.qualified(schema, table), warehouse.grain(schema, table)
    rows = spark.table(name)
    keys = tuple(k for k in keys if k in rows.columns)
    add_places = key_places(rows, keys)
    before = written(files_per_lookup(rows, add_places, keys), "clustering")
    n_bytes = partition_files(rows).agg(F.sum("n_bytes")).first()[0] or 0
    order = [PARTITION, "_position", *keys, *LINEAGE]
    dealt = (add_places(rows).withColumn("_position", curve_position([F.col(f"_place_{k}") for k in keys]))
             .repartitionByRange(1 + n_bytes // file_bytes, *order).sortWithinPartitions(*order))
    warehouse.replace(dealt.select(rows.columns), schema, table, grain, PARTITION, keys)
    after = files_per_lookup(spark.table(name), add_places, keys)
    return after.join(before.select("key", F.col("n_files").alias("n_files_before"), F.col("n_read").alias("n_read_before")), "key").select(
        F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "key", "n_files_before", "n_read_before", "n_files", "n_read")


def multi_key_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the daily feeds, lay their tables out for filters on document type, city or number,
    and report how many files such a filter reads before and after."""
    warehouse = Warehouse(spark, new_work_dir(spark, "clustering"), new_label("load"))
    loaded = load_feed_files(spark, FeedSource.from_dir(spark, base_dir), "D", warehouse,
                             required=(LOAD_DATE, *DAILY_CLUSTER), cluster_by=DAILY_CLUSTER)
    out = spark.createDataFrame([], "table_schema string, table_name string, key string, n_files_before bigint, n_read_before double, "
                                    "n_files bigint, n_read double")
    for t in loaded.partitions.select("table_schema", "table_name").distinct().collect():
        out = out.unionByName(cluster_table(warehouse, *t))
    return out
