"""An index of which delivered files hold a customer, for requests about one person's data.

Every file has a Bloom filter of the customers in it. A lookup tests the filters, which take
two bytes a customer, and reads the lines of the files that pass. A filter never misses a
customer, but lets through about one file in a thousand that does not hold them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.fields import field_by_name, has_name
from feedloom.session import broadcast_if_small, new_work_dir, written
from feedloom.sources.feeds import FeedSource

CUSTOMER = ["id_type", "id_number"]
#: bits of one bitmap, the size that Spark's bitmap aggregate builds; large files have several
BLOCK_BITS = 32768
BITS_PER_VALUE = 16
HASHES = 5
#: up to so many files are named in the scan's filter, which then skips the stored blocks of all others
NAMED_FILES = 1000


def customer_rows(src: FeedSource, files: DataFrame | None = None, file_ids: list[int] | None = None) -> DataFrame:
    """file_id, id_type (trimmed, upper case) and id_number of every row about a customer, from all
    files, or those in ``files``, whose header has both columns."""
    catalog = src.catalog().where(has_name(F.col("names"), "id_type") & has_name(F.col("names"), "id_number"))
    if files is not None:
        catalog = catalog.join(files, "file_id", "left_semi")
    id_type, id_number = (field_by_name(F.col("fields"), F.col("names"), c) for c in CUSTOMER)
    return src.rows(catalog, keep_text=False, file_ids=file_ids).select(
        "file_id", F.upper(F.trim(id_type)).alias("id_type"), id_number.alias("id_number")).dropna()


def _block(keys: list[Column], blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), *keys), blocks)


def _places(keys: list[Column]) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(BLOCK_BITS)) for seed in range(1, HASHES + 1)]


def file_filters(held: DataFrame, keys: list[str]) -> DataFrame:
    """The Bloom filters of all files in ``held``, which has one row per ``file_id`` and value of
    ``keys``. Returns a bitmap ``bits`` per file and ``block``, and the file's number of ``blocks``."""
    columns = [F.col(k) for k in keys]
    sizes = held.groupBy("file_id").agg((1 + F.floor(F.count("*") * BITS_PER_VALUE / BLOCK_BITS)).alias("blocks"))
    bits = held.join(broadcast_if_small(sizes), "file_id").select(
        "file_id", "blocks", _block(columns, F.col("blocks")).alias("block"), F.explode(F.array(*_places(columns))).alias("bit"))
    return bits.groupBy("file_id", "blocks", "block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def files_that_may_hold(filters: DataFrame, value: tuple) -> DataFrame:
    """``file_id`` of every file whose filter has all bits of ``value`` set."""
    keys = [F.lit(v) for v in value]

    def is_set(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (place % 8).cast("int")) == 1

    passes = F.col("block") == _block(keys, F.col("blocks"))
    for place in _places(keys):
        passes = passes & is_set(place)
    return filters.where(passes).select("file_id")


def lookup(src: FeedSource, filters: DataFrame, id_type: str, id_number: str) -> DataFrame:
    """Every file that was read for one customer, with its ``n_rows`` about them. A file read in vain has 0."""
    files = written(files_that_may_hold(filters, (id_type, id_number)), "value_index")
    named = [r["file_id"] for r in files.limit(NAMED_FILES + 1).collect()]
    rows = customer_rows(src, broadcast_if_small(files), named if len(named) <= NAMED_FILES else None)
    found = rows.where((F.col("id_type") == F.lit(id_type)) & (F.col("id_number") == F.lit(id_number)))
    return files.join(found.groupBy("file_id").agg(F.count("*").alias("n_rows")), "file_id", "left").fillna(0, ["n_rows"])


def value_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the index of all delivered files, try it on one customer and return what it covers:
    the number of rows per customer and file. An index that misses a file is refused."""
    src = FeedSource.from_dir(spark, base_dir)
    held = written(customer_rows(src).groupBy(*CUSTOMER, "file_id").agg(F.count("*").alias("n_rows")), "value_index")
    path = new_work_dir(spark, "value_index")
    file_filters(held, CUSTOMER).write.parquet(path)

    customer = held.agg(F.min(F.struct(*CUSTOMER)).alias("c")).first()["c"]
    if customer:
        read = lookup(src, spark.read.parquet(path), *customer).agg(F.count("*").alias("n"), F.count_if(F.col("n_rows") > 0).alias("hits")).first()
        expected = held.where((F.col("id_type") == customer["id_type"]) & (F.col("id_number") == customer["id_number"])).count()
        if read["hits"] != expected:
            raise RuntimeError(f"the index at {path} found {read['hits']} of {expected} files of a customer")
        logging.getLogger(__name__).info("index at %s: a lookup read %d files, %d of them in vain", path, read["n"], read["n"] - read["hits"])
    return held.select(*CUSTOMER, "file_id", "n_rows")
