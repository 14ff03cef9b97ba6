"""Tables laid out for filters on several columns."""

import collections
import datetime
import os

import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from feedloom.functions.dates import DAY
from feedloom.plans import clustering
from feedloom.session import new_label
from feedloom.sinks.warehouse import Warehouse


def files_holding(folder, column, value):
    """Files whose stored smallest and largest value do not rule out ``value``."""
    n = 0
    for path in (os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        n += any(s.has_min_max and s.min <= value <= s.max for s in stats)
    return n


def test_every_key_spares_files(spark, scratch):
    # made-up customers: two days, one document type on two thirds of the rows, some values missing
    rows = spark.range(0, 24000, 1, 8).select(
        F.when(F.col("id") % 3 < 2, "CC").when(F.col("id") % 2 == 0, "CE").alias("id_type"),
        F.concat(F.lit("city "), F.pmod(F.xxhash64("id"), F.lit(500)) + 100).alias("city"),
        F.when(F.col("id") % 97 > 0, F.concat(F.lit("N00000"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10**7)) + 10**7)).alias("id_number"),
        F.lit(1).cast("long").alias("_file_id"), F.col("id").alias("_line_no"),
        F.when(F.col("id") % 2 == 0, F.lit(datetime.date(2024, 1, 1))).otherwise(F.lit(datetime.date(2024, 1, 2))).alias("partition"))
    warehouse = Warehouse(spark, scratch, new_label("wh"))
    warehouse.append(rows, "s", "t", DAY, cluster_by=("id_type", "city"))
    name = warehouse.qualified("s", "t")
    before = collections.Counter(map(tuple, spark.table(name).collect()))
    size = sum(r.n_bytes for r in clustering.partition_files(spark.table(name)).collect())
    report = {r.key: r for r in clustering.cluster_table(warehouse, "s", "t", file_bytes=size // 64).collect()}
    assert collections.Counter(map(tuple, spark.table(name).collect())) == before
    n_files = report["city"].n_files
    assert n_files >= 60
    # a lookup opens about 64 ** (2/3) files if all keys are served alike
    folder = warehouse.location("s", "t")
    for key, value, most in [("city", "city 317", n_files / 2), ("id_number", "N0000015000000", n_files / 2), ("id_type", "CE", n_files / 2)]:
        assert files_holding(folder, key, value) <= most
        assert report[key].n_read < n_files


def test_tables_without_values(spark, scratch):
    warehouse = Warehouse(spark, scratch, new_label("wh"))
    rows = spark.createDataFrame([(None, None, 7, 1, 2, None)], "id_type string, city string, id_number long, _file_id long, _line_no int, partition date")
    warehouse.append(rows, "s", "t", DAY)
    clustering.cluster_table(warehouse, "s", "t").collect()
    assert spark.table(warehouse.qualified("s", "t")).collect() == rows.collect()


def test_daily_tables(spark):
    found = clustering.multi_key_clustering(spark, data_dir("sf0.001")).collect()
    assert {r.key for r in found} == set(clustering.KEYS)
    assert all(1 <= r.n_read <= r.n_files <= r.n_files_before for r in found)
