"""Loading a landing folder of delimited text files into one date-partitioned table.

The files of a feed need not agree: senders add, drop and reorder columns. Each distinct
header takes one read of all files that carry it, fields go by their own file's header, and
all rows are appended in one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from feedloom.functions import dates
from feedloom.functions.fields import column_names, header_names
from feedloom.plans.ingest import DEFAULT_CLUSTER, IngestResult, with_partition_key
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.delimited import load_profile, preview, read_delimited, schema_report

LOAD_DATE = "fecha_cargue"
PARTITION = "partition"
SOURCE_FILE = "_file"


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``folder`` by their header names. Only names and paths reach the
    driver, which lists the same paths for any read. A name that a header repeats gets a
    number."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"))
    headers = lines.where(F.col("start") == 0).groupBy("path").agg(F.min_by("value", "place").alias("header"))
    found = headers.groupBy(header_names(F.col("header")).alias("names")).agg(F.collect_list("path").alias("paths"))
    return {tuple(c for c, _ in _numbered(r["names"])): r["paths"] for r in found.collect()}


def _numbered(names: list[str]) -> list[tuple[str, int]]:
    return [(n if names.index(n) == i else f"{n}_{names[:i].count(n) + 1}", i) for i, n in enumerate(names)]


def load_landing_folder(spark: SparkSession, folder: str, warehouse: Warehouse, schema: str, table: str,
                        frequency: str) -> IngestResult | None:
    """Load every file below ``folder`` once.

    Types are inferred per column; where files disagree on one, it stays text, as does the
    load date, so that one odd value spoils only its own row's key. Files whose header lacks
    the load date (or, in daily loads, a cluster column) load nothing; None is returned when
    no file is left."""
    grain = dates.FREQUENCY_GRAIN[frequency]
    cluster_by = DEFAULT_CLUSTER if grain == dates.DAY else ()
    groups = {names: paths for names, paths in files_by_header(spark, folder).items() if {LOAD_DATE, *cluster_by} <= set(names)}
    if not groups:
        return None
    first_place: dict[str, int] = {}
    types: dict[str, DataType] = {LOAD_DATE: StringType()}
    for names, paths in groups.items():
        inferred = read_delimited(spark, paths).schema.fields
        for place, name in enumerate(names):
            first_place[name] = min(place, first_place.get(name, place))
            if types.setdefault(name, inferred[place].dataType) != inferred[place].dataType:
                types[name] = StringType()
    column = {raw: c for c, raw in column_names(list(first_place.items()), {PARTITION, SOURCE_FILE, "_metadata"}, (LOAD_DATE, *cluster_by))}
    rows: DataFrame | None = None
    for names, paths in groups.items():
        fields = StructType([StructField(column[n], types[n]) for n in names])
        part = read_delimited(spark, paths, schema=fields, enforce_header=False).select(
            "*", F.col("_metadata.file_path").alias(SOURCE_FILE))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    warehouse.append(with_partition_key(rows, grain), schema, table, grain, PARTITION, cluster_by)
    given = rows.drop(SOURCE_FILE)
    return IngestResult(profile=load_profile(given), schema=schema_report(given), preview=preview(given),
                        partitions=warehouse.partitions(schema, table))


def partition_contents(warehouse: Warehouse, schema: str, table: str) -> DataFrame:
    """partition, n_files (files with rows there) and n_rows of a table loaded from a folder."""
    return warehouse.spark.table(warehouse.qualified(schema, table)).groupBy(PARTITION).agg(
        F.count_distinct(SOURCE_FILE).alias("n_files"), F.count("*").alias("n_rows"))
