"""Loading delivered feed files, stored as lines, into date-partitioned tables.

All files of the selected feeds are loaded in one Spark job per target table rather
than one job per file: rows of every file are parsed together, typed, keyed and
written with dynamic partitioning. Each row carries ``_file_id`` and ``_line_no``, so
what one file contributed stays separable (``counts``), exactly as if each file had
been loaded alone into an empty target.

Types are inferred per column as the CSV reader would infer them; a table holding
several files takes, per column, the narrowest type that fits every file's values, so
no file loses data when cast.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.functions import types as T
from feedloom.functions.fields import column_names, field_by_name, has_name
from feedloom.operators.feed_quality import column_bits_of
from feedloom.session import new_label, new_work_dir, written
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import FeedSource

LOAD_DATE = "fecha_cargue"
PARTITION = "partition"
LINEAGE = ("_file_id", "_line_no")
DAILY_CLUSTER = ("id_type", "city")


@dataclass
class FileLoad:
    """Outcome of loading a set of files.

    counts      file_id, partition, n_rows, read back from the written tables
    partitions  the targets' partition listings, from catalog metadata
    profile()   file_id, n_rows, n_columns of every input file
    schema()    file_id, position, name, data_type inferred for every input file
    preview()   file_id, line_no, text: the first five rows of every input file

    The three reports are built on request, so a caller that only needs the counts
    pays for no extra plan.
    """

    counts: DataFrame
    partitions: DataFrame
    src: FeedSource
    catalog: DataFrame
    bits: DataFrame

    def profile(self) -> DataFrame:
        n_rows = self.src.row_counts()
        return self.catalog.join(n_rows, "file_id", "left").select(
            "file_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.size("names").alias("n_columns"))

    def schema(self) -> DataFrame:
        return self.bits.select(
            "file_id", (F.col("pos0") + 1).alias("position"), "name",
            T.resolve_type(F.col("bits"), F.col("digits")).alias("data_type"))

    def preview(self, n: int = 5) -> DataFrame:
        return first_rows(self.src.data_lines(self.catalog), n)

    def write_reports(self, path: str) -> None:
        """Write the profile, schema and preview of every input as Parquet tables
        ``profile``, ``schema`` and ``preview`` below ``path``."""
        self.profile().write.mode("errorifexists").parquet(f"{path}/profile")
        self.schema().write.mode("errorifexists").parquet(f"{path}/schema")
        self.preview().write.mode("errorifexists").parquet(f"{path}/preview")


def first_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every file by line number.

    ``row_number`` filtered to ``<= n`` lets Spark insert a partial per-group limit
    before the shuffle, so a very large file sends only ``n`` rows per task.
    """
    w = Window.partitionBy("file_id").orderBy("line_no")
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).drop("rn")


def load_feed_files(spark: SparkSession, src: FeedSource, frequency: str, warehouse: Warehouse,
                    required: tuple[str, ...] = (LOAD_DATE,), cluster_by: tuple[str, ...] = (),
                    fixed_partition: bool = False) -> FileLoad:
    """Load every file of the feeds with ``frequency`` into its feed's target table.

    ``partition`` is the load-date key at the feed grain, or, with ``fixed_partition``,
    the day named by the file's period for all of its rows. Files lacking a
    ``required`` header column load nothing.
    """
    grain = dates.FREQUENCY_GRAIN[frequency]
    cat = src.catalog().where(F.col("frequency") == F.lit(frequency))
    for name in required:
        cat = cat.where(has_name(F.col("names"), name))
    file_bits = written(column_bits_of(src, cat), "column_types")  # one row per (file, column); reused by the schema report
    bits = file_bits.join(cat.select("file_id", "feed_id", "dataset_name", "feed_table"), "file_id")
    # one small row per (target, column): collected to plan the per-target select
    target_columns = (
        bits.groupBy("dataset_name", "feed_table", "name")
        .agg(F.bit_or("bits").alias("bits"), F.max("digits").alias("digits"), F.min("pos0").alias("pos0"))
        .select("dataset_name", "feed_table", "name", "pos0",
                T.resolve_type(F.col("bits"), F.col("digits")).alias("data_type"))
        .collect()
    )
    targets: dict[tuple[str, str], list[tuple[str, str, str]]] = {}
    for key in {(r["dataset_name"], r["feed_table"]) for r in target_columns}:
        own = {r["name"]: r for r in target_columns if (r["dataset_name"], r["feed_table"]) == key}
        named = column_names([(name, r["pos0"]) for name, r in own.items()], {PARTITION, *LINEAGE}, (LOAD_DATE, *DAILY_CLUSTER))
        targets[key] = [(column, name, own[name]["data_type"]) for column, name in named]

    def write(target):
        (dataset, table), cols = target
        # the catalog is narrowed first, so a write parses the lines of its own files only
        mine = src.rows(catalog=cat.where((F.col("dataset_name") == F.lit(dataset)) & (F.col("feed_table") == F.lit(table))))
        key = (dates.day_key(F.col("period")) if fixed_partition
               else dates.partition_key(field_by_name(F.col("fields"), F.col("names"), LOAD_DATE), grain))
        typed = mine.select(
            *[field_by_name(F.col("fields"), F.col("names"), raw).try_cast(t).alias(c) for c, raw, t in cols],
            F.col("file_id").alias("_file_id"),
            F.col("line_no").alias("_line_no"),
            key.alias(PARTITION),
        )
        warehouse.append(typed, dataset, table, grain, PARTITION, cluster_by)

    # target tables are independent: their writes run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=max(1, min(len(targets), 8))) as pool:
        for f in [pool.submit(write, t) for t in targets.items()]:
            f.result()

    counts = None
    listing = None
    for dataset, table in targets:
        t = spark.table(warehouse.qualified(dataset, table))
        c = t.groupBy(F.col("_file_id").alias("file_id"), PARTITION).agg(F.count("*").alias("n_rows"))
        counts = c if counts is None else counts.unionByName(c)
        p = warehouse.partitions(dataset, table)
        listing = p if listing is None else listing.unionByName(p)
    if counts is None:
        counts = spark.createDataFrame([], "file_id bigint, partition date, n_rows bigint")
        listing = spark.createDataFrame([], "table_catalog string, table_schema string, table_name string, partition_id string")
    return FileLoad(counts=counts, partitions=listing, src=src, catalog=cat, bits=file_bits)


def feed_load_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` data rows of every delivered file (file_id, line_no, text), as the
    load job shows them before writing."""
    src = FeedSource.from_dir(spark, base_dir)
    return first_rows(src.data_lines(), n)


def _fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose), new_label("load"))


def daily_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every daily-feed file into day-partitioned tables keyed by its load date and
    clustered by id_type, city; the profile, schema and first rows of every input are
    written as report tables; returns rows per file and partition, read back from the
    tables."""
    src = FeedSource.from_dir(spark, base_dir)
    warehouse = _fresh_warehouse(spark, "daily_load")
    result = load_feed_files(spark, src, "D", warehouse,
                             required=(LOAD_DATE, *DAILY_CLUSTER), cluster_by=DAILY_CLUSTER)
    result.write_reports(f"{warehouse.root}/_reports")
    return result.counts


def monthly_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every monthly-feed file into month-partitioned tables keyed by the first day
    of its load month; the profile, schema and first rows of every input are written as
    report tables; returns rows per file and partition, read back from the tables."""
    src = FeedSource.from_dir(spark, base_dir)
    warehouse = _fresh_warehouse(spark, "monthly_load")
    result = load_feed_files(spark, src, "M", warehouse, required=(LOAD_DATE,))
    result.write_reports(f"{warehouse.root}/_reports")
    return result.counts


def write_to_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load each daily file whole into the day partition named by its period."""
    src = FeedSource.from_dir(spark, base_dir)
    result = load_feed_files(spark, src, "D", _fresh_warehouse(spark, "period_load"),
                             required=(), fixed_partition=True)
    return result.counts


def load_date_from_txn_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load card transactions by the day they happened: ``fecha_cargue`` is built from
    ``txn_ts`` in every row. Returns rows per day partition, read back from the table, and
    how many of them were delivered under another load date."""
    src = FeedSource.from_dir(spark, base_dir)
    cat = src.catalog().where(F.col("feed_name") == F.lit("card_transactions"))
    delivered = "_delivered_load_date"
    cols = src.columns(cat, {PARTITION, LOAD_DATE, delivered, *LINEAGE})

    def value(name):
        return field_by_name(F.col("fields"), F.col("names"), name)

    day = F.to_date(dates.parse_timestamp_24h(value("txn_ts")))
    rows = src.rows(catalog=cat, keep_text=False).select(
        F.date_format(day, dates.DAY_PATTERN).alias(LOAD_DATE),
        *[value(raw).alias(c) for c, raw in cols if raw != LOAD_DATE],
        value(LOAD_DATE).alias(delivered), F.col("file_id").alias("_file_id"), F.col("line_no").alias("_line_no"),
        day.alias(PARTITION),
    )
    warehouse = _fresh_warehouse(spark, "event_day_load")
    warehouse.append(rows, "payments", "card_transactions", dates.DAY, PARTITION)
    moved = ~F.col(LOAD_DATE).eqNullSafe(F.col(delivered))
    return spark.table(warehouse.qualified("payments", "card_transactions")).groupBy(PARTITION).agg(
        F.count("*").alias("n_rows"), F.count_if(moved).alias("n_moved"))
