"""The loading job for one delimited file: read, profile, key, append, list.

``ingest`` is the job a load request runs: it refuses an unknown frequency before any
input is read, reads the file with inferred types, reports its profile, derives the
``partition`` key from the load date (``yyyyMMdd`` for ``D``, ``yyyyMM`` for ``M``),
appends every row to the date-partitioned target (clustered by ``id_type, city`` for
daily loads) and returns the target's partition listing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.functions import dates
from feedloom.functions.fields import column_names
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.delimited import header_line, load_profile, preview, read_delimited, schema_report

DEFAULT_CLUSTER = ("id_type", "city")


@dataclass
class IngestResult:
    profile: DataFrame
    schema: DataFrame
    preview: DataFrame
    partitions: DataFrame


def with_partition_key(df: DataFrame, grain: str, date_col: str = "fecha_cargue",
                       partition_col: str = "partition") -> DataFrame:
    """Add the partition key derived from the load date at the given grain."""
    clash = [c for c in df.columns if c.lower() == partition_col.lower()]
    if clash:
        raise ValueError(f"input already has a column {clash[0]!r}; choose another partition_col")
    return df.withColumn(partition_col, dates.partition_key(F.col(date_col).cast("string"), grain))


def ingest(spark: SparkSession, warehouse: Warehouse, path: str, schema: str, table: str,
           frequency: str, *, date_col: str = "fecha_cargue", partition_col: str = "partition",
           cluster_by: tuple[str, ...] | None = None, **read_options) -> IngestResult:
    """Run one load request end to end."""
    grain = dates.FREQUENCY_GRAIN.get(frequency)
    if grain is None:
        raise ValueError(f"frequency must be exactly 'D' or 'M', got {frequency!r}")
    if cluster_by is None:
        cluster_by = DEFAULT_CLUSTER if grain == dates.DAY else ()
    df = read_delimited(spark, path, **read_options)
    if read_options.get("schema") is None and read_options.get("header", True) and df.columns:
        # the reader renames columns whose names repeat, if only but for letter case; the
        # names are taken from the header instead. The key is taken from the text as delivered:
        # a single decimal value would otherwise turn the whole column into numbers
        names = header_line(spark, path, **read_options)
        columns = column_names([(n, k) for k, n in enumerate(names)], {partition_col}, (date_col, *cluster_by))
        fields = [StructField(column, StringType() if column == date_col else f.dataType)
                  for (column, _), f in zip(columns, df.schema.fields, strict=True)]
        df = read_delimited(spark, path, **{**read_options, "schema": StructType(fields), "enforce_header": False})
    missing = [c for c in (date_col, *cluster_by) if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns {missing}")
    keyed = with_partition_key(df, grain, date_col, partition_col)
    warehouse.append(keyed, schema, table, grain, partition_col, tuple(cluster_by))
    return IngestResult(
        profile=load_profile(df),
        schema=schema_report(df),
        preview=preview(df),
        partitions=warehouse.partitions(schema, table, partition_col),
    )
