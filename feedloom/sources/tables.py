"""Reading the Parquet tables a job works on, by folder and name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; nested columns are kept and selectable by path."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files below ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
