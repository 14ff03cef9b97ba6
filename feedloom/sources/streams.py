"""Reading stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files) as a stream.

    The schema is taken from the stored table once; the file source then picks up
    every file that appears under the path, tracking what it has read in the query's
    checkpoint.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a glob lets the file source accept a single file as well as a folder
    return reader.parquet(path + "*")
