"""Written intermediate tables, which cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedloom.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back. Later steps then
    depend on files every executor can reach, not on recomputing what made them."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
