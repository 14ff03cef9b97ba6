"""An exactly-once changelog sink for streaming aggregations in update mode.

Each micro-batch appends the rows it updated, tagged with its batch id and a fresh
attempt id. Once all its rows are written, one more row beside the changelog declares the
attempt complete. If a batch is replayed after a failure (same batch id, same rows) its
second attempt is written beside the first; readers keep one complete attempt per batch,
then the latest row per key, so the result never double counts, misses no rows of a
half-written attempt, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_if_any


def _complete_attempts(path: str) -> str:
    return f"{path}.complete"


def changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = {"_batch": F.lit(batch_id).cast("long"), "_attempt": F.lit(uuid.uuid4().hex)}
        batch.withColumns(attempt).write.mode("append").parquet(path)
        done = batch.sparkSession.range(1).select(*[value.alias(name) for name, value in attempt.items()])
        done.coalesce(1).write.mode("append").parquet(_complete_attempts(path))

    return write


def latest_state(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """The current value of every key: its row from the latest batch that updated it."""
    try:
        log = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    complete = read_if_any(spark, _complete_attempts(path), "_batch long, _attempt string")
    attempts = complete.groupBy("_batch").agg(F.min("_attempt").alias("_attempt"))
    log = log.join(broadcast_if_small(attempts), ["_batch", "_attempt"], "left_semi")
    values = [c for c in log.columns if c not in key and c not in ("_batch", "_attempt")]
    return log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("v")).select(*key, "v.*")


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (resumable from checkpoint)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
