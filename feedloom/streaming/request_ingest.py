"""Ingesting load requests as they arrive, as a stream.

Each micro-batch of requests is applied with ``Replay.apply`` under the stream's batch
id: rows are appended, then the outcome is committed; a batch the stream replays after
a failure is recognised by its id and skipped, so every request appends exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.replay import Replay, new_replay
from feedloom.sources.streams import read_table_stream
from feedloom.streaming.changelog import run_available


def ingest_stream(spark: SparkSession, replay: Replay, requests: DataFrame, checkpoint: str) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        replay.src = replay.src.refreshed()  # with the files delivered since the last batch
        replay.apply(batch, source_batch=batch_id)

    run_available(requests.writeStream.foreachBatch(apply), checkpoint)


def feed_file_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read load requests as a stream and append each accepted file to its target;
    returns rows per target table and partition once the stream is drained."""
    replay = new_replay(spark, base_dir, "request_stream")
    requests = read_table_stream(spark, base_dir, "load_requests")
    ingest_stream(spark, replay, requests, f"{replay.state_dir}/checkpoint")
    return replay.partition_counts()
