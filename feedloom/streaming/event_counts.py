"""Hourly event counts from the event archive read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import wall_clock, wall_clock_instant
from feedloom.session import new_work_dir
from feedloom.sources.streams import read_table_stream
from feedloom.streaming.changelog import changelog_writer, latest_state, run_available


def hourly_counts(stream: DataFrame, max_delay: str = "3 days") -> DataFrame:
    """Events per hour window and type.

    Events arriving more than ``max_delay`` after they happened are dropped; repeats
    are dropped once per event_id while the watermark (``max_delay`` behind the latest
    event time) keeps them in state. Grouping by an event-time window lets the same
    watermark evict finished hours, so state stays bounded on an endless stream.
    """
    return (
        stream.select("event_id", "event_type", "created_at", "received_at")
        .where(F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {max_delay}"))
        .withColumn("event_time", wall_clock_instant(F.col("created_at")))
        .withWatermark("event_time", max_delay)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_time", "1 hour"), "event_type")
        .agg(F.count("*").alias("n_events"))
        .select(wall_clock(F.col("window.start")).alias("window_start"), "event_type", "n_events")
    )


def run_hourly_counts(spark: SparkSession, base_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the stream into the changelog under ``work_dir`` (resuming from its
    checkpoint) and return the current counts."""
    stream = read_table_stream(spark, base_dir, "repo_events", max_files_per_trigger)
    counts = hourly_counts(stream)
    sink = f"{work_dir}/counts"
    run_available(counts.writeStream.outputMode("update").foreachBatch(changelog_writer(sink)), f"{work_dir}/checkpoint")
    return latest_state(spark, sink, ["window_start", "event_type"],
                        "window_start timestamp_ntz, event_type string, n_events bigint")


def hourly_event_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per hour and type, counted by a streaming job with a watermark,
    in-stream deduplication and a checkpoint."""
    return run_hourly_counts(spark, base_dir, new_work_dir(spark, "hourly_event_stream"))
