"""Monthly tag counts from questions read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import wall_clock, wall_clock_instant
from feedloom.functions.tags import split_tags
from feedloom.session import new_work_dir
from feedloom.sources.streams import read_table_stream
from feedloom.streaming.changelog import changelog_writer, latest_state, run_available


def daily_tag_counts(stream: DataFrame, watermark: str = "30 days") -> DataFrame:
    """Tag occurrences per day of creation, event time creation_date with a watermark
    ``watermark`` behind the latest time seen.

    Calendar months are not fixed-length windows, so the stream counts per day window
    (whose state the watermark can evict) and months are summed from the days when the
    result is read.
    """
    return (
        stream.select("creation_date", "tags")
        .withColumn("event_time", wall_clock_instant(F.col("creation_date")))
        .withWatermark("event_time", watermark)
        .select("event_time", F.explode(split_tags(F.col("tags"))).alias("tag"))
        .groupBy(F.window("event_time", "1 day"), "tag")
        .agg(F.count("*").alias("c"))
        .select(F.to_date(wall_clock(F.col("window.start"))).alias("day"), "tag", "c")
    )


def run_tag_counts(spark: SparkSession, base_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_table_stream(spark, base_dir, "questions", max_files_per_trigger)
    sink = f"{work_dir}/counts"
    run_available(daily_tag_counts(stream).writeStream.outputMode("update").foreachBatch(changelog_writer(sink)),
                  f"{work_dir}/checkpoint")
    days = latest_state(spark, sink, ["day", "tag"], "day date, tag string, c bigint")
    return days.groupBy(F.trunc("day", "month").alias("month"), "tag").agg(F.sum("c").cast("long").alias("c"))


def tag_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag occurrences per month, counted continuously by a checkpointed stream."""
    return run_tag_counts(spark, base_dir, new_work_dir(spark, "tag_stream"))
