"""Alerts for expected feed files that have not arrived by their due time.

The deliveries are read as a stream. Each feed and sender has a state with a timer: the clock is
the latest delivery of any sender, so a sender that stays silent is noticed as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedloom.functions import dates
from feedloom.session import new_work_dir
from feedloom.sources.streams import read_table_stream
from feedloom.sources.tables import read_if_any, read_table
from feedloom.streaming.changelog import run_available

ALERTS = "feed_id int, sender string, period date, due_at timestamp_ntz"
#: the first delivery (microseconds, file, its period), the next period to judge, and later ones delivered in time
STATE = "first_at long, first_file long, next int, in_time array<int>"
#: days from the end of a period until its file is due
DAYS_TO_DELIVER = 2
#: frequencies of a feed, which are NumPy's units of time as well
UNITS = ("D", "M")


def _due_ms(period: int, unit: str) -> int:
    """When the file of a period, counted in days or months since 1970, is due."""
    after = np.datetime64(period + 1, unit).astype("datetime64[D]")
    return int((after + DAYS_TO_DELIVER - 1).astype("datetime64[ms]").astype(int))


def _watch(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in one sender's deliveries, if any, and report the periods whose due time has passed."""
    unit = key[2]
    first_at, first_file, period, in_time = state.get if state.exists else (None, None, None, [])
    in_time = set(in_time)
    for files in deliveries:
        for at, file, of in sorted(zip(files["at"].tolist(), files["file_id"].tolist(), files["period"].tolist(), strict=True)):
            if first_at is None or (at, file) < (first_at, first_file):
                first_at, first_file, period = at, file, of
            if at < 1000 * _due_ms(of, unit):
                in_time.add(of)
    now = state.getCurrentWatermarkMs() + 1  # the watermark stays a millisecond behind the latest delivery
    overdue = []
    while _due_ms(period, unit) <= now:
        if period not in in_time:
            overdue.append((key[0], key[1], key[2], period))
        period += 1
    state.update((first_at, first_file, period, sorted(p for p in in_time if p >= period)))
    state.setTimeoutTimestamp(_due_ms(period, unit) - 2)  # fires once the watermark is past it
    yield pd.DataFrame(overdue, columns=["feed_id", "sender", "frequency", "period"])


def overdue_alerts(deliveries: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row (feed_id, sender, period, due_at) per file that is not delivered in time.

    ``deliveries`` is a stream of files in the order of their delivery. A sender owes a feed a
    file for every day (month, for monthly feeds) from the period of the first one on; the file
    is due two days after the period's last day. Files whose path names no period of the feed's
    kind are ignored. A file that comes late withdraws no alert.
    """
    known = F.broadcast(feeds.where(F.col("frequency").isin(*UNITS)).select("feed_id", "feed_name", "frequency"))
    text = dates.file_period(F.col("path"), F.col("feed_name"))
    month = dates.month_key(text)
    period = F.when(F.col("frequency") == "D", F.datediff(dates.day_key(text), F.lit("1970-01-01").cast("date"))).otherwise(
        12 * (F.year(month) - 1970) + F.month(month) - 1)
    files = (deliveries.join(known, "feed_id").withColumn("period", period.cast("int")).where("period is not null and delivered_at is not null")
             .withColumn("event_time", dates.wall_clock_instant(F.col("delivered_at"))).withWatermark("event_time", "1 millisecond")
             .select("feed_id", "sender", "frequency", "period", "file_id", F.unix_micros("event_time").alias("at"), "event_time"))
    found = files.groupBy("feed_id", "sender", "frequency").applyInPandasWithState(
        _watch, "feed_id int, sender string, frequency string, period int", STATE, "append", GroupStateTimeout.EventTimeTimeout)
    epoch = F.lit("1970-01-01").cast("date")
    daily = F.col("frequency") == "D"
    start = F.when(daily, F.date_add(epoch, F.col("period"))).otherwise(F.add_months(epoch, F.col("period")))
    end = F.when(daily, start).otherwise(F.last_day(start))
    return found.select("feed_id", "sender", start.alias("period"), F.date_add(end, DAYS_TO_DELIVER).cast("timestamp_ntz").alias("due_at"))


def run_overdue_alerts(spark: SparkSession, base_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the deliveries, going on from the checkpoint below ``work_dir``, and return all
    alerts raised so far. The file sink writes each alert once, also across restarts."""
    stream = read_table_stream(spark, base_dir, "feed_files", max_files_per_trigger)
    alerts = overdue_alerts(stream, read_table(spark, base_dir, "feeds"))
    run_available(alerts.writeStream.format("parquet").option("path", f"{work_dir}/alerts"), f"{work_dir}/checkpoint")
    return read_if_any(spark, f"{work_dir}/alerts", ALERTS)


def overdue_delivery_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed file that was not delivered by its due time."""
    return run_overdue_alerts(spark, base_dir, new_work_dir(spark, "overdue"))
