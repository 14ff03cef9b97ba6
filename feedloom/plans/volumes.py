"""Unusual row counts of target partitions: missing, half-loaded or doubly loaded periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.plans.replay import PARTITION, TARGET, replay_all
from feedloom.session import broadcast_if_small, written


def volume_anomalies(counts: DataFrame, grains: DataFrame) -> DataFrame:
    """Compare every period of a table with what is usual there.

    ``counts`` has table_schema, table_name, partition and n_rows, ``grains`` the ``grain`` of each
    table. Usual is the median of the table's partitions that hold rows, in daily tables of
    those on the same weekday, so one odd day neither hides nor makes another. Periods without
    rows between a table's first and last one are ``missing``; at most half of the usual rows
    are ``low``, twice as many or more ``high``.
    """
    table = ["table_schema", "table_name"]
    held = counts.where(F.col(PARTITION).isNotNull() & (F.col("n_rows") > 0)).join(broadcast_if_small(grains), table)
    weekday = F.when(F.col("grain") == dates.DAY, F.weekday(PARTITION)).otherwise(-1)
    usual = held.groupBy(*table, weekday.alias("weekday")).agg(F.median("n_rows").alias("usual_rows"))
    ends = held.groupBy(*table, "grain").agg(F.min(PARTITION).alias("first"), F.max(PARTITION).alias("last"))
    periods = ends.select(*table, "grain", F.explode(F.when(
        F.col("grain") == dates.DAY, F.expr("sequence(first, last, interval 1 day)")).otherwise(
        F.expr("sequence(first, last, interval 1 month)"))).alias(PARTITION)).withColumn("weekday", weekday)
    n, normal = F.coalesce("n_rows", F.lit(0)), F.col("usual_rows")
    state = F.when(n == 0, "missing").when(2 * n <= normal, "low").when(n >= 2 * normal, "high").otherwise("normal")
    return periods.join(held.drop("grain"), [*table, PARTITION], "left").join(usual, [*table, "weekday"], "left").select(
        *table, PARTITION, n.alias("n_rows"), "usual_rows", state.alias("state"))


def load_volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all load requests, then judge the row count of every period of every target table."""
    replay = replay_all(spark, base_dir, "volumes")
    grains = replay.prior_grains().select(*[F.col(c).alias(n) for c, n in zip(TARGET, ("table_schema", "table_name"), strict=True)],
                                          F.col("target_grain").alias("grain"))
    return volume_anomalies(written(replay.partition_counts(), "volumes"), grains)
