"""What readers see of a changelog after failures."""

import pytest
from pyspark.sql import functions as F

from feedloom.streaming.changelog import changelog_writer, latest_state

SCHEMA = "k string, n long"


def test_half_written_attempts_are_not_read(spark, scratch):
    path = f"{scratch}/counts"
    write = changelog_writer(path)
    first = spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA)
    second = spark.createDataFrame([("a", 5), ("c", 2)], SCHEMA)
    write(first, 0)
    # made-up remains of a stopped attempt at the second batch, whose id sorts before all others
    half = second.where("k = 'a'").withColumns({"_batch": F.lit(1).cast("long"), "_attempt": F.lit("")})
    half.write.mode("append").parquet(path)

    def state():
        return {r.k: r.n for r in latest_state(spark, path, ["k"], SCHEMA).collect()}

    assert state() == {"a": 1, "b": 1}
    write(second, 1)
    assert state() == {"a": 5, "b": 1, "c": 2}
    write(second, 1)  # replayed although it was complete
    assert state() == {"a": 5, "b": 1, "c": 2}


def test_a_stop_while_writing_leaves_the_state(spark, scratch):
    path = f"{scratch}/counts"
    write = changelog_writer(path)
    write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    bad = spark.createDataFrame([("a", 2)], SCHEMA).withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        write(bad, 1)
    assert [tuple(r) for r in latest_state(spark, path, ["k"], SCHEMA).collect()] == [("a", 1)]
