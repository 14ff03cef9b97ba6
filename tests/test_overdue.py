"""Overdue deliveries, in one batch or many and across restarts, against a plain-Python calendar."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from feedloom.streaming.overdue import overdue_delivery_alerts, run_overdue_alerts


def plain_alerts(files, feeds):
    kinds = {f["feed_id"]: (f["feed_name"], f["frequency"]) for f in feeds}
    seen = {}
    for f in files:
        name, frequency = kinds[f["feed_id"]]
        found = re.match(re.escape(name) + r"_([0-9]+)", f["path"].rsplit("/", 1)[-1])
        try:
            text = found[1] if found else ""
            day = dt.datetime.strptime(text, "%Y%m%d" if len(text) == 8 else "%Y%m").date()
        except ValueError:
            continue
        if len(text) == {"D": 8, "M": 6}[frequency]:
            seen.setdefault((f["feed_id"], f["sender"]), []).append((f["delivered_at"], f["file_id"], day))

    def after(day, frequency):
        return day + dt.timedelta(days=1) if frequency == "D" else (day + dt.timedelta(days=32)).replace(day=1)

    latest, out = max((x[0] for v in seen.values() for x in v), default=None), set()
    for (feed, sender), mine in seen.items():
        frequency, day = kinds[feed][1], min(mine)[2]
        while (due := dt.datetime.combine(after(day, frequency), dt.time()) + dt.timedelta(days=1)) <= latest:
            if not any(d == day and at < due for at, _, d in mine):
                out.add((feed, sender, day, due))
            day = after(day, frequency)
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_alerts_of_the_given_files(spark, scale):
    d = data_dir(scale)
    found = [tuple(r) for r in overdue_delivery_alerts(spark, d).collect()]
    want = plain_alerts(pq.read_table(f"{d}/feed_files.parquet").to_pylist(), pq.read_table(f"{d}/feeds.parquet").to_pylist())
    assert len(found) == len(want) and set(found) == want


def test_alerts_across_batches_and_restarts(spark, scratch):
    # made-up deliveries: gaps, a late file, one exactly at its due time, and a silent sender
    feeds = [{"feed_id": 1, "feed_name": "customers", "frequency": "D"}, {"feed_id": 2, "feed_name": "loans", "frequency": "M"}]
    rows = [("customers_20240103.txt", 1, "A", "2024-01-04 02:00:00"), ("customers_20240103.txt", 1, "B", "2024-01-04 02:00:00"),
            ("loans_202401.txt", 2, "A", "2024-01-04 02:00:00"), ("customers_20240105.txt", 1, "A", "2024-01-06 00:00:00"),
            ("customers_20240104.txt", 1, "A", "2024-01-06 00:00:00"), ("customers_20240230.txt", 1, "A", "2024-01-06 00:00:01"),
            ("customers_202401.txt", 1, "C", "2024-01-07 00:00:00"), ("customers_20240107.txt", 1, "A", "2024-01-09 00:00:00"),
            ("loans_202404.txt", 2, "A", "2024-05-02 00:00:00")]
    files = [{"file_id": k, "feed_id": feed, "path": f"in/{path}", "sender": sender, "delivered_at": dt.datetime.fromisoformat(at)}
             for k, (path, feed, sender, at) in enumerate(rows)]
    spark.createDataFrame(feeds, "feed_id int, feed_name string, frequency string").write.parquet(f"{scratch}/feeds.parquet")
    for k in range(0, len(files), 2):
        part = spark.createDataFrame(files[k:k + 2], "file_id long, feed_id int, path string, sender string, delivered_at timestamp_ntz")
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/feed_files.parquet")
        found = [tuple(r) for r in run_overdue_alerts(spark, scratch, os.path.join(scratch, "work"), 1).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_alerts(files[:k + 2], feeds)
