"""Differences between repeated deliveries, unusual partition sizes and stamped load dates."""

import collections
import datetime as dt
import re
import statistics

import pytest
from brute import data_rows, files_text, load
from brute import replay as brute_replay
from conftest import data_dir

from feedloom.operators.feed_quality import load_date_stamp
from feedloom.operators.file_diff import diff_files, feed_file_diff
from feedloom.plans.volumes import load_volume_anomalies, volume_anomalies


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_changes_equal_a_plain_diff(spark, scale):
    lines, files, feeds = load(data_dir(scale))
    texts, names = files_text(lines), {f["feed_id"]: f["feed_name"] for f in feeds}
    periods = collections.defaultdict(list)
    for f in files:
        if found := re.match(re.escape(names[f["feed_id"]]) + "_([0-9]+)", f["path"].rsplit("/", 1)[-1]):
            periods[f["feed_id"], f["sender"], found[1]].append((f["delivered_at"], f["file_id"]))
    want = {}
    for mine in map(sorted, periods.values()):
        for (_, old), (_, new) in zip(mine, mine[1:]):
            before, after = (collections.Counter(texts[k].values()) if k in texts else collections.Counter() for k in (old, new))
            want |= {(new, old, line): (before[line], after[line]) for line in before | after if before[line] != after[line]}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in feed_file_diff(spark, data_dir(scale)).collect()} == want


def test_changes_of_made_up_files(spark):
    files = {1: ["head", "a", "a", "b", ""], 2: ["head", "b", "a", "a", ""], 3: ["head", "a", "B", "c", "c"], 5: ["x"]}
    lines = spark.createDataFrame([(k, t) for k, v in files.items() for t in v], "file_id long, text string")
    pairs = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "file_id long, previous_file_id long")
    found = {(r.file_id, r.line): (r.n_before, r.n_after) for r in diff_files(lines, pairs).collect()}
    assert found == {(3, "b"): (1, 0), (3, "a"): (2, 1), (3, ""): (1, 0), (3, "B"): (0, 1), (3, "c"): (0, 2),
                     (4, "head"): (1, 0), (4, "a"): (1, 0), (4, "B"): (1, 0), (4, "c"): (2, 0)}


def test_planted_gaps_and_doubled_days_are_found(spark):
    first = dt.date(2024, 1, 1)
    sizes = {first + dt.timedelta(days=k): 100 if k % 7 < 5 else 10 for k in range(70)}
    odd = {first + dt.timedelta(days=15): 0, first + dt.timedelta(days=16): 50, first + dt.timedelta(days=20): 20, first + dt.timedelta(days=22): 51}
    counts = [("s", "t", d, n) for d, n in (sizes | odd).items() if n] + [("s", "t", None, 5), ("s", "m", dt.date(2024, 1, 1), 4), ("s", "m", dt.date(2024, 3, 1), 4)]
    found = volume_anomalies(spark.createDataFrame(counts, "table_schema string, table_name string, partition date, n_rows long"),
                             spark.createDataFrame([("s", "t", "DAY"), ("s", "m", "MONTH")], "table_schema string, table_name string, grain string"))
    assert {(r.table_name, r.partition): r.state for r in found.collect() if r.state != "normal"} == {
        **{("t", d): s for d, s in zip(odd, ["missing", "low", "high"], strict=False)}, ("m", dt.date(2024, 2, 1)): "missing"}


def test_volumes_of_the_given_requests(spark):
    _, counts, grain = brute_replay(data_dir("odd"))
    held = {k: n for k, n in counts.items() if k[2]}
    found = {tuple(r)[:3]: (r.n_rows, r.usual_rows) for r in load_volume_anomalies(spark, data_dir("odd")).collect()}
    assert {k: n for k, (n, _) in found.items() if n} == held
    for (schema, table, day), (_, usual) in found.items():
        like = [n for (s, t, d), n in held.items() if (s, t) == (schema, table) and (grain[s, t] == "MONTH" or d.weekday() == day.weekday())]
        assert usual == (statistics.median(like) if like else None)


def test_stamped_load_dates(spark):
    lines, files, feeds = load(data_dir("odd"))
    daily = {f["feed_id"] for f in feeds if f["frequency"] == "D"}
    of_feed = {f["file_id"]: f["feed_id"] for f in files}
    want = {k: n for k, v in files_text(lines).items() if of_feed.get(k) in daily and (n := len(data_rows(v)))}
    days = {spark.sql("select date_format(current_date(), 'yyyyMMdd')").first()[0]}
    rows = load_date_stamp(spark, data_dir("odd")).collect()
    days.add(spark.sql("select date_format(current_date(), 'yyyyMMdd')").first()[0])
    assert {r.file_id: r.n_rows for r in rows} == want and {str(r.fecha_cargue).replace("-", "") for r in rows} <= days
