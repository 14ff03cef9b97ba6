"""Loads from the line tables and the single-file ingest job over real CSV files."""

import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

from brute import data_rows, day_key, files_text, load, month_key, split
from conftest import data_dir
from feedloom.plans import ingest as ingest_job
from feedloom.plans import loads
from feedloom.sinks.warehouse import GrainConflict, Warehouse
from feedloom.sources.delimited import load_profile, read_delimited


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_and_monthly_loads(spark, scale):
    d = data_dir(scale)
    lines, files, feeds = load(d)
    ft = files_text(lines)
    freq = {f["feed_id"]: f["frequency"] for f in feeds}
    for fr, job in (("D", loads.daily_feed_load), ("M", loads.monthly_feed_load)):
        exp = collections.Counter()
        for f in files:
            ls = ft.get(f["file_id"], {})
            if freq[f["feed_id"]] != fr or 1 not in ls:
                continue
            hdr = ls[1].split("|")
            if "fecha_cargue" not in hdr or (fr == "D" and ("id_type" not in hdr or "city" not in hdr)):
                continue
            p = hdr.index("fecha_cargue")
            for _, s in data_rows(ls):
                v = split(s)
                v = v[p] if p < len(v) else None
                exp[(f["file_id"], day_key(v) if fr == "D" else month_key(v))] += 1
        got = {(r.file_id, r.partition): r.n_rows for r in job(spark, d).collect()}
        assert got == dict(exp)


def test_write_to_partition_uses_period(spark):
    d = data_dir("sf0.001")
    rows = loads.write_to_partition(spark, d).collect()
    lines, files, _ = load(d)
    ft = files_text(lines)
    by_id = {f["file_id"]: f for f in files}
    for r in rows:
        name = by_id[r.file_id]["path"].rsplit("/", 1)[1]
        assert r.partition.strftime("%Y%m%d") in name
        assert r.n_rows == len(data_rows(ft[r.file_id]))
    assert len({r.file_id for r in rows}) == len(rows)


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


# a small daily feed made up for the test: accents, a NULL city, a bad key, a quoted pipe
FEED = (
    "fecha_cargue|id_type|id_number|full_name|city|created_ts|balance\n"
    "20240115|CC|001|Ana|Bogotá|2024-01-15 13:30:00|10.5\n"
    "20240115|CC|002|\"Ruiz | Luis\"|null|2024-01-15 00:15:00|7\n"
    "20240116|NIT|003|Eva|Medellín|2024-01-16 12:30:00|1\n"
    "20230229|CC|004|Bad|Cali|2024-01-16 12:30:00|2\n"
)


def test_read_delimited_rules(spark, scratch):
    p = _write(os.path.join(scratch, "feed.txt"), FEED)
    df = read_delimited(spark, p)
    rows = df.orderBy("id_number").collect()
    assert [r.full_name for r in rows][:2] == ["Ana", "Ruiz | Luis"]
    assert rows[1].city is None and rows[0].city == "Bogotá"
    assert rows[0].created_ts == datetime.datetime(2024, 1, 15, 13, 30)
    assert dict(df.dtypes)["id_number"] == "int"
    assert load_profile(df).first().asDict() == {"n_rows": 4, "n_columns": 7}
    old = read_delimited(spark, p, timestamp_format="yyyy-MM-dd hh:mm:ss")
    assert old.orderBy("id_number").first().created_ts is None


def test_read_delimited_ragged_and_nulls(spark, scratch):
    p = _write(os.path.join(scratch, "r.txt"), 'a|b|c\n1|x|10\n2|y\n3|z|30|extra\n4|""|oops\n')
    rows = read_delimited(spark, p).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, "x", "10"), (2, "y", None), (3, "z", "30"), (4, "", "oops")]
    rows = read_delimited(spark, p, empty_as_null=True).orderBy("a").collect()
    assert rows[3].b is None


def test_ingest_appends_twice_and_lists_partitions(spark, scratch):
    p = _write(os.path.join(scratch, "feed.txt"), FEED)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t1")
    res = ingest_job.ingest(spark, wh, p, "landing", "daily_feed", "D")
    assert sorted(r.partition_id for r in res.partitions.collect()) == ["20240115", "20240116", "__NULL__"]
    ingest_job.ingest(spark, wh, p, "landing", "daily_feed", "D")
    table = spark.table(wh.qualified("landing", "daily_feed"))
    assert table.count() == 8
    assert table.where(F.col("partition").isNull()).count() == 2
    with pytest.raises(GrainConflict):
        ingest_job.ingest(spark, wh, p, "landing", "daily_feed", "M")
    with pytest.raises(ValueError):
        ingest_job.ingest(spark, wh, "/no/such/path", "landing", "daily_feed", "d")


def test_ingest_files_are_clustered(spark, scratch):
    p = _write(os.path.join(scratch, "feed.txt"), FEED)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t2")
    ingest_job.ingest(spark, wh, p, "landing", "clustered", "D")
    files = spark.table(wh.qualified("landing", "clustered")).select(
        F.input_file_name().alias("f"), "id_type", "city")
    for f in [r.f for r in files.select("f").distinct().collect()]:
        keys = [(r.id_type, r.city or "") for r in files.where(F.col("f") == f).collect()]
        assert keys == sorted(keys)


def test_ingest_monthly_needs_no_cluster_keys(spark, scratch):
    p = _write(os.path.join(scratch, "m.txt"), "fecha_cargue|amount\n202401|1\n202413|2\n20240115|3\n")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t3")
    res = ingest_job.ingest(spark, wh, p, "landing", "monthly_feed", "M")
    assert sorted(r.partition_id for r in res.partitions.collect()) == ["202401", "__NULL__"]


def test_preview_first_five_rows(spark):
    d = data_dir("odd")
    lines, _, _ = load(d)
    ft = files_text(lines)
    exp = {(fid, ln) for fid, ls in ft.items() for ln, _ in data_rows(ls)[:5]}
    got = {(r.file_id, r.line_no) for r in loads.feed_load_preview(spark, d).collect()}
    assert got == exp


def test_dataset_listing_spans_tables(spark, scratch):
    from feedloom.sinks.warehouse import list_partitions

    p = _write(os.path.join(scratch, "feed.txt"), FEED)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t4")
    ingest_job.ingest(spark, wh, p, "landing", "one", "D")
    ingest_job.ingest(spark, wh, p, "landing", "two", "D")
    rows = list_partitions(wh, "landing").collect()
    assert sorted({r.table_name for r in rows}) == ["one", "two"] and len(rows) == 6


def test_load_reports_written(spark, scratch):
    from feedloom.sources.feeds import FeedSource

    d = data_dir("sf0.001")
    src = FeedSource.from_dir(spark, d)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t5")
    res = loads.load_feed_files(spark, src, "M", wh)
    res.write_reports(os.path.join(scratch, "reports"))
    profile = spark.read.parquet(os.path.join(scratch, "reports", "profile")).collect()
    schema = spark.read.parquet(os.path.join(scratch, "reports", "schema")).collect()
    preview = spark.read.parquet(os.path.join(scratch, "reports", "preview"))
    assert {r.file_id for r in profile} == {r.file_id for r in res.counts.collect()} | {
        r.file_id for r in profile if r.n_rows == 0}
    assert len(schema) == sum(r.n_columns for r in profile)
    assert preview.groupBy("file_id").count().where("count > 5").count() == 0
