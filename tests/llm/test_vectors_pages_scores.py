"""Embeddings, web archives and learned scores."""

import base64
import collections
import datetime as dt
import gzip
import hashlib
import os
import pathlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import near_vectors, quality, toxicity, web_archive
from feedloom.operators.components import components
from feedloom.llm.folds import held_out

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 60)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    rows = [base[k % 40] + rng.standard_normal(16) * 0.04 * (k % 5) for k in range(400)] + [base[0] + rng.standard_normal(16) * 0.01 for _ in range(150)]
    rows = [([float(np.float32(x)) for x in v], int(k % 3 == 0)) for k, v in enumerate(rows)]
    odd = [(None, 0), ([], 0), ([0.0] * 16, 0), ([float("nan")] * 16, 0), ([None] + [1.0] * 15, 0), (rows[0][0], None), ([1.0, 2.0], 0)]
    table = [(k, v, label, None) for k, (v, label) in enumerate(rows + odd)]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(table, VECTORS)).collect()}
    unit = np.array([v for v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, x in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    got = np.array([found[k]["n_links"] for k in range(len(rows))])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.99 * linked.sum() > 0
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(len(rows), len(table)))


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 60)] + [(200, 200), (300, 301), (301, 300), (None, 5)]
    found = {r["vertex"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{100 + k: 100 for k in range(1, 60)}, 301: 300}


def test_archives_return_every_page(spark, scratch):
    html = ["<p>é</p>", "<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb", "<p>é</p>", "long " * 50_000]
    urls = ["http://b.example.com/x", "http://a.example.com/", None, "not a url", "http://a.example.com/\r\nz", "http://B.example.com/x", "http://a.example.org/"]
    rows = [(k, u, h, "x") for k, (u, h) in enumerate(zip(urls, html, strict=True))] + [(None, urls[0], html[0], None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    web_archive.write_archives(pages, f"{scratch}/archives")
    rows = web_archive.capture_index(web_archive.read_archives(spark, f"{scratch}/archives")).orderBy("range", "place").collect()
    assert [(r["url_key"], -1 if r["id"] is None else r["id"]) for r in rows] == sorted((r["url_key"], -1 if r["id"] is None else r["id"]) for r in rows)
    assert len(rows) == len(html) + 2 and [r["record_type"] for r in rows if r["id"] is None] == ["response"] * 2
    by_id = {r["id"]: r for r in rows}
    for k, h in enumerate(html):
        data = (h or "").encode()
        assert (by_id[k]["payload_bytes"], by_id[k]["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert by_id[k]["intact"] is (None if by_id[k]["refers_to"] else True)
        head, payload = web_archive.read_record(spark, by_id[k]["file"], by_id[k]["offset"], by_id[k]["length"])
        assert head["WARC-Record-ID"] == f"<urn:page:{k}>" and payload == (b"" if by_id[k]["refers_to"] else data)
    assert {k: by_id[k]["refers_to"] for k in by_id if k is not None} == {0: 5, 1: 5, 2: 3, 3: None, 4: None, 5: None, 6: None}


def test_archives_are_plain_gzip_and_damage_is_seen(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.example.com/", "text", dt.datetime(2024, 5, 1, 12, tzinfo=dt.UTC))], "page_id long, url string, html string, seen timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        web_archive.write_archives(pages.coalesce(1), f"{scratch}/archives", time_col="seen")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    record = b"".join(gzip.decompress(f.read_bytes()) for f in pathlib.Path(scratch, "archives").glob("part-*"))
    assert b"WARC-Date: 2024-05-01T12:00:00Z\r\n" in record and record.endswith(b"text\r\n\r\n")
    # a payload that was changed on purpose
    pathlib.Path(scratch, "damaged").mkdir()
    pathlib.Path(scratch, "damaged", "part-0").write_bytes(gzip.compress(record[:-4].replace(b"text", b"test")))
    assert [r["intact"] for f in ("archives", "damaged") for r in web_archive.read_archives(spark, f"{scratch}/{f}").collect()] == [True, False]


def test_index_orders_captures_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 100)
    # a third of all captures are of one page
    captures = spark.range(3000, numPartitions=5).selectExpr(
        "id", "concat('http://', if(id % 3 = 0, 'hot', cast(hash(id) as string)), '.example.com/') as url", "cast(id % 7 as string) as captured_at", "1L as payload_bytes",
        "'x' as payload_digest", "'response' as record_type", "cast(null as long) as refers_to", "true as intact", "'f' as file", "id as offset", "1L as length")
    rows = web_archive.capture_index(captures).orderBy("range", "place").collect()
    keys = [(r["url_key"], r["captured_at"], r["id"]) for r in rows]
    assert keys == sorted(keys) and len(keys) == 3000
    sizes = collections.Counter(r["range"] for r in rows)
    assert len(sizes) >= 20 and max(sizes.values()) <= 400


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(50), n, i) for i in range(rng.randrange(12))) for n in range(k)]
        assert list(web_archive.merged(runs)) == sorted(x for r in runs for x in r)


def _auc(scored, labels, target):
    rows = scored.join(labels.select("doc_id", target), "doc_id").where(held_out(F.col("doc_id"))).select("score", target).collect()
    high, low = ([r["score"] for r in rows if r[target] == y] for y in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in high for b in low) / (len(high) * len(low))


@pytest.mark.parametrize("target", ["toxic", "quality"])
def test_scores_rank_held_out_documents(spark, target):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.document_toxicity(spark, folder) if target == "toxic" else quality.document_quality(spark, folder)
    assert _auc(scored, labels, target) > 0.9


def test_scores_without_labels_or_texts(spark):
    # made-up insults
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you are a stupid idiot"), (4, "word " * 20_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for table in (docs, docs.limit(0)):
        scores = toxicity.toxicity_scores(table, toxicity.fit_toxicity(table, labels)).collect()
        assert len(scores) == table.count() and all(0 <= r["score"] <= 1 for r in scores)
        statistics = quality.text_statistics(table)
        rows = statistics.select(quality.rule_score(*quality.fit_rules(statistics, labels)).alias("score")).collect()
        assert [r["score"] for r in rows] == [0.5] * len(rows)


@pytest.mark.parametrize("n", [1000, 6000])
def test_forest_grows_in_proportion_and_finds_planted_pairs(spark, monkeypatch, n):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 60)
    rng = np.random.default_rng(n)
    base = rng.standard_normal((n, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.standard_normal((n // 10, 32))
    aside -= (aside * base[:n // 10]).sum(axis=1, keepdims=True) * base[:n // 10]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.9805 * base[:n // 10] + np.sqrt(1 - 0.9805**2) * aside
    rows = [(k, v.tolist(), 0, None) for k, v in enumerate(np.concatenate([base, near]).astype(np.float32))]
    table = spark.createDataFrame(rows, VECTORS)
    leaves = near_vectors._forest(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label", F.lit(32).alias("size")))
    assert leaves.distinct().count() <= 3 * near_vectors.TREES * len(rows)
    found = {r["vec_id"]: r["component_id"] for r in near_vectors.near_vectors(table).collect()}
    assert sum(found[n + k] == found[k] for k in range(n // 10)) >= 0.9 * (n // 10)


def test_known_labels_correct_the_label_model():
    import numpy as np

    from feedloom.llm.toxicity import with_known

    # votes seen on 40 toxic texts, on 40 others, and on none with a label
    got = with_known(np.array([0.07, 0.9, 0.3]), np.array([[0, 40, 0], [40, 0, 0]]))
    assert got[0] > 0.8 and got[1] < 0.2 and abs(got[2] - 0.3) < 1e-9
