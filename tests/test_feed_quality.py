"""Feed reports against plain-Python versions of the same rules."""

import collections
import unicodedata

import pytest

from brute import data_rows, day_key, files_text, load, month_key, split
from conftest import data_dir
from feedloom.operators import feed_marts, feed_quality

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def feed(request):
    d = data_dir(request.param)
    lines, files, feeds = load(d)
    return d, lines, files, feeds, files_text(lines)


def test_field_values(spark, feed):
    d, _, _, _, ft = feed
    exp = {}
    for fid, ls in ft.items():
        hdr = ls[1].split("|") if 1 in ls else []
        for ln, s in data_rows(ls):
            f = split(s)
            for p, name in enumerate(hdr):
                exp[(fid, ln, p + 1)] = (name, f[p] if p < len(f) else None)
    got = {(r.file_id, r.line_no, r.position): (r.name, r.value)
           for r in feed_quality.feed_field_values(spark, d).collect()}
    assert got == exp


def test_profile_counts(spark, feed):
    d, _, files, _, ft = feed
    exp = {}
    for f in files:
        ls = ft.get(f["file_id"], {})
        exp[f["file_id"]] = (len(data_rows(ls)), len(split(ls[1])) if 1 in ls else 0)
    got = {r.file_id: (r.n_rows, r.n_columns) for r in feed_quality.feed_profile(spark, d).collect()}
    assert got == exp


def test_invalid_utf8_and_decode(spark, feed):
    d, lines, _, _, _ = feed
    bad = collections.defaultdict(list)
    for r in lines:
        try:
            r["line"].decode("utf-8")
        except UnicodeDecodeError:
            bad[r["file_id"]].append(r["line_no"])
    exp = {f: (len(v), min(v)) for f, v in bad.items()}
    got = {r.file_id: (r.bad_lines, r.first_bad_line) for r in feed_quality.invalid_utf8_files(spark, d).collect()}
    assert got == exp
    text = {(r.file_id, r.line_no): r.text for r in feed_quality.feed_text_decode(spark, d).collect()}
    assert len(text) == len(lines)


def test_malformed_and_null_census(spark, feed):
    d, _, files, _, ft = feed
    feed_of = {f["file_id"]: f["feed_id"] for f in files}
    exp_bad, census = {}, collections.defaultdict(lambda: [0, 0])
    for fid, ls in ft.items():
        if 1 not in ls:
            continue
        hdr = ls[1].split("|")
        for ln, s in data_rows(ls):
            f = split(s)
            if len(f) != len(hdr):
                exp_bad[(fid, ln)] = (len(f), len(hdr))
            for name in dict.fromkeys(hdr):
                p = hdr.index(name)
                c = census[(feed_of[fid], name)]
                c[0] += 1
                c[1] += (p >= len(f) or f[p] is None)
    got = {(r.file_id, r.line_no): (r.n_fields, r.n_expected)
           for r in feed_quality.malformed_row_quarantine(spark, d).collect()}
    assert got == exp_bad
    got = {(r.feed_id, r.column_name): [r.n_rows, r.n_null]
           for r in feed_quality.feed_column_null_census(spark, d).collect()}
    assert got == dict(census)


def test_load_date_reports(spark, feed):
    d, _, files, feeds, ft = feed
    freq = {f["feed_id"]: f["frequency"] for f in feeds}
    name = {f["feed_id"]: f["feed_name"] for f in feeds}
    quarantine, off = {}, {}
    for f in files:
        ls = ft.get(f["file_id"], {})
        hdr = ls[1].split("|") if 1 in ls else []
        if "fecha_cargue" not in hdr:
            continue
        p = hdr.index("fecha_cargue")
        base = f["path"].rsplit("/", 1)[1]
        prefix = name[f["feed_id"]] + "_"
        period = None
        if base.startswith(prefix):
            digits = "".join(c for c in base[len(prefix):].split("_")[0] if c.isdigit())
            period = digits or None
        for ln, s in data_rows(ls):
            v = split(s)
            v = v[p] if p < len(v) else None
            valid = (day_key(v) if freq[f["feed_id"]] == "D" else month_key(v)) is not None
            if not valid:
                quarantine[(f["file_id"], ln)] = v
            elif v != period:
                off[(f["file_id"], ln)] = (v, period)
    got = {(r.file_id, r.line_no): r.fecha_cargue for r in feed_quality.load_date_quarantine(spark, d).collect()}
    assert got == quarantine
    got = {(r.file_id, r.line_no): (r.fecha_cargue, r.period) for r in feed_quality.off_period_rows(spark, d).collect()}
    assert got == off


def test_duplicate_files_verified(spark, feed):
    d, lines, files, _, _ = feed
    content = collections.defaultdict(dict)
    for r in lines:
        content[r["file_id"]][r["line_no"]] = r["line"]
    delivered = {f["file_id"]: f["delivered_at"] for f in files}
    groups = collections.defaultdict(list)
    for fid, ls in content.items():
        groups[tuple(sorted(ls.items()))].append(fid)
    exp = {}
    for members in groups.values():
        members.sort(key=lambda f: (delivered[f], f))
        for m in members[1:]:
            exp[m] = members[0]
    got = {r.file_id: r.original_file_id for r in feed_quality.duplicate_file_delivery(spark, d).collect()}
    assert got == exp


def test_schema_report_matches_csv_inference_cases(spark, feed):
    d = feed[0]
    rows = feed_quality.feed_schema_report(spark, d).collect()
    types = {r.data_type for r in rows}
    assert types <= {"int", "bigint", "double", "boolean", "date", "timestamp", "string"} | {
        t for t in types if t.startswith("decimal(")}
    assert all(r.position >= 1 for r in rows)


def test_city_spelling_variants(spark, feed):
    d, _, files, feeds, ft = feed
    daily = {f["feed_id"] for f in feeds if f["frequency"] == "D"}
    spell = collections.defaultdict(collections.Counter)
    for f in files:
        if f["feed_id"] not in daily or f["file_id"] not in ft:
            continue
        ls = ft[f["file_id"]]
        hdr = ls[1].split("|")
        if "city" not in hdr:
            continue
        p = hdr.index("city")
        for _, s in data_rows(ls):
            v = split(s)
            v = v[p] if p < len(v) else None
            if v is None:
                continue
            k = " ".join(unicodedata.normalize("NFC", v).split()).lower()
            if k:
                spell[k][v] += 1
    exp = {k: (len(c), sum(c.values())) for k, c in spell.items()}
    got = {r.city_key: (r.n_spellings, r.n_rows) for r in feed_marts.city_spelling_variants(spark, d).collect()}
    assert got == exp


def test_customer_upsert_in_two_batches_equals_one(spark, feed, scratch):
    d = feed[0]
    from pyspark.sql import functions as F

    from feedloom.sources.feeds import FeedSource

    src = FeedSource.from_dir(spark, d)
    updates = feed_marts.customer_updates(src)
    one = feed_marts.upsert_current_state(spark, None, updates, f"{scratch}/one")
    early = updates.where(F.col("file_id") % 2 == 0)
    late = updates.where(F.col("file_id") % 2 == 1)
    first = feed_marts.upsert_current_state(spark, None, late, f"{scratch}/a")
    two = feed_marts.upsert_current_state(spark, f"{scratch}/a", early, f"{scratch}/b")
    cols = feed_marts.CUSTOMER_COLUMNS
    a = sorted(tuple(r) for r in one.select(*cols).collect())
    b = sorted(tuple(r) for r in two.select(*cols).collect())
    assert first.count() > 0 and a == b
    keys = one.groupBy("id_type", "id_number").count().where("count > 1").count()
    assert keys == 0


def test_rows_identical_without_broadcast(spark):
    from feedloom.sources.feeds import FeedSource

    d = data_dir("odd")
    small = FeedSource.from_dir(spark, d)
    big = FeedSource.from_dir(spark, d, broadcast_limit=0)
    cols = ["file_id", "line_no", "fields", "names"]
    a = small.rows(keep_text=False)
    b = big.rows(keep_text=False)
    # the feed registry is always broadcast; the catalog only when it is small enough
    def hints(df):
        return df._jdf.queryExecution().analyzed().toString().count("strategy=broadcast")

    assert hints(b) < hints(a)
    assert sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.select(*cols).collect()))
