"""Customer history, as-of enrichment, loan moves and loads by event day against plain-Python
versions of their rules."""

import collections
import datetime
import types

import pytest

from brute import day_key, month_key
from conftest import data_dir
from feedloom.operators import feed_marts
from feedloom.plans import loads
from test_feed_marts import integer, rows_of, ts24

SCALES = ["sf0.001", "odd"]
TRACKED = ("full_name", "city", "segment", "email", "phone")


def latest(rows, key):
    """{key: record} of the latest delivered row of every key that is not None."""
    best = {}
    for f, _, line_no, rec in rows:
        k, order = key(rec), (f["delivered_at"], f["file_id"], line_no)
        if k is not None and (k not in best or order > best[k][0]):
            best[k] = (order, rec)
    return {k: rec for k, (_, rec) in best.items()}


def customer_key(rec):
    if rec.get("id_type") is None or rec.get("id_number") is None:
        return None
    return rec["id_type"].strip(" ").upper(), rec["id_number"]


def customer_days(d):
    def key(rec):
        k, day = customer_key(rec), day_key(rec.get("fecha_cargue"))
        return None if k is None or day is None else (*k, day)

    out = collections.defaultdict(list)
    for (a, b, day), rec in sorted(latest(rows_of(d, "customers"), key).items()):
        out[(a, b)].append((day, rec))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_customer_history(spark, scale):
    d = data_dir(scale)
    expected = set()
    for k, days in customer_days(d).items():
        versions = []
        for day, rec in days:
            values = tuple(rec.get(c) for c in TRACKED)
            if not versions or versions[-1][1] != values:
                versions.append((day, values))
        ends = [day for day, _ in versions[1:]] + [None]
        expected |= {(*k, day, end, *values) for (day, values), end in zip(versions, ends)}
    got = [tuple(r) for r in feed_marts.customer_history(spark, d).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_card_transactions_as_of_their_day(spark, scale):
    d = data_dir(scale)
    days, expected = customer_days(d), {}
    for txn_id, rec in latest(rows_of(d, "card_transactions"), lambda r: r.get("txn_id")).items():
        at = ts24(rec.get("txn_ts"))
        known = [x for x in days.get(customer_key(rec), []) if at is not None and x[0] <= at.date()]
        state = (known[-1][0], known[-1][1].get("segment"), known[-1][1].get("city")) if known else (None, None, None)
        expected[txn_id] = (at and at.date(), *state)
    got = feed_marts.card_txn_customer_asof(spark, d).collect()
    assert len(got) == len(expected)
    assert {r.txn_id: tuple(r)[1:] for r in got} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_loan_bucket_migration(spark, scale):
    d = data_dir(scale)

    def bucket(days):
        n = integer(days)
        if n is None or n < 0:
            return "unknown"
        return "current" if n == 0 else "1-30" if n <= 30 else "31-90" if n <= 90 else "91-180" if n <= 180 else "181+"

    def key(rec):
        month = month_key(rec.get("fecha_cargue"))
        return None if rec.get("loan_id") is None or month is None else (rec["loan_id"], month)

    before, expected = {}, collections.Counter()
    for (loan, month), rec in sorted(latest(rows_of(d, "loan_portfolio"), key).items()):
        now = bucket(rec.get("days_past_due"))
        expected[(month, before.get(loan), now)] += 1
        before[loan] = now
    got = {tuple(r)[:3]: r.n_loans for r in feed_marts.loan_bucket_migration(spark, d).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_load_date_from_event_time(spark, scale):
    d = data_dir(scale)
    n, moved = collections.Counter(), collections.Counter()
    for _, _, _, rec in rows_of(d, "card_transactions"):
        at = ts24(rec.get("txn_ts"))
        day = at and at.date()
        n[day] += 1
        moved[day] += (day and day.strftime("%Y%m%d")) != rec.get("fecha_cargue")
    got = {r.partition: (r.n_rows, r.n_moved) for r in loads.load_date_from_txn_ts(spark, d).collect()}
    assert got == {day: (n[day], moved[day]) for day in n}


def test_rows_of_files_without_delivery_time_are_merged(spark):
    at = datetime.datetime(2024, 1, 1)
    updates = spark.createDataFrame(
        [("a", (at,)), ("b", (at + datetime.timedelta(days=9),)), ("c", (None,))], "k string, version struct<delivered_at timestamp>")
    source = types.SimpleNamespace(files=updates.select("version.delivered_at"))
    first, second = feed_marts._delivery_halves(source, updates)
    assert sorted(r["k"] for r in first.collect()) == ["a", "c"] and [r["k"] for r in second.collect()] == ["b"]
