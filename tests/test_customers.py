"""Customer reports across feeds against plain-Python versions of their rules."""

import collections

import pytest
from conftest import data_dir
from test_feed_marts import SCALES, dec, month_key, rows_of, ts24

from feedloom.operators import customers


def customer(rec):
    a, b = rec.get("id_type"), rec.get("id_number")
    return None if a is None or b is None else (a.strip(" ").upper(), b)


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_activity(spark, scale):
    d = data_dir(scale)
    txns, loans = {}, {}
    for f, _, ln, r in rows_of(d, "card_transactions"):
        ts = ts24(r.get("txn_ts"))
        if r.get("txn_id") is not None and ts and customer(r):
            txns.setdefault(r["txn_id"], []).append(((f["delivered_at"], f["file_id"], ln), (*customer(r), ts.date().replace(day=1)), r))
    for f, _, ln, r in rows_of(d, "loan_portfolio"):
        month = month_key(r.get("fecha_cargue"))
        if r.get("loan_id") is not None and month and customer(r):
            loans.setdefault((r["loan_id"], month), []).append(((f["delivered_at"], f["file_id"], ln), (*customer(r), month), r))
    expected = collections.defaultdict(lambda: [0, [], 0, [], []])
    for rows in txns.values():
        _, key, r = max(rows, key=lambda x: x[0])
        expected[key][0] += 1
        if (r.get("currency") or "").upper() == "COP":
            expected[key][1].append(dec(r.get("amount")))
    for rows in loans.values():
        _, key, r = max(rows, key=lambda x: x[0])
        expected[key][2] += 1
        expected[key][3].append(dec(r.get("principal")))
        expected[key][4].append(dec(r.get("days_past_due")))

    def over(values, f):
        values = [v for v in values if v is not None]
        return f(values) if values else None

    found = customers.customer_monthly_activity(spark, d).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        n_txn, spent, n_loans, principal, days = expected[r.id_type, r.id_number, r.month]
        assert (r.n_txn, r.n_loans, r.max_days_past_due) == (n_txn, n_loans, over(days, max))
        assert r.spent_cop == (None if over(spent, sum) is None else pytest.approx(float(over(spent, sum))))
        assert r.total_principal == (None if over(principal, sum) is None else pytest.approx(float(over(principal, sum))))


@pytest.mark.parametrize("scale", SCALES)
def test_reference_check(spark, scale):
    d = data_dir(scale)
    known = {customer(r) for _, _, _, r in rows_of(d, "customers")}
    expected = collections.Counter(
        (meta["feed_id"], *customer(r)) for feed in customers.NAMING_FEEDS for _, meta, _, r in rows_of(d, feed)
        if customer(r) and customer(r) not in known)
    found = customers.customer_reference_check(spark, d).collect()
    assert {(r.feed_id, r.id_type, r.id_number): r.n_rows for r in found} == expected
    assert len(found) == len(expected) > 0
