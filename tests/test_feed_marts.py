"""Feed marts and remaining reports against plain-Python versions of their rules."""

import collections
import datetime
import decimal
import re

import pytest

from brute import data_rows, day_key, files_text, load, month_key, split
from conftest import data_dir
from feedloom.operators import feed_marts, feed_quality

SCALES = ["sf0.001", "odd"]


def rows_of(d, feed_name=None, frequency=None):
    """(file, line_no, {name: value}) for every data row, fields found by header name."""
    lines, files, feeds = load(d)
    ft = files_text(lines)
    fmeta = {f["feed_id"]: f for f in feeds}
    out = []
    for f in files:
        meta = fmeta[f["feed_id"]]
        if feed_name and meta["feed_name"] != feed_name:
            continue
        if frequency and meta["frequency"] != frequency:
            continue
        ls = ft.get(f["file_id"], {})
        if 1 not in ls:
            continue
        hdr = ls[1].split("|")
        for ln, s in data_rows(ls):
            v = split(s)
            rec = {}
            for i, h in enumerate(hdr):
                if h not in rec:
                    rec[h] = v[i] if i < len(v) else None
            out.append((f, meta, ln, rec))
    return out


def dec(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    return decimal.Decimal(s)


def integer(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None


def ts24(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return datetime.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-6 * max(1, abs(b)))


@pytest.mark.parametrize("scale", SCALES)
def test_card_txn_daily_totals(spark, scale):
    d = data_dir(scale)
    best = {}
    for f, _, ln, r in rows_of(d, "card_transactions"):
        if r.get("txn_id") is None:
            continue
        k = (f["delivered_at"], f["file_id"], ln)
        if r["txn_id"] not in best or k > best[r["txn_id"]][0]:
            best[r["txn_id"]] = (k, r)
    exp = collections.defaultdict(lambda: [0, None])
    for _, r in best.values():
        ts = ts24(r.get("txn_ts"))
        cur = r.get("currency")
        key = (ts.date() if ts else None, cur.strip(" ").upper() if cur is not None else None)
        exp[key][0] += 1
        a = dec(r.get("amount"))
        if a is not None:
            exp[key][1] = (exp[key][1] or 0) + a
    got = {(x.txn_day, x.currency): (x.n_txn, x.total_amount) for x in feed_marts.card_txn_daily_totals(spark, d).collect()}
    assert set(got) == set(exp)
    for k, (n, total) in exp.items():
        assert got[k][0] == n and close(got[k][1], None if total is None else float(total))


def _latest_files(rows):
    chosen = {}
    for f, meta, _, _ in rows:
        name = f["path"].rsplit("/", 1)[1]
        m = re.match(re.escape(meta["feed_name"]) + r"_([0-9]+)", name)
        key = (f["sender"], m.group(1) if m else None)
        if key not in chosen or (f["delivered_at"], f["file_id"]) > chosen[key]:
            chosen[key] = (f["delivered_at"], f["file_id"])
    return {v[1] for v in chosen.values()}


@pytest.mark.parametrize("scale", SCALES)
def test_branch_balance_monthly(spark, scale):
    d = data_dir(scale)
    rows = rows_of(d, "branch_balances")
    keep = _latest_files(rows)
    exp = collections.defaultdict(lambda: [None, None, 0])
    for f, _, _, r in rows:
        m = month_key(r.get("fecha_cargue"))
        if f["file_id"] not in keep or m is None:
            continue
        e = exp[(m, r.get("branch_code"))]
        a, b = integer(r.get("accounts")), dec(r.get("balance"))
        if a is not None:
            e[0] = (e[0] or 0) + a
        if b is not None:
            e[1] = (e[1] or 0) + b
        e[2] += 1
    got = {(x.month, x.branch_code): (x.total_accounts, x.total_balance, x.n_rows)
           for x in feed_marts.branch_balance_monthly(spark, d).collect()}
    assert set(got) == set(exp)
    for k, (a, b, n) in exp.items():
        assert got[k][0] == a and got[k][2] == n and close(got[k][1], None if b is None else float(b))


@pytest.mark.parametrize("scale", SCALES)
def test_loan_delinquency_buckets(spark, scale):
    d = data_dir(scale)
    rows = rows_of(d, "loan_portfolio")
    keep = _latest_files(rows)

    def bucket(v):
        x = integer(v)
        if x is None or x < 0:
            return "unknown"
        return "current" if x == 0 else "1-30" if x <= 30 else "31-90" if x <= 90 else "91-180" if x <= 180 else "181+"

    loans = collections.defaultdict(set)
    principal = collections.defaultdict(lambda: None)
    for f, _, _, r in rows:
        m = month_key(r.get("fecha_cargue"))
        if f["file_id"] not in keep or m is None:
            continue
        k = (m, bucket(r.get("days_past_due")))
        loans[k]
        if r.get("loan_id") is not None:
            loans[k].add(r["loan_id"])
        p = dec(r.get("principal"))
        if p is not None:
            principal[k] = (principal[k] or 0) + p
    got = {(x.month, x.bucket): (x.n_loans, x.total_principal)
           for x in feed_marts.loan_delinquency_buckets(spark, d).collect()}
    assert set(got) == set(loans)
    for k in loans:
        assert got[k][0] == len(loans[k])
        assert close(got[k][1], None if principal[k] is None else float(principal[k]))


@pytest.mark.parametrize("scale", SCALES)
def test_rows_by_cluster_key(spark, scale):
    d = data_dir(scale)
    exp = collections.Counter()
    for f, _, _, r in rows_of(d, frequency="D"):
        exp[(f["feed_id"], day_key(r.get("fecha_cargue")), r.get("id_type"), r.get("city"))] += 1
    got = {(x.feed_id, x.partition, x.id_type, x.city): x.n_rows for x in feed_marts.rows_by_cluster_key(spark, d).collect()}
    assert got == dict(exp)


@pytest.mark.parametrize("scale", SCALES)
def test_customer_current_state(spark, scale):
    d = data_dir(scale)
    best = {}
    for f, _, ln, r in rows_of(d, "customers"):
        it, num, as_of = r.get("id_type"), r.get("id_number"), day_key(r.get("fecha_cargue"))
        if it is None or num is None or as_of is None:
            continue
        key = (it.strip(" ").upper(), num)
        version = (as_of, f["delivered_at"], f["file_id"], ln)
        if key not in best or version > best[key][0]:
            best[key] = (version, tuple(r.get(c) for c in feed_marts.CUSTOMER_VALUES))
    exp = {k: (v[0][0],) + v[1] for k, v in best.items()}
    got = {(x.id_type, x.id_number): (x.as_of,) + tuple(x[c] for c in feed_marts.CUSTOMER_VALUES)
           for x in feed_marts.customer_current_upsert(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_timestamps_and_iso_dates(spark, scale):
    d = data_dir(scale)
    exp_ts, exp_cast = {}, {}
    lines, files, _ = load(d)
    ft = files_text(lines)
    for f in files:
        ls = ft.get(f["file_id"], {})
        if 1 not in ls:
            continue
        hdr = ls[1].split("|")
        pos = [hdr.index(n) for n in ("created_ts", "txn_ts") if n in hdr]
        for ln, s in data_rows(ls):
            v = split(s)
            if pos:
                p = min(pos)
                raw = v[p] if p < len(v) else None
                t = ts24(raw)
                h = t.hour if t else None
                t12 = t.replace(hour=h % 12) if t and 1 <= h <= 12 else None
                exp_ts[(f["file_id"], ln)] = (t, t12)
            if "fecha_cargue" in hdr:
                p = hdr.index("fecha_cargue")
                raw = v[p] if p < len(v) else None
                val = None
                if raw and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
                    try:
                        val = datetime.date.fromisoformat(raw)
                    except ValueError:
                        val = None
                exp_cast[(f["file_id"], ln)] = val
    got = {(x.file_id, x.line_no): (x.ts, x.ts_12h) for x in feed_quality.feed_timestamp_parse(spark, d).collect()}
    assert got == exp_ts
    got = {(x.file_id, x.line_no): x.fecha_cargue for x in feed_quality.load_date_cast(spark, d).collect()}
    assert got == exp_cast


def _infer(values):
    kinds = set()
    digits = 0
    for v in values:
        if v is None:
            continue
        if re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
            if -2**31 <= n < 2**31:
                kinds.add("int")
            elif -2**63 <= n < 2**63:
                kinds.add("bigint")
            else:
                kinds.add("decimal")
                digits = max(digits, len(v.lstrip("+-").lstrip("0")) or 1)
        elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            kinds.add("double")
        elif v.lower() in ("true", "false"):
            kinds.add("boolean")
        elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and _valid(v, "%Y-%m-%d"):
            kinds.add("date")
        elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v) and _valid(v, "%Y-%m-%d %H:%M:%S"):
            kinds.add("timestamp")
        else:
            kinds.add("string")
    if not kinds:
        return "string"
    if kinds <= {"int", "bigint", "decimal"}:
        return f"decimal({digits},0)" if "decimal" in kinds else "bigint" if "bigint" in kinds else "int"
    if kinds <= {"int", "bigint", "decimal", "double"}:
        return "double"
    if kinds in ({"boolean"}, {"date"}):
        return kinds.pop()
    if kinds <= {"date", "timestamp"}:
        return "timestamp"
    return "string"


def _valid(v, fmt):
    try:
        datetime.datetime.strptime(v, fmt)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("scale", SCALES)
def test_schema_report(spark, scale):
    d = data_dir(scale)
    lines, files, _ = load(d)
    ft = files_text(lines)
    exp = {}
    for f in files:
        ls = ft.get(f["file_id"], {})
        if 1 not in ls:
            continue
        hdr = split(ls[1])
        names = ls[1].split("|")
        rows = [split(s) for _, s in data_rows(ls)]
        for i, name in enumerate(names):
            exp[(f["file_id"], i + 1)] = (name, _infer([r[i] if i < len(r) else None for r in rows]))
    got = {(x.file_id, x.position): (x.name, x.data_type) for x in feed_quality.feed_schema_report(spark, d).collect()}
    assert got == exp
