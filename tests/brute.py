"""Plain-Python versions of the feed rules, used as the expected side of tests."""

import collections
import datetime
import re

import pyarrow.parquet as pq


def load(d):
    lines = pq.read_table(d + "/feed_lines.parquet").to_pylist()
    files = pq.read_table(d + "/feed_files.parquet").to_pylist()
    feeds = pq.read_table(d + "/feeds.parquet").to_pylist()
    return lines, files, feeds


def text(b):
    s = b.decode("utf-8", "replace")
    return s[:-1] if s.endswith("\r") else s


def split(s):
    out, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"' and '"' in s[i + 1:]:
            j = s.index('"', i + 1)
            k = s.find("|", j + 1)
            inner = s[i + 1:j] + (s[j + 1:] if k < 0 else s[j + 1:k])
            out.append(None if inner == "null" else inner)
        else:
            k = s.find("|", i)
            raw = s[i:] if k < 0 else s[i:k]
            out.append(None if raw in ("", "null") else raw)
        if k < 0:
            return out
        i = k + 1


def files_text(lines):
    by = collections.defaultdict(dict)
    for r in lines:
        by[r["file_id"]][r["line_no"]] = text(r["line"])
    return by


def data_rows(ls):
    return [(ln, s) for ln, s in sorted(ls.items()) if ln != 1 and s.strip() != ""]


def day_key(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return datetime.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def month_key(s):
    if s is None or not re.fullmatch(r"[0-9]{6}", s):
        return None
    m = int(s[4:])
    return datetime.date(int(s[:4]), m, 1) if 1 <= m <= 12 else None


def key(s, grain):
    return day_key(s) if grain == "DAY" else month_key(s)


def replay(d, reload_paths=False):
    """Sequential replay of every request: outcomes and rows per (schema, table, key)."""
    lines, files, _ = load(d)
    ft = files_text(lines)
    reqs = sorted(pq.read_table(d + "/load_requests.parquet").to_pylist(),
                  key=lambda r: (r["requested_at"], r["request_id"]))
    by_path = {f["path"]: f for f in files}
    grain, outcome, counts, last = {}, {}, collections.Counter(), {}

    def keys_of(fid, g):
        ls = ft.get(fid, {})
        hdr = ls[1].split("|") if 1 in ls else []
        p = hdr.index("fecha_cargue")
        res = []
        for _, s in data_rows(ls):
            v = split(s)
            res.append(key(v[p] if p < len(v) else None, g))
        return res

    for r in reqs:
        g = {"D": "DAY", "M": "MONTH"}.get(r["frequency"])
        if g is None:
            outcome[r["request_id"]] = (False, None, 0, "bad_frequency")
            continue
        f = by_path.get(r["path_input"])
        if f is None:
            outcome[r["request_id"]] = (False, g, 0, "no_file")
            continue
        ls = ft.get(f["file_id"], {})
        hdr = ls[1].split("|") if 1 in ls else []
        if "fecha_cargue" not in hdr or (g == "DAY" and ("id_type" not in hdr or "city" not in hdr)):
            outcome[r["request_id"]] = (False, g, 0, "missing_columns")
            continue
        t = (r["schema_name"], r["table_name"])
        if grain.setdefault(t, g) != g:
            outcome[r["request_id"]] = (False, g, 0, "grain_conflict")
            continue
        ks = keys_of(f["file_id"], g)
        outcome[r["request_id"]] = (True, g, len(ks), None)
        for k in ks:
            counts[(t[0], t[1], k)] += 1
        last[(t, r["path_input"])] = (f["file_id"], g)
    if reload_paths:
        counts = collections.Counter()
        for (t, _), (fid, g) in last.items():
            for k in keys_of(fid, g):
                counts[(t[0], t[1], k)] += 1
    return outcome, dict(counts), grain
