"""Graph jobs and sketches against exact plain-Python answers."""

import collections
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from feedloom.operators import events, graph, tags


def _events(d):
    return pq.read_table(d + "/repo_events.parquet").to_pylist()


def _questions(d):
    return pq.read_table(d + "/questions.parquet").to_pylist()


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[ra] = rb


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repo_actor_components(spark, scale):
    d = data_dir(scale)
    uf = UnionFind()
    actors = set()
    for e in _events(d):
        a = (e["actor"] or {}).get("id")
        r = (e["repository"] or {}).get("url")
        if a is None:
            continue
        actors.add(a)
        uf.find(("a", a))
        if r is not None:
            uf.union(("a", a), ("r", r))
    smallest = collections.defaultdict(lambda: math.inf)
    for a in actors:
        root = uf.find(("a", a))
        smallest[root] = min(smallest[root], a)
    exp = {a: smallest[uf.find(("a", a))] for a in actors}
    got = {r.actor_id: r.component_id for r in graph.repo_actor_components(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tag_components(spark, scale):
    d = data_dir(scale)
    uf = UnionFind()
    for q in _questions(d):
        if q["tags"] is None:
            continue
        items = [t for t in q["tags"].split("|") if t != ""]
        for t in items:
            uf.find(t)
        for t in items[1:]:
            uf.union(items[0], t)
    label = {}
    for t in uf.p:
        root = uf.find(t)
        label[root] = min(label.get(root, t), t)
    exp = {t: label[uf.find(t)] for t in uf.p}
    got = {r.tag: r.component for r in graph.tag_graph_components(spark, d).collect()}
    assert got == exp


def test_pagerank_close_to_exact(spark):
    d = data_dir("sf0.001")
    pairs = set()
    for e in _events(d):
        a = (e["actor"] or {}).get("id")
        r = (e["repository"] or {}).get("url")
        if a is not None and r is not None:
            pairs.add((("actor", str(a)), ("repo", r)))
    vs = sorted({p[0] for p in pairs} | {p[1] for p in pairs})
    idx = {v: i for i, v in enumerate(vs)}
    n = len(vs)
    rows = np.array([idx[a] for a, b in pairs] + [idx[b] for a, b in pairs])
    cols = np.array([idx[b] for a, b in pairs] + [idx[a] for a, b in pairs])
    deg = np.bincount(rows, minlength=n).astype(float)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        s = np.zeros(n)
        np.add.at(s, rows, (r / deg)[cols])
        r = 0.15 / n + 0.85 * s
    got = {(row.kind, row.vertex): row.rank for row in graph.actor_repo_pagerank(spark, d).collect()}
    assert set(got) == set(vs)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in vs) < 1e-3
    assert abs(sum(got.values()) - 1) < 1e-6


def test_ranks_are_not_broadcast_in_every_round(spark, monkeypatch):
    # a star with a tail; one round's ranks would fit the limit, those of all rounds do not
    pairs = [(f"a{k}", "hub") for k in range(30)] + [("a0", "tail")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    monkeypatch.setattr(graph, "BROADCAST_LIMIT_BYTES", 32 * 48 * 5)
    hints, frame = [], type(edges)
    monkeypatch.setattr(graph.F, "broadcast", lambda df, _broadcast=graph.F.broadcast: hints.append("broadcast") or _broadcast(df))
    monkeypatch.setattr(frame, "hint", lambda df, name, *rest, _hint=frame.hint: hints.append(name) or _hint(df, name, *rest))
    got = {r.vertex: r.rank for r in graph.pagerank(edges).collect()}
    assert "broadcast" not in hints
    degree = collections.Counter(v for p in pairs for v in p)
    rank = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(300):
        new = dict.fromkeys(degree, 0.15 / len(degree))
        for a, b in pairs:
            new[b] += 0.85 * rank[a] / degree[a]
            new[a] += 0.85 * rank[b] / degree[b]
        rank = new
    assert got.keys() == rank.keys() and all(abs(got[v] - r) < 1e-3 * r for v, r in rank.items())


def test_sketch_estimates_within_bounds(spark):
    d = data_dir("sf0.01")
    qs = _questions(d)
    per_year = collections.defaultdict(set)
    occ = collections.Counter()
    for q in qs:
        if q["tags"] is None:
            continue
        for t in q["tags"].split("|"):
            per_year[q["creation_date"].year].add(t)
            occ[t] += 1
    got = {r.year: r.n_tags_est for r in tags.approx_distinct_tags(spark, d).collect()}
    assert set(got) == set(per_year)
    assert all(abs(got[y] - len(s)) <= 0.05 * len(s) for y, s in per_year.items())
    n = sum(occ.values())
    got = {r.tag: r.c_est for r in tags.approx_top_tags(spark, d).collect()}
    assert {t for t, c in occ.items() if c >= 0.01 * n} <= set(got)
    assert all(occ[t] >= 0.005 * n and abs(c - occ[t]) <= 0.01 * occ[t] for t, c in got.items())


def test_score_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    scores = collections.defaultdict(dict)
    for q in _questions(d):
        if q["tags"] is None or q["score"] is None:
            continue
        for t in q["tags"].split("|"):
            scores[t][q["question_id"]] = q["score"]
    for r in tags.approx_score_quantiles_by_tag(spark, d).collect():
        vals = sorted(scores[r.tag].values())
        n = len(vals)
        assert r.n_questions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_pr_users(spark):
    d = data_dir("sf0.01")
    users = collections.defaultdict(set)
    for e in _events(d):
        pr = ((e["payload"] or {}).get("pull_request") or {})
        uid = (pr.get("user") or {}).get("id")
        if uid is not None:
            users[(e["repository"] or {}).get("url")].add(uid)
    got = {r.repo_url: r.n_users_est for r in events.approx_pr_users_by_repo(spark, d).collect()}
    assert set(got) == set(users)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in users.items())
