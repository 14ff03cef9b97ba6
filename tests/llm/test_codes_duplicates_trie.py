"""Vector codes, exact duplicates and the conversation trie against plain-Python versions, on
small rows made up here."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from conftest import data_dir

from feedloom.llm import exact_dup
from feedloom.llm.conversation_trie import trie_report
from feedloom.llm.exact_dup import exact_duplicates
from feedloom.llm.vector_codes import ENTRIES, PARTS, ROUNDS, SCALE, exact_products, vector_codes


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(spark):
    texts = ["One text", "one TEXT", "one text ", "", None, "ÄB", "äb", "Äb", "x" * 200_000, "X" * 200_000]
    rows = [(i, t, "other") for i, t in enumerate(texts + [f"text {k}" for k in range(300)] + ["common"] * 200)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, hash string"))
    groups = collections.defaultdict(list)
    for i, t, _ in rows:
        groups[lowered(t)].append(i)
    want = {i: (max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest())
            for i, t, _ in rows}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "A"), (5, "b"), (5, "b"), (None, "b"), (None, "c")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    kept = collections.Counter(r.text_sha256 for r in found if r.kept)
    assert kept == {hashlib.sha256(t.encode()).hexdigest(): 1 for t in "abc"}
    assert {r.keep_id for r in found if r.group_size == 3} == {5}
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_duplicates_equal_their_sql(spark, scale):
    import duckdb

    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{data_dir(scale)}/documents.parquet'")
    assert sorted(map(tuple, exact_dup.document_duplicates(spark, data_dir(scale)).collect())) == sorted(con.execute(exact_dup.DOCUMENT_DUPLICATES_SQL).fetchall())


def plain_codes(rows):
    """Codes and errors by direct distances between Python integers."""
    rows = sorted((i, [math.floor(x * SCALE) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // PARTS
    parts = [[v[p * width:(p + 1) * width] for _, v in rows] for p in range(PARTS)]
    books = [part[:ENTRIES] for part in parts]

    def assigned(p):
        return [min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(books[p])) for x in parts[p]]

    for _ in range(ROUNDS):
        for p in range(PARTS):
            mine = collections.defaultdict(list)
            for (_, k), x in zip(assigned(p), parts[p]):
                mine[k].append(x)
            books[p] = [[sum(c) // len(mine[k]) for c in zip(*mine[k])] if k in mine else entry for k, entry in enumerate(books[p])]
    last = [assigned(p) for p in range(PARTS)]
    return {i: ("".join(f"{last[p][n][1]:02x}" for p in range(PARTS)), sum(last[p][n][0] for p in range(PARTS))) for n, (i, _) in enumerate(rows)}


@pytest.mark.parametrize("n, spread", [(200, 1.0), (7, 1.0), (60, 30_000.0)])
def test_vector_codes(spark, n, spread):
    pick = random.Random(n)
    rows = [(i, [float(np.float32(pick.gauss(0, 1) * spread / 5)) for _ in range(16)]) for i in range(n)]
    rows += [(n + 1, rows[3][1]), (n + 2, rows[3][1])]
    odd = [(n + 3, None), (n + 4, [None] * 16), (n + 5, [math.nan] * 16), (n + 6, [math.inf] + [0.0] * 15), (n + 7, []), (n + 8, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, label int, code string")
    found, books = vector_codes(table.repartition(5))
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == plain_codes(rows)
    assert [len(b) for b in books] == [min(ENTRIES, len(rows))] * PARTS


def test_vector_codes_of_an_empty_table(spark):
    found, _ = vector_codes(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert found.count() == 0


def test_products_beyond_the_exact_range_of_floats():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2 ** 29, 2 ** 29, (50, 8)), rng.integers(-2 ** 29, 2 ** 29, (9, 8))
    assert (exact_products(a, b).astype(object) == a.astype(object) @ b.T.astype(object)).all()


def plain_trie(conversations):
    """Every node by listing all beginnings of all conversations."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
    def ends(k):
        return ",".join(str(c) for c in sorted(members[k]) if len(conversations[c]) == len(k))
    return sorted((min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends(k).encode()).hexdigest())
                  for k, m in members.items())


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_conversation_trie(spark, partitions):
    pick = random.Random(3)
    # made-up turns; a few words only, so that beginnings are shared across shards
    conversations = {c: [(pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "", "é" * 9])) for _ in range(pick.choice([0, 1, 2, 3, 5]))] for c in range(400)}
    conversations |= {c: [("user", "hello")] * 6 for c in range(1000, 4000)}  # one very common conversation
    conversations[5000] = [("user", "hello")] * 300
    rows = [(c, p, role or None, text or None, "x") for c, turns in conversations.items() for p, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in conversations] + [(None, 1, "user", "of no conversation", "x")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = trie_report(spark.createDataFrame(rows, "conv_id long, position int, role string, text string, turn string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_trie(conversations)


def test_conversation_trie_of_odd_rows(spark):
    kind = "conv_id long, position int, role string, text string"
    assert trie_report(spark.createDataFrame([], kind)).count() == 0
    assert [tuple(r)[:7] for r in trie_report(spark.createDataFrame([(7, None, None, None)], kind)).collect()] == [(7, 0, None, 1, 0, 1, 0)]
    # repeated positions have one order, whatever order the rows come in
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    assert trie_report(spark.createDataFrame(rows, kind)).count() == 3
