"""Operations on documents, each against a plain version on small made-up texts."""

import base64
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from feedloom.llm import byte_pairs, decontamination, near_dup, personal_data, repeated_spans, sharding
from feedloom.session import broadcast_if_small

SCHEMA = "doc_id long, text string, ID string, kept int, spans string"


def texts(spark, values):
    """Documents with columns whose names the operations use themselves."""
    return spark.createDataFrame([(k, t, None, 1, "x") for k, t in enumerate(values)], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(["stone", "river", "green", "walks", "under", "seven", "lamps", "Quiet", "é"]) + str(rng.randrange(40)) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


ODD = [None, "", "  \n", "one", "ONE", "a b c d e", "x" * 100_000, " ".join(["same"] * 5000)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    docs = list(ODD)
    for _ in range(12):
        base = prose(rng, 120).split()
        for changes in (0, 0, 1, 2, 3, 4, 5, 8):
            copy = list(base)
            for at in rng.sample(range(120), changes):
                copy[at] = "other"
            docs.append(" ".join(copy).upper() if changes == 2 else " ".join(copy))
    sets = []
    for t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(docs)))
    for _ in docs:
        for a in range(len(docs)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: r for r in near_dup.near_duplicates(texts(spark, docs)).collect()}
    assert [found[k]["component_id"] for k in range(len(docs))] == root
    assert [found[k]["n_shingles"] for k in range(len(docs))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_contamination_equals_brute_force(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (30, 12, 10, 9, 4, 1)] + [None, "", "..."]
    docs = list(ODD) + [prose(rng, 50) + " " + items[k % 6].upper().replace(" ", ", ") + "; " + prose(rng, 20) for k in range(12)]
    docs += [" ".join(items[0].split()[5:15]), " ".join(items[0].split()[5:14])]

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    expected = []
    for t in docs:
        w, hit, names = words(t), set(), set()
        for k, item in enumerate(items):
            v = words(item)
            n = min(10, len(v))
            windows = {tuple(v[a:a + n]) for a in range(len(v) - n + 1)} if n else set()
            at = [a for a in range(len(w) - n + 1) if tuple(w[a:a + n]) in windows]
            hit |= {p for a in at for p in range(a, a + n)}
            names |= {str(k)} if at else set()
        expected.append((len(w), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(texts(spark, docs), benchmark).collect()}
    assert [found[k] for k in range(len(docs))] == expected


def test_tokens_equal_a_public_library(spark):
    ranks = byte_pairs.default_ranks()
    with open(ranks, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    rng = random.Random(3)
    docs = list(ODD) + ["".join(rng.choice("aAeinrst 012.,'\n\t é日😀<|>") for _ in range(400)) for _ in range(40)]
    found = {r["doc_id"]: r for r in byte_pairs.decode(byte_pairs.encode(texts(spark, docs), ranks), ranks).collect()}
    for k, t in enumerate(docs):
        assert found[k]["ids"] == plain.encode_ordinary(t or "")
        assert found[k]["decoded"] == (t or "").encode()


# the addresses and numbers below are made up for the test
PRIVATE = "Mail jo.b@mail.example.com or +1 (555) 010-4477, host 10.0.0.7 not 999.1.1.1; card 4111 1111-1111 1111."


def test_personal_data_is_found_and_redacted(spark):
    docs = texts(spark, [PRIVATE, "é " + PRIVATE, None, "", "1 " * 30_000, "a@b", "no data"])
    rows = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(docs).collect()}
    assert [(s["kind"], PRIVATE[s["start"]:s["end"]]) for s in rows[0]] == [
        ("email", "jo.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-4477")]
    assert [(s["start"], s["end"]) for s in rows[1]] == [(s["start"] + 2, s["end"] + 2) for s in rows[0]]
    assert not any(rows[k] for k in range(2, 7))
    joined = docs.drop("spans").join(personal_data.personal_data(docs), "doc_id").select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("t"))
    clean = {r["doc_id"]: r["t"] for r in joined.collect()}
    assert clean[0] == "Mail [email] or [phone], host [ip] not 999.1.1.1; card [card]."
    assert clean[2] is None and clean[6] == "no data"


def test_context_reveals_other_identifiers(spark):
    # made-up account numbers: not valid cards, but they stand where cards do
    seeds = [f"customer paid with card 411111111111111{1} today in shop {k}" for k in range(3)] + [
        f"customer paid with card {c} today" for c in ("5500005555555559", "340000000000009", "30000000000004", "6011000000000004")]
    docs = texts(spark, [*seeds, "customer paid with card AB12345678901 today", "model number XY12345678901 sold"])
    rows = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.personal_data(docs).collect()}
    assert rows[7] == ["id"] and rows[8] == []


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage = ". ".join(prose(rng, 9) for _ in range(7)) + "."
    own = [". ".join(prose(rng, 9) for _ in range(4)) + "." for _ in range(4)]
    docs = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage.upper().replace('É', 'é')}", own[3], *ODD[:6]]
    rows = {r["doc_id"]: r for r in repeated_spans.without_repeated_spans(texts(spark, docs)).collect()}
    assert rows[0]["text"] == docs[0] and rows[2]["text"] == own[3]
    assert rows[1]["text"].strip() == own[2] and rows[1]["n_removed"] == 7 and rows[1]["repeats"] == [0]
    assert [rows[k + 3]["text"] for k in range(6)] == ODD[:6]


@pytest.mark.parametrize("stops", [0, 13, 25])
def test_fifty_shared_words_are_found_wherever_they_begin(spark, stops):
    """Passages of 50 words that begin anywhere in texts with long sentences or none."""
    rng = random.Random(6)

    def made(n, at):
        out = prose(rng, n).split()
        return [w + "." if stops and (k + at) % stops == 0 else w for k, w in enumerate(out)]

    docs = []
    for k in range(100):
        passage = made(50, k)
        docs += [" ".join(made(30 + k % 17, 3) + passage + made(40, 5)) for _ in range(2)]
    rows = {r["doc_id"]: r for r in repeated_spans.without_repeated_spans(texts(spark, docs)).collect()}
    assert all(rows[k]["text"] == docs[k] for k in range(0, 200, 2))
    assert [k for k in range(1, 200, 2) if rows[k]["repeats"] != [k - 1] or not rows[k]["n_removed"]] == []


def test_copied_sentences_leave_nothing_behind(spark):
    rng = random.Random(7)
    own = [prose(rng, 12) + "." for _ in range(4)]
    passage = " ".join(prose(rng, n) + "." for n in (40, 8, 3, 2))
    docs = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", None, ""]
    rows = {r["doc_id"]: r["text"] for r in repeated_spans.without_repeated_spans(texts(spark, docs)).collect()}
    assert rows == {0: docs[0], 1: f"{own[2]} {own[3]}", 2: None, 3: ""}


def test_lists_count_towards_the_broadcast_limit(spark):
    span = F.struct(F.lit(1).alias("first"), F.lit("person").alias("kind"))
    lists = spark.range(10).select("id", F.array_repeat(span, 1000).alias("spans"))
    assert broadcast_if_small(lists, 100_000) is lists
    maps = lists.select(F.create_map("id", "spans").alias("by_id"))
    assert broadcast_if_small(maps, 100_000) is maps
    few = spark.range(10).select("id", F.array_repeat(span, 2).alias("spans"), F.lit(None).cast("array<struct<a:string>>").alias("none"))
    assert broadcast_if_small(few, 100_000) is not few


def test_shards_are_balanced_and_gapless(spark):
    rng = random.Random(5)
    docs = [prose(rng, rng.randrange(1, 60)) for _ in range(500)] + [None, ""]
    rows = sharding.byte_shards(texts(spark, docs), 7).orderBy("doc_id").collect()
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 8 for t in docs]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(7):
        slots = [r["slot"] for r in rows if r["shard"] == s]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("run", [
    near_dup.near_duplicates, personal_data.personal_data, repeated_spans.without_repeated_spans, sharding.byte_shards,
    lambda docs: byte_pairs.encode(docs, byte_pairs.default_ranks()),
    lambda docs: decontamination.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_table_gives_empty_result(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
