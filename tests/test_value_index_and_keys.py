"""The index of customers by file and the search for keys."""

import collections
import itertools
import random

import pytest
from brute import data_rows, files_text, load, split
from conftest import data_dir

from feedloom.operators import key_search, value_index
from feedloom.operators.key_search import key_candidates, largest_without, smallest_keys
from feedloom.sources.feeds import FeedSource


def _records(lines):
    """file_id, header names and a dictionary of values for every data row."""
    for file_id, texts in files_text(lines).items():
        if 1 in texts:
            names = [n if n is not None else "" for n in split(texts[1])]
            for _, line in data_rows(texts):
                yield file_id, names, dict(reversed(list(itertools.zip_longest(names, split(line)[:len(names)]))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_by_file_and_lookups(spark, scale):
    lines, _, _ = load(data_dir(scale))
    want = collections.Counter()
    for file_id, names, row in _records(lines):
        if row.get("id_type") is not None and row.get("id_number") is not None:
            want[row["id_type"].strip(" ").upper(), row["id_number"], file_id] += 1
    held = value_index.value_file_index(spark, data_dir(scale))
    assert {tuple(r)[:3]: r.n_rows for r in held.collect()} == want

    src = FeedSource.from_dir(spark, data_dir(scale))
    filters = value_index.file_filters(held, value_index.CUSTOMER).persist()
    for id_type, id_number in sorted({k[:2] for k in want})[::max(1, len(want) // 3)] + [("CC", "nobody")]:
        read = {r.file_id: r.n_rows for r in value_index.lookup(src, filters, id_type, id_number).collect()}
        assert {k: n for k, n in read.items() if n} == {k[2]: n for k, n in want.items() if k[:2] == (id_type, id_number)}
    filters.unpersist()


def test_filters_never_miss_and_rarely_pass_in_vain(spark):
    # the large file needs several bitmaps
    held = spark.range(30_000).selectExpr("if(id < 20000, 1, id % 50 + 2) as file_id", "cast(id as string) as value").persist()
    filters = value_index.file_filters(held, ["value"]).persist()
    assert filters.where("file_id = 1").count() > 5
    in_vain = 0
    for k in range(0, 30_000, 1999):
        files = {r.file_id for r in value_index.files_that_may_hold(filters, (str(k),)).collect()}
        home = 1 if k < 20_000 else k % 50 + 2
        assert home in files
        in_vain += len(files) - 1
    assert in_vain <= 3


def _brute_keys(rows):
    width, found = len(next(iter(rows))), {}
    for size in range(1, width + 1):
        for c in itertools.combinations(range(width), size):
            if not any(set(k) <= set(c) for k in found):
                n = len({tuple(r[i] for i in c) for r in rows})
                if 100 * n >= 99 * len(rows):
                    found[c] = n
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keys_equal_brute_force(spark, scale):
    lines, files, feeds = load(data_dir(scale))
    headers = {f["feed_id"]: f["header"].split("|") for f in feeds}
    of_feed = {f["file_id"]: f["feed_id"] for f in files}
    rows = collections.defaultdict(set)
    for file_id, names, row in _records(lines):
        header = headers.get(of_feed.get(file_id))
        if header and set(header) <= set(names):
            rows[of_feed[file_id]].add(tuple(row[c] for c in header))
    want = {(f, ",".join(headers[f][i] for i in c)): (len(r), n) for f, r in rows.items() for c, n in _brute_keys(r).items()}
    assert {(r.feed_id, r.key_columns): (r.n_rows, r.n_distinct) for r in key_candidates(spark, data_dir(scale)).collect()} == want


def test_keys_of_made_up_rows(spark):
    rng = random.Random(2)
    # the first two columns are a key together, the third is one but for a few rows, the last tells nothing
    rows = {(f"v{k // 40}", f"v{k % 40}", f"v{max(k, 8)}", "n" if rng.random() < 0.5 else "v") for k in range(1600)}
    table = spark.createDataFrame([(1, list(r)) for r in rows] + [(2, ["v"])], "feed_id int, cells array<string>")
    assert {(r.feed_id, tuple(r.columns)): r.n_distinct for r in smallest_keys(table).collect()} == {(1, (0, 1)): 1600, (1, (2,)): 1592, (2, (0,)): 1}
    assert smallest_keys(table.limit(0)).count() == 0


def test_few_sets_are_counted_over_all_rows(spark, monkeypatch):
    rng = random.Random(3)
    # made-up rows: the pairs of the first two columns tell most rows apart, six others have few values
    rows = {(f"v{rng.randrange(300)}", f"v{rng.randrange(300)}", *(f"v{rng.randrange(1 + c)}" for c in range(6))) for _ in range(3000)}
    table = spark.createDataFrame([(1, list(r)) for r in rows], "feed_id int, cells array<string>")
    counted = []

    def repeats(rows, sets, _repeats=key_search._repeats):
        counted.extend(sets if len(rows.columns) == 4 and rows.count() == n_rows else [])
        return _repeats(rows, sets)

    n_rows = len(rows)
    monkeypatch.setattr(key_search, "PART_ROWS", 500)
    monkeypatch.setattr(key_search, "_repeats", repeats)
    assert {tuple(r.columns): r.n_distinct for r in smallest_keys(table).collect()} == _brute_keys(rows)
    assert len(counted) < 60  # of 255 sets


def test_largest_sets_without_a_key():
    assert largest_without(3, []) == {frozenset({0, 1, 2})}
    assert largest_without(4, [frozenset({0}), frozenset({1, 2})]) == {frozenset({1, 3}), frozenset({2, 3})}
