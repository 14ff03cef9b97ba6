"""Search for the smallest sets of columns that identify a feed's rows.

Whether a set of columns is a key is first guessed from the rows that hold some of the values of
one of its columns: rows that repeat each other in the set are all among these or all not. The
guesses give the smallest keys, and the largest sets without a key in them. These few sets are
then counted over all rows. The search ends when the first are all keys and the others are none, as
this settles every other set. Otherwise the counts correct the guesses, and it goes on.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.fields import header_names
from feedloom.session import written
from feedloom.sources.feeds import FeedSource

#: a key tells apart at least this percentage of the rows
LEAST_PERCENT = 99
#: guesses are made from about so many rows of a feed; a smaller feed is counted as a whole
PART_ROWS = 50_000

KEYS = "feed_id int, columns array<int>, n_rows long, n_distinct long"
#: feed and column positions
ColumnSet = tuple[int, frozenset[int]]


def feed_records(src: FeedSource) -> DataFrame:
    """feed_id and ``cells``, the values under the feed's expected header, of every distinct row. Files
    that lack an expected column are left out. A cell is marked ``v``, or is ``n`` for NULL."""
    catalog = src.catalog().withColumn("expected", header_names(F.col("expected_header")))
    catalog = catalog.where(F.size(F.array_except("expected", "names")) == 0)
    cells = F.transform("expected", lambda name: F.coalesce(
        F.concat(F.lit("v"), F.get("fields", F.array_position("names", name).cast("int") - 1)), F.lit("n")))
    return src.rows(catalog, keep_text=False).select("feed_id", cells.alias("cells")).distinct()


def _repeats(rows: DataFrame, sets: dict[ColumnSet, int]) -> dict[ColumnSet, int]:
    """Rows beyond the first of each value of each set of columns, among the rows with its ``lead``."""
    if not sets:
        return {}
    order = list(sets)
    width = 1 + max(c for _, columns in order for c in columns)
    # at most as many rows as the headers have sets of columns; a mask keeps the hashes of a set's columns
    tested = F.broadcast(rows.sparkSession.createDataFrame(
        [(s[0], sets[s], [-1 if c in s[1] else 0 for c in range(width)], k) for k, s in enumerate(order)],
        "feed_id int, lead int, mask array<long>, k int"))

    def joint(name: str) -> Column:
        kept = [F.coalesce(F.get(name, F.lit(c)), F.lit(0)).bitwiseAND(F.get("mask", F.lit(c))) for c in range(width)]
        return reduce(Column.bitwiseXOR, kept)

    values = rows.join(tested, ["feed_id", "lead"]).select("k", joint("a").alias("a"), joint("b").alias("b"))
    found = values.groupBy("k", "a", "b").count().groupBy("k").agg(F.sum(F.col("count") - 1).alias("n")).collect()
    return dict.fromkeys(order, 0) | {order[r["k"]]: r["n"] for r in found}


def largest_without(width: int, keys: list[frozenset[int]]) -> set[frozenset[int]]:
    """The largest sets of ``width`` columns that hold none of ``keys``."""
    free = {frozenset(range(width))}
    for key in keys:
        free = {s for s in free if not key <= s} | {s - {c} for s in free if key <= s for c in key}
        free = {s for s in free if not any(s < t for t in free)}
    return free


def smallest_keys(records: DataFrame) -> DataFrame:
    """All keys without a smaller key in them.

    ``records`` has feed_id and ``cells``, an array of as many non-null texts for every row of a feed; no
    row comes twice. Returns feed_id, ``columns`` (positions from 0 on), n_rows and
    n_distinct. A feed without rows has no keys.
    """
    # two hashes a cell; those of a set's cells are joined by exclusive or
    hashed = written(records.select("feed_id", F.lit(0).alias("lead"), *[
        F.transform("cells", lambda cell, c: F.xxhash64(F.lit(seed), c, cell)).alias(name) for seed, name in enumerate("ab")]), "key_search")
    sizes = {r["feed_id"]: (r["n"], r["width"]) for r in hashed.groupBy("feed_id").agg(
        F.count("*").alias("n"), F.max(F.size("a")).alias("width")).collect()}
    if not sizes:
        return records.sparkSession.createDataFrame([], KEYS)
    counted = _repeats(hashed, {(f, frozenset([c])): 0 for f, (_, width) in sizes.items() for c in range(width)})
    n_values = {(f, c): sizes[f][0] - n for (f, (c,)), n in counted.items()}
    counted |= {(f, frozenset(range(width))): 0 for f, (_, width) in sizes.items()}  # no row comes twice

    # for each column, the rows with one in ``every`` of its values
    every = {f: max(1, n // PART_ROWS) for f, (n, _) in sizes.items()}
    part = hashed.drop("lead").join(F.broadcast(records.sparkSession.createDataFrame(list(every.items()), "feed_id int, every int")), "feed_id")
    part = part.select("feed_id", "every", "a", "b", F.posexplode("a").alias("lead", "value"))
    part = written(part.where((F.pmod("value", "every") == 0) & ((F.col("every") > 1) | (F.col("lead") == 0))).drop("value", "every"), "key_search")
    guessed: dict[ColumnSet, int] = {}

    def guess(sets: set[ColumnSet]) -> None:
        leads = {(f, s): max(s, key=lambda c: n_values[f, c]) if every[f] > 1 else 0 for f, s in sets if (f, s) not in counted and (f, s) not in guessed}
        for s, n in _repeats(part, leads).items():
            (guessed if every[s[0]] > 1 else counted)[s] = n * every[s[0]]

    def is_key(s: ColumnSet) -> bool:
        return 100 * (counted[s] if s in counted else guessed[s]) <= (100 - LEAST_PERCENT) * sizes[s[0]][0]

    def is_open(s: ColumnSet, no_keys: set[ColumnSet]) -> bool:
        """Whether the columns have enough values to be a key and lie in none of ``no_keys``."""
        enough = 100 * prod(n_values[s[0], c] for c in s[1]) >= LEAST_PERCENT * sizes[s[0]][0]
        return enough and not any(s[0] == f and s[1] <= larger for f, larger in no_keys)

    while True:
        keys: set[ColumnSet] = set()
        settled = {s for s in counted if not is_key(s)}
        no_keys = set(settled)

        def largest() -> set[ColumnSet]:
            return {(f, s) for f, (_, width) in sizes.items() for s in largest_without(width, [k for g, k in keys if g == f])}

        for size in range(1, max(width for _, width in sizes.values()) + 1):
            sets = {(f, frozenset(c)) for f, (_, width) in sizes.items() for c in combinations(range(width), size)
                    if not any(f == g and key <= set(c) for g, key in keys)}
            sets = {s for s in sets if s in counted or is_open(s, no_keys)}
            if not sets:
                continue
            larger = {s for s in largest() if is_open(s, no_keys)}
            guess(sets | larger)
            keys |= {s for s in sets if is_key(s)}
            no_keys |= {s for s in larger if not is_key(s)}
        unsure = {s for s in keys | largest() if s not in counted and is_open(s, settled)}
        if not unsure:
            break
        counted |= _repeats(hashed, dict.fromkeys(unsure, 0))
    return records.sparkSession.createDataFrame([(f, sorted(c), sizes[f][0], sizes[f][0] - counted[f, c]) for f, c in keys], KEYS)


def key_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest sets of columns that could be the key of each feed's table."""
    src = FeedSource.from_dir(spark, base_dir)
    keys = smallest_keys(feed_records(src))
    names = src.feeds.select("feed_id", header_names(F.col("header")).alias("names"))
    return keys.join(F.broadcast(names), "feed_id").select(  # a handful of feeds
        "feed_id", F.array_join(F.transform("columns", lambda c: F.get("names", c)), ",").alias("key_columns"), "n_rows", "n_distinct")
