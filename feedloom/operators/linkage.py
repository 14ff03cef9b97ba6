"""Linking customer records of the same person by name, contact data and birth date.

Agreement on a field is evidence for one person, the more so the rarer it is by chance. How often
fields agree by chance is counted over all records; how often they do for one person is
learned from pairs of records that share some value, without labels, by expectation
maximisation. Pairs whose evidence outweighs the odds of meeting the same person by chance are
linked, and linked records are joined to persons.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.fields import field_by_name
from feedloom.operators.components import components
from feedloom.session import broadcast_if_small, written
from feedloom.sources.feeds import FeedSource

FIELDS = ("name", "email", "phone", "birth")
#: records that share one of these are compared with the first one that does
SHARED = (("email",), ("phone",), ("name", "birth"), ("email", "birth"), ("email", "name"), ("phone", "birth"), ("phone", "name"))
#: how two values compare: different, close (at most two letters changed) or equal
LEVELS = 3
CLOSE_LETTERS = 2


def comparable(name: Column, email: Column, phone: Column, birth: Column) -> list[Column]:
    """The fields in a form that spelling habits don't change. Letters outside a-z are dropped
    from names, since they are lost in files of another encoding; phone numbers keep their last ten digits."""
    def some(value: Column) -> Column:
        return F.when(F.length(value) > 0, value)

    return [some(F.trim(F.regexp_replace(F.lower(name), "[^a-z ]", ""))).alias("name"), some(F.trim(F.lower(email))).alias("email"),
            some(F.right(F.regexp_replace(phone, "[^0-9]", ""), F.lit(10))).alias("phone"), some(F.trim(birth)).alias("birth")]


def _levels(a: str, b: str) -> Column:
    """How the fields of two records compare; null where one lacks the field."""
    def level(field: str) -> Column:
        x, y = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
        return F.when(x == y, 2).when(F.levenshtein(x, y, CLOSE_LETTERS) >= 0, 1).when(x.isNotNull() & y.isNotNull(), 0)

    return F.array(*[level(f) for f in FIELDS])


def _by_chance(profiles: DataFrame) -> np.ndarray:
    """The share of each level among pairs of different records, by field."""
    out = np.zeros((len(FIELDS), LEVELS))
    # every record with the next one in an order that has nothing to do with the person
    order = Window.partitionBy(F.pmod("profile", F.lit(1009))).orderBy(F.xxhash64("profile"))
    own = F.struct(*FIELDS)
    pairs = profiles.select(own.alias("a"), F.lag(own).over(order).alias("b")).where("b is not null")
    counts = pairs.select(F.posexplode(_levels("a", "b")).alias("field", "level")).where("level is not null").groupBy("field", "level").count()
    for r in counts.collect():
        out[r["field"], r["level"]] = r["count"]
    for k, f in enumerate(FIELDS):
        same = profiles.where(F.col(f).isNotNull()).groupBy(f).agg(F.count("*").cast("double").alias("n"))
        pairs_equal, n = same.agg(F.sum(F.col("n") * (F.col("n") - 1)), F.sum("n")).first()
        equal = (pairs_equal or 0) / max(1.0, (n or 0) * ((n or 0) - 1))
        close = (out[k, 1] + 0.5) / (out[k].sum() + 1)
        equal = max(equal, 0.5 / max(1.0, n or 0) ** 2)
        out[k] = 1 - equal - close, close, equal
    return np.clip(out, 1e-12, 1)


def field_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Evidence in bits of each level of each field, learned from how often each pattern of
    levels (-1: a value is lacking) occurs among compared pairs."""
    person = np.tile([0.05, 0.05, 0.9], (len(chance), 1))
    share, known = 0.5, patterns >= 0
    for _ in range(100):
        odds = np.log(share / (1 - share)) + np.where(known, np.log(person / chance)[np.arange(len(chance)), patterns], 0).sum(axis=1)
        same = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = min(0.999, max(0.001, same.sum() / counts.sum()))
        for k in range(len(chance)):
            seen = np.bincount(patterns[known[:, k], k], same[known[:, k]], LEVELS) + [0.5, 0.5, 1]
            person[k] = seen / seen.sum()
    return np.log2(person / chance)


def link_records(records: DataFrame, key: list[str]) -> DataFrame:
    """Give every record a ``person_id``, equal for the records of one person.

    ``records`` has the columns ``key`` and those of ``comparable``. Records that agree in all
    fields are one profile if they have at least two; one with fewer is linked only where these weigh
    enough. Each profile is compared with the first one of every group that shares a value or
    two with it, so the work grows with the records and not with their pairs.
    """
    n_known = sum(F.col(f).isNotNull().cast("int") for f in FIELDS)
    alone = F.when(n_known < 2, F.struct(*key))
    rows = written(records.withColumn("alone", alone), "linkage")
    profiles = written(rows.groupBy(*FIELDS, "alone").agg(F.count("*").alias("n")).withColumn("profile", F.monotonically_increasing_id()), "linkage")

    pairs = None
    for shared in SHARED:
        group = profiles.dropna(subset=list(shared))
        first = group.groupBy(*shared).agg(F.min("profile").alias("first"), F.count("*").alias("size")).where("size > 1")
        found = group.join(broadcast_if_small(first), list(shared)).where("profile != first").select("first", "profile")
        pairs = found if pairs is None else pairs.union(found)
    own = F.struct(*FIELDS)
    pairs = written(pairs.distinct(), "linkage")
    compared = written(
        pairs.join(profiles.select(F.col("profile").alias("first"), own.alias("a")), "first").join(profiles.select("profile", own.alias("b")), "profile")
        .select("first", "profile", F.transform(_levels("a", "b"), lambda x: F.coalesce(x, F.lit(-1))).alias("levels")), "linkage")
    # at most 4 ** 4 patterns, whatever the number of pairs
    table = compared.groupBy("levels").count().collect()
    n_profiles = profiles.count()
    if table:
        weights = field_weights(np.array([r["levels"] for r in table]), np.array([r["count"] for r in table], dtype=float), _by_chance(profiles))
        evidence = sum(F.coalesce(*[F.when(F.col("levels")[k] == level, float(bits)) for level, bits in enumerate(w)], F.lit(0.0))
                       for k, w in enumerate(weights))
        # two profiles taken at random are one person about once in so many pairs
        compared = compared.where(evidence > math.log2(n_profiles))
    persons = components(compared.select("first", "profile"))
    placed = profiles.join(persons.withColumnRenamed("vertex", "profile"), "profile", "left").select(
        *[F.col(c).alias(f"_{c}") for c in (*FIELDS, "alone")], F.coalesce("component", "profile").alias("person_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*FIELDS, "alone")]
    return rows.join(broadcast_if_small(written(placed, "linkage")), same).select(*key, "person_id")


def customer_record_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind every record of the customers files, found without identification numbers."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = src.rows(catalog=src.catalog().where(F.col("feed_name") == "customers"), keep_text=False)
    fields = [field_by_name(F.col("fields"), F.col("names"), n) for n in ("full_name", "email", "phone", "birth_date")]
    return link_records(rows.select("file_id", "line_no", *comparable(*fields)), ["file_id", "line_no"])
