"""Linking customer records: planted misspelt copies of made-up people, and the given records."""

import collections
import random
import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from test_feed_marts import rows_of

from feedloom.operators.linkage import comparable, customer_record_linkage, link_records

LETTERS = "abcdefghijklmnoprstuvz"


def quality(person_of, true_of):
    """Share of the linked pairs that are right, and of the true pairs that are linked."""
    def pairs(groups):
        return sum(n * (n - 1) // 2 for n in collections.Counter(groups).values())

    right = pairs((person_of[k], true_of[k]) for k in true_of)
    return right / pairs(person_of[k] for k in true_of), right / pairs(true_of.values())


def link(spark, rows):
    table = spark.createDataFrame(rows, "file_id long, line_no int, name string, email string, phone string, birth string")
    records = table.select("file_id", "line_no", *comparable(*map(F.col, ("name", "email", "phone", "birth"))))
    return {(r.file_id, r.line_no): r.person_id for r in link_records(records, ["file_id", "line_no"]).collect()}


def test_misspelt_and_incomplete_copies_are_linked(spark):
    pick = random.Random(4)

    def word(n):
        return "".join(pick.choice(LETTERS) for _ in range(n))

    def misspelt(text):
        at = pick.randrange(len(text) - 1)
        return text[:at] + text[at + 1] + text[at] + text[at + 2:]

    first, last = [word(6) for _ in range(15)], [word(7) for _ in range(15)]
    rows, person = [], {}
    for p in range(300):
        name = f"{pick.choice(first).title()} {pick.choice(last).title()}"
        fields = [name, f"{word(8)}@mail.example.com", f"3{pick.randrange(10**8, 10**9)}", f"19{pick.randrange(40, 99)}-0{pick.randrange(1, 9)}-{pick.randrange(10, 28)}"]
        for copy in range(pick.choice([1, 2, 4])):
            own = list(fields)
            if copy:
                spoilt = pick.randrange(4)
                own[spoilt] = pick.choice([None, misspelt(own[spoilt]), own[spoilt]])
                own[1] = own[1] and pick.choice([own[1], own[1].upper()])
                own[2] = own[2] and pick.choice([own[2], "+57 " + own[2]])
            person[(p, copy)] = p
            rows.append((p, copy, *own))
    precision, recall = quality(link(spark, rows), person)
    assert precision >= 0.98 and recall >= 0.95


def test_records_without_evidence_stay_alone(spark):
    rows = [(1, k, None, None, None, None) for k in range(3)] + [(2, k, "Ana", None, None, "") for k in range(3)]
    assert len(set(link(spark, rows).values())) == 6
    assert link(spark, []) == {}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_given_customers_equal_their_numbers(spark, scale):
    d = data_dir(scale)
    numbers = {(f["file_id"], line): r.get("id_number") for f, meta, line, r in rows_of(d) if meta["feed_name"] == "customers"}
    found = {(r.file_id, r.line_no): r.person_id for r in customer_record_linkage(spark, d).collect()}
    assert found.keys() == numbers.keys()
    assert min(quality(found, {k: n for k, n in numbers.items() if n and re.search("[0-9]", n)})) >= 0.95
