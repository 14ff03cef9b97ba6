"""Columns whose names repeat or differ only in case, files that arrive late, and SQL sources.
All rows are made up here."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from test_lossless import _tables
from feedloom.plans.ingest import ingest
from feedloom.session import new_label
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.sql import sql_query_source

WHEN = dt.datetime(2024, 1, 5)
REQUESTS = "request_id long, requested_at timestamp, path_input string, schema_name string, table_name string, frequency string"


def deliver(spark, folder, *files):
    """Tables with one delivered daily file for each list of lines."""
    _tables(spark, folder, [(k, 1, f"in/customers_2024010{k}.csv", "A", WHEN) for k in range(1, len(files) + 1)],
            [(k, n, line.encode()) for k, lines in enumerate(files, 1) for n, line in enumerate(lines, 1)])


def requests(spark, *paths, frequency="D"):
    return spark.createDataFrame([(k, WHEN + dt.timedelta(hours=k), p, "s", "t", frequency) for k, p in enumerate(paths)], REQUESTS)


@pytest.mark.parametrize("header, columns", [
    ("fecha_cargue|id_type|city|note|note", {"note": "a", "note_2": "b"}),
    ("fecha_cargue|id_type|city||null", {"_c3": "a", "null": "b"}),
    ("fecha_cargue|id_type|city|City|Partition", {"city": "x", "City_2": "a", "Partition_2": "b"}),
])
def test_ingest_takes_any_header(spark, scratch, header, columns):
    with open(f"{scratch}/in.csv", "w") as f:
        f.write(f"{header}\n20240101|CC|x|a|b\n")
    warehouse = Warehouse(spark, f"{scratch}/w", new_label())
    ingest(spark, warehouse, f"{scratch}/in.csv", "s", "t", "D")
    row = spark.table(warehouse.qualified("s", "t")).first().asDict()
    assert {c: row[c] for c in columns} == columns and str(row["partition"]) == "2024-01-01"


def test_sql_over_two_tables(spark):
    d, since = data_dir("sf0.001"), dt.datetime(2012, 1, 1)
    asked = collections.Counter(q["creation_date"].date().replace(day=1) for q in pq.read_table(f"{d}/questions.parquet").to_pylist() if q["creation_date"] >= since)
    events, users = collections.defaultdict(set), collections.defaultdict(set)
    for e in pq.read_table(f"{d}/repo_events.parquet").to_pylist():
        if e["event_type"] == "PullRequestEvent":
            month = e["created_at"].date().replace(day=1)
            events[month].add(e["event_id"])
            users[month] |= {(((e["payload"] or {}).get("pull_request") or {}).get("user") or {}).get("id")} - {None}
    views = {t.name for t in spark.catalog.listTables()}
    found = {r[0]: tuple(r)[1:] for r in sql_query_source(spark, d).collect()}
    assert found == {m: (asked[m], len(events[m]), len(users[m])) for m in {*asked, *events}}
    assert {t.name for t in spark.catalog.listTables()} == views
