"""No input column, row or link is lost on unusual input."""

import datetime as dt

from feedloom.functions.fields import column_names
from feedloom.operators.feed_quality import feed_column_null_census, file_delivery_calendar
from feedloom.operators.graph import bipartite_components, pagerank
from feedloom.plans.ingest import ingest
from feedloom.session import new_label
from feedloom.sinks.warehouse import Warehouse

FEEDS = "feed_id int, feed_name string, dataset_name string, table_name string, frequency string, header string"


def _tables(spark, scratch, files, lines):
    """A small made-up delivery of one daily feed."""
    spark.createDataFrame([(1, "customers", "d", "t", "D", "fecha_cargue|city")], FEEDS).write.parquet(f"{scratch}/feeds.parquet")
    spark.createDataFrame(files, "file_id long, feed_id int, path string, sender string, delivered_at timestamp").write.parquet(
        f"{scratch}/feed_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no int, line binary").write.parquet(f"{scratch}/feed_lines.parquet")


def test_every_header_name_gets_a_column():
    names = ["fecha_cargue", "city", "City", "_src", "", "partition", "note"]
    columns = column_names([(n, k) for k, n in enumerate(names)], {"partition"})
    assert columns == [("fecha_cargue", "fecha_cargue"), ("city", "city"), ("City_2", "City"), ("_src", "_src"),
                       ("_c4", ""), ("partition_2", "partition"), ("note", "note")]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + d) for k in range(12) for d in (0, 1)], "left long, right long")
    found = bipartite_components(edges, edges.select("left"))
    assert {r["label"] for r in found.collect()} == {0}


def test_no_edges_have_no_ranks(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_census_lists_columns_of_files_without_rows(spark, scratch):
    when = dt.datetime(2024, 1, 2)
    _tables(spark, scratch, [(1, 1, "in/customers_20240101.csv", "A", when), (2, 1, "in/customers_20240102.csv", "A", when)],
            [(1, 1, b"fecha_cargue|city"), (1, 2, b"20240101|null"), (2, 1, b"fecha_cargue|extra")])
    found = {r["column_name"]: (r["n_rows"], r["n_null"]) for r in feed_column_null_census(spark, scratch).collect()}
    assert found == {"fecha_cargue": (1, 0), "city": (1, 1), "extra": (0, 0)}


def test_delivery_calendar_shows_missing_files(spark, scratch):
    when = dt.datetime(2024, 3, 5)
    paths = [("customers_20240228.csv", "A"), ("customers_20240301.csv", "A"), ("customers_20240301_v2.csv", "A"),
             ("customers_20240229.csv", "B"), ("customers.csv", "C")]
    _tables(spark, scratch, [(k, 1, f"in/{p}", s, when) for k, (p, s) in enumerate(paths)], [(0, 1, b"fecha_cargue|city")])
    found = {(r["sender"], r["period"].isoformat()): r["n_files"] for r in file_delivery_calendar(spark, scratch).collect()}
    days = ["2024-02-28", "2024-02-29", "2024-03-01"]
    assert found == dict(zip([(s, d) for s in "AB" for d in days], [1, 0, 2, 0, 1, 0], strict=True))


def test_one_decimal_key_spoils_only_its_own_row(spark, scratch):
    with open(f"{scratch}/in.csv", "w") as f:
        f.write("fecha_cargue|id_type|city\n20240117|CC|a\n20240117.5|CC|b\n2.0240115E7|CC|c\n20240118|CC|d\n")
    warehouse = Warehouse(spark, f"{scratch}/w", new_label())
    result = ingest(spark, warehouse, f"{scratch}/in.csv", "s", "t", "D")
    assert sorted(r["partition_id"] for r in result.partitions.collect()) == ["20240117", "20240118", "__NULL__"]
    rows = spark.table(warehouse.qualified("s", "t")).collect()
    assert sorted((r["city"], str(r["partition"])) for r in rows) == [("a", "2024-01-17"), ("b", "None"), ("c", "None"), ("d", "2024-01-18")]

    spark.sql(f"DROP TABLE {warehouse.qualified('s', 't')}")  # as in a session with another catalog
    result = ingest(spark, warehouse, f"{scratch}/in.csv", "s", "t", "D")
    assert spark.table(warehouse.qualified("s", "t")).count() == 8
