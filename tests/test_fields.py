"""Column functions on small rows built here, including odd ones."""

import datetime

from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.functions import types as T
from feedloom.functions.fields import field_by_name, header_names, split_fields
from feedloom.functions.tags import split_tags
from feedloom.functions.text import line_text
from feedloom.functions.unicode import spelling_key


def col_values(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_split_fields_quotes_and_nulls(spark):
    # made-up feed lines for the test, covering each quoting and null rule
    lines = ["1|null", "2|", '3|""', "4|NULL", "5| ", '6|"null"', '7|"x|y"', '8|say "hi"', "9||", "a|b|c|d"]
    got = col_values(spark, lines, split_fields)
    assert got == [["1", None], ["2", None], ["3", ""], ["4", "NULL"], ["5", " "], ["6", None],
                   ["7", "x|y"], ["8", 'say "hi"'], ["9", None, None], ["a", "b", "c", "d"]]


def test_header_names_keep_text(spark):
    assert col_values(spark, ['a|"b|c"|null|'], header_names) == [["a", "b|c", "null", ""]]


def test_field_by_name_missing_and_short(spark):
    df = spark.createDataFrame([(["x"], ["a", "b"]), (["x", "y"], ["b", "a", "b"])], "f array<string>, n array<string>")
    got = [tuple(r) for r in df.select(field_by_name(F.col("f"), F.col("n"), "b"),
                                       field_by_name(F.col("f"), F.col("n"), "zz")).collect()]
    assert got == [(None, None), ("x", None)]


def test_line_text_repairs_bytes_and_drops_one_cr(spark):
    # deliberately broken bytes made up for the test: Latin-1, a cut-off sequence
    raw = [b"Bogot\xe1|x\r", "Bogotá".encode() + b"\r\r", b"\xe2\x82", b""]
    got = col_values(spark, raw, line_text, "b binary")
    assert got == ["Bogot�|x", "Bogotá\r", "�", ""]


def test_load_date_keys(spark):
    keys = ["20240115", "20240229", "20230229", "20241301", "202401", "202413", "2024-01-15",
            "2.0240115E7", "abc", None, "20240115\n"]
    day = col_values(spark, keys, dates.day_key)
    month = col_values(spark, keys, dates.month_key)
    d = datetime.date
    assert day == [d(2024, 1, 15), d(2024, 2, 29), None, None, None, None, None, None, None, None, None]
    assert month == [None, None, None, None, d(2024, 1, 1), None, None, None, None, None, None]


def test_timestamps_24h_and_12h(spark):
    values = ["2024-01-01 00:15:00", "2024-01-01 12:30:00", "2024-01-01 13:30:00",
              "2024-01-01 07:05:09", "2024-02-30 10:00:00", "2024-01-01 10:00", None]
    dt = datetime.datetime
    assert col_values(spark, values, dates.parse_timestamp_24h) == [
        dt(2024, 1, 1, 0, 15), dt(2024, 1, 1, 12, 30), dt(2024, 1, 1, 13, 30), dt(2024, 1, 1, 7, 5, 9), None, None, None]
    assert col_values(spark, values, dates.parse_timestamp_12h) == [
        None, dt(2024, 1, 1, 0, 30), None, dt(2024, 1, 1, 7, 5, 9), None, None, None]


def test_iso_date_cast_never_reads_compact_keys(spark):
    got = col_values(spark, ["2024-01-15", "20240115", "202401", "2024-02-30", None], dates.parse_iso_date)
    assert got == [datetime.date(2024, 1, 15), None, None, None, None]


def test_file_period_and_end(spark):
    df = spark.createDataFrame(
        [("/x/customers/s1/customers_20240125_000001_v2.txt", "customers"),
         ("/x/branch_balances_202402_000007.txt", "branch_balances"),
         ("/x/other_2024.txt", "customers")], "path string, feed string")
    rows = df.select(dates.file_period(F.col("path"), F.col("feed")).alias("p")).select(
        "p", dates.period_end(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("20240125", datetime.date(2024, 1, 25)),
                                        ("202402", datetime.date(2024, 2, 29)), (None, None)]


def test_type_inference_per_column(spark):
    columns = {
        "int": ["1", "2", None], "lead": ["007", "010"], "big": ["3000000000", "4"],
        "dec": ["12345678901234567890", "5"], "dbl": ["1.5", "2"], "bool": ["true", "FALSE"],
        "date": ["2024-01-15", "2024-02-29"], "ts": ["2024-01-15", "2024-01-15 10:00:00"],
        "nul": [None, None], "mix": ["1", "true"], "str": ["x", "1"],
    }
    rows = [(k, v) for k, vs in columns.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r["k"]: r["t"] for r in df.groupBy("k").agg(
        F.bit_or(T.type_bit(F.col("v"))).alias("b"), F.max(T.decimal_digits(F.col("v"))).alias("d")
    ).select("k", T.resolve_type(F.col("b"), F.col("d")).alias("t")).collect()}
    assert got == {"int": "int", "lead": "int", "big": "bigint", "dec": "decimal(20,0)", "dbl": "double",
                   "bool": "boolean", "date": "date", "ts": "timestamp", "nul": "string", "mix": "string",
                   "str": "string"}


def test_split_tags_keeps_items(spark):
    got = col_values(spark, ["a|b", "a|", "", None, " a|A|a"], split_tags)
    assert got == [["a", "b"], ["a", ""], [""], None, [" a", "A", "a"]]


def test_spelling_key(spark):
    # composed and decomposed accents, case, outer and inner white space, a repaired byte
    values = ["Bogot\u00e1", "BOGOT\u00c1", "  bogot\u00e1 ", "Bogota\u0301",
              "San  Ram\u00f3n\tdel Valle", "   ", None, "Bogot\ufffd"]
    got = col_values(spark, values, spelling_key)
    assert got == ["bogot\u00e1"] * 4 + ["san ram\u00f3n del valle", None, None, "bogot\ufffd"]


def test_blank_line_on_bytes_matches_text_rule(spark):
    from feedloom.functions.text import is_blank, is_blank_line

    # made-up raw lines for the test, including bytes that are not valid UTF-8
    raw = [b"", b" ", b"\r", b"  \r", b" \r\r", b"\r ", b"\t", b"\xa0", b" x ", b"\xe9", b"  "]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    rows = df.select(is_blank_line(F.col("b")).alias("fast"), is_blank(line_text(F.col("b"))).alias("slow")).collect()
    assert [r.fast for r in rows] == [r.slow for r in rows]
    assert [r.fast for r in rows] == [True, True, True, True, False, False, False, False, False, False, True]


def test_generic_helpers(spark):
    from feedloom.functions.dates import parse_load_date, stamp_load_date
    from feedloom.operators.tags import count_by, unnest

    df = spark.createDataFrame([(1, "20240105", "a|b|a"), (2, "2024-01-05", None), (3, None, "")],
                               "id int, raw string, tags string")
    parsed = {r.id: r.fecha_cargue for r in parse_load_date(df, "raw").collect()}
    assert parsed == {1: datetime.date(2024, 1, 5), 2: None, 3: None}
    assert {r.fecha_cargue for r in stamp_load_date(df, as_of="2024-03-09").collect()} == {"20240309"}
    items = unnest(df.withColumn("t", split_tags(F.col("tags"))), "t", "tag")
    assert sorted((r.tag, r.c) for r in count_by(items, "tag").collect()) == [("", 1), ("a", 2), ("b", 1)]
