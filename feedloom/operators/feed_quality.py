"""Checks on delivered feed files, run before (or instead of) loading them.

Each public function taking ``(spark, base_dir)`` reads the feed tables below
``base_dir`` and returns one report as a DataFrame. The ``*_of`` variants take a
``FeedSource`` so several reports can share one set of inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.functions import types as T
from feedloom.functions.fields import field_by_name, has_name
from feedloom.session import broadcast_if_small, new_work_dir
from feedloom.sources.feeds import FeedSource
from feedloom.sources.tables import read_table

LOAD_DATE = "fecha_cargue"


# ---- decoding ------------------------------------------------------------------------
def feed_text_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line decoded as UTF-8 (bad bytes as U+FFFD), one trailing CR removed."""
    return FeedSource.from_dir(spark, base_dir).lines().select("file_id", "line_no", "text")


def invalid_utf8_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files holding lines that are not well-formed UTF-8 (e.g. sent as Latin-1)."""
    lines = FeedSource.from_dir(spark, base_dir).lines()
    return (
        lines.where(~F.col("valid_utf8"))
        .groupBy("file_id")
        .agg(F.count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    )


# ---- profile and schema --------------------------------------------------------------
def column_bits_of(src: FeedSource, catalog: DataFrame | None = None) -> DataFrame:
    """file_id, pos0, name, bits, digits: OR-ed type bits of every header column.

    Values are exploded per field and combined per (file, position) with ``bit_or``
    and ``max``, which Spark aggregates map-side before the shuffle.
    """
    cat = (catalog if catalog is not None else src.catalog()).where(F.col("names").isNotNull())
    columns = cat.select("file_id", F.posexplode("names").alias("pos0", "name"))
    values = (
        src.rows(catalog=cat, keep_text=False)
        .select("file_id", F.posexplode_outer("fields").alias("pos0", "value"), F.size("names").alias("width"))
        .where(F.col("pos0") < F.col("width"))
        .withColumn("bit", T.type_bit(F.col("value")))
        .groupBy("file_id", "pos0")
        .agg(F.bit_or("bit").alias("bits"),
             F.max(T.decimal_digits(F.col("value"), F.col("bit"))).alias("digits"))
    )
    return columns.join(values, ["file_id", "pos0"], "left").select(
        "file_id", "pos0", "name",
        F.coalesce("bits", F.lit(0)).alias("bits"), F.coalesce("digits", F.lit(0)).alias("digits"),
    )


def schema_report_of(src: FeedSource, catalog: DataFrame | None = None) -> DataFrame:
    """file_id, position, name, data_type: the inferred type of every header column."""
    return column_bits_of(src, catalog).select(
        "file_id",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "name",
        T.resolve_type(F.col("bits"), F.col("digits")).alias("data_type"),
    )


def feed_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names and inferred types of each delivered file."""
    return schema_report_of(FeedSource.from_dir(spark, base_dir))


@dataclass
class FileProfile:
    """Row and column counts per file, with the inferred schema reported alongside."""

    counts: DataFrame
    schema: DataFrame


def profile_of(src: FeedSource) -> FileProfile:
    cat = src.catalog()
    n_rows = src.row_counts()
    counts = cat.join(n_rows, "file_id", "left").select(
        "file_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.size("names"), F.lit(0)).cast("int").alias("n_columns"),
    )
    return FileProfile(counts=counts, schema=schema_report_of(src))


def feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows (blank lines excluded) and header columns of every delivered file; the
    inferred schema of every file is written alongside as a report table."""
    profile = profile_of(FeedSource.from_dir(spark, base_dir))
    _write_side_table(spark, profile.schema, "file_schema")
    return profile.counts


def feed_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's header against its feed's expected header: same order, same names."""
    cat = FeedSource.from_dir(spark, base_dir).catalog().where(F.col("header").isNotNull())

    def name_set(c: str):
        return F.array_sort(F.array_distinct(F.split(F.col(c), "\\|", -1)))

    return cat.select(
        "file_id",
        "header",
        F.col("expected_header").alias("expected"),
        (F.col("header") == F.col("expected_header")).alias("same_order"),
        (name_set("header") == name_set("expected_header")).alias("same_names"),
    )


# ---- fields --------------------------------------------------------------------------
def feed_field_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per data row and header column: the field value under quoting and null
    rules; short rows give NULL for missing positions, extra fields are dropped."""
    rows = FeedSource.from_dir(spark, base_dir).rows(keep_text=False)
    return rows.select(
        "file_id", "line_no", "fields", F.posexplode("names").alias("pos0", "name")
    ).select(
        "file_id",
        "line_no",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "name",
        F.get(F.col("fields"), F.col("pos0")).alias("value"),
    )


def _write_side_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared folder and read it back."""
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def malformed_rows_of(src: FeedSource) -> DataFrame:
    rows = src.rows(keep_line=True)
    return rows.where(F.col("n_fields") != F.size("names")).select(
        "file_id", "line_no",
        F.col("n_fields").cast("int").alias("n_fields"),
        F.size("names").cast("int").alias("n_expected"),
        "text", "line",
    )


def malformed_row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose field count differs from the header's, written with their raw line to
    a quarantine table; the loader itself pads or truncates them silently."""
    src = FeedSource.from_dir(spark, base_dir)
    table = _write_side_table(spark, malformed_rows_of(src), "malformed_rows")
    return table.select("file_id", "line_no", "n_fields", "n_expected")


def feed_column_null_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and column name: rows of files having that column and how many of
    them hold NULL (including fields missing from short rows). A column that only files
    without rows have counts none of either."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = src.rows(keep_text=False)
    cells = rows.select(
        "feed_id", "fields", "names", F.explode(F.array_distinct("names")).alias("column_name")
    ).select(
        "feed_id", "column_name",
        F.get(F.col("fields"), F.array_position("names", F.col("column_name")).cast("int") - 1)
        .isNull().alias("is_null"),
    )
    counts = cells.groupBy("feed_id", "column_name").agg(
        F.count("*").alias("n_rows"), F.count_if("is_null").alias("n_null")
    )
    columns = src.catalog().select("feed_id", F.explode("names").alias("column_name")).distinct()
    return columns.join(counts, ["feed_id", "column_name"], "left").fillna(0, ["n_rows", "n_null"])


# ---- load dates ------------------------------------------------------------------------
def _rows_with_load_date(src: FeedSource, keep_line: bool = False) -> DataFrame:
    rows = src.rows(keep_line=keep_line)
    return rows.where(has_name(F.col("names"), LOAD_DATE)).withColumn(
        LOAD_DATE, field_by_name(F.col("fields"), F.col("names"), LOAD_DATE)
    )


def load_date_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose load date is no valid key for their feed's grain, set aside with their
    raw line in a quarantine table."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = _rows_with_load_date(src, keep_line=True)
    bad = rows.where(~dates.valid_key(F.col(LOAD_DATE), F.col("frequency"))).select(
        "file_id", "line_no", LOAD_DATE, "text", "line"
    )
    table = _write_side_table(spark, bad, "load_date_quarantine")
    return table.select("file_id", "line_no", LOAD_DATE)


def off_period_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose valid load date differs from the period in their file's name."""
    rows = _rows_with_load_date(FeedSource.from_dir(spark, base_dir))
    return rows.where(
        dates.valid_key(F.col(LOAD_DATE), F.col("frequency"))
        & ~F.col(LOAD_DATE).eqNullSafe(F.col("period"))
    ).select("file_id", "line_no", LOAD_DATE, "period")


def load_date_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load date converted in place to a date where it is an ISO ``yyyy-MM-dd`` date."""
    rows = _rows_with_load_date(FeedSource.from_dir(spark, base_dir))
    return rows.select("file_id", "line_no", dates.parse_iso_date(F.col(LOAD_DATE)).alias(LOAD_DATE))


def load_date_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-feed rows stamped with the run's date (session time zone) as load date."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = src.data_lines(src.catalog().where(F.col("frequency") == F.lit("D")))
    stamped = rows.withColumn(LOAD_DATE, dates.run_date_stamp())
    return stamped.groupBy("file_id", LOAD_DATE).agg(F.count("*").alias("n_rows"))


def file_delivery_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered per feed, sender and expected period, 0 where none came.

    Every sender that ever delivered a feed is expected to deliver each day (month for
    monthly feeds) from the feed's first to its last period over all senders. Files whose
    path names no period are left out.
    """
    src = FeedSource.from_dir(spark, base_dir)
    files = src.files.join(F.broadcast(src.feeds.select("feed_id", "feed_name", "frequency")), "feed_id").select(
        "feed_id", "sender", "frequency",
        dates.file_period(F.col("path"), F.col("feed_name")).alias("period"),
    ).withColumn("period", F.when(F.col("frequency") == "M", dates.month_key(F.col("period"))).otherwise(
        dates.day_key(F.col("period")))).where("period is not null")
    delivered = files.groupBy("feed_id", "sender", "frequency", "period").agg(F.count("*").alias("n_files"))
    spans = delivered.groupBy("feed_id", "frequency").agg(F.min("period").alias("first"), F.max("period").alias("last"))
    expected = delivered.select("feed_id", "sender").distinct().join(spans, "feed_id").select(
        "feed_id", "sender", F.explode(F.when(
            F.col("frequency") == "M", F.expr("sequence(first, last, interval 1 month)")).otherwise(
            F.expr("sequence(first, last, interval 1 day)"))).alias("period"))
    return expected.join(delivered.drop("frequency"), ["feed_id", "sender", "period"], "left").fillna(0, ["n_files"])


def feed_timestamp_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event timestamps parsed on the 24-hour clock and with the source's 12-hour pattern."""
    rows = FeedSource.from_dir(spark, base_dir).rows(keep_text=False)
    positions = [F.array_position("names", F.lit(n)).cast("int") for n in ("created_ts", "txn_ts")]
    first = F.least(*[F.when(p > 0, p) for p in positions])
    ts_rows = rows.withColumn("ts_pos", first).where(F.col("ts_pos").isNotNull())
    raw = F.get(F.col("fields"), F.col("ts_pos") - 1)
    return ts_rows.select(
        "file_id", "line_no",
        dates.parse_timestamp_24h(raw).alias("ts"),
        dates.parse_timestamp_12h(raw).alias("ts_12h"),
    )


# ---- files and requests ----------------------------------------------------------------
def late_file_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from the end of each file's period to the calendar date it was delivered."""
    files = read_table(spark, base_dir, "feed_files")
    # the feed registry holds one row per feed, a handful at any scale
    feeds = F.broadcast(read_table(spark, base_dir, "feeds").select("feed_id", "feed_name"))
    period = dates.file_period(F.col("path"), F.col("feed_name"))
    return (
        files.join(feeds, "feed_id", "left")
        .withColumn("period_end", dates.period_end(period))
        .select(
            "file_id", "period_end",
            F.datediff(F.to_date("delivered_at"), F.col("period_end")).cast("int").alias("lag_days"),
        )
    )


def duplicate_file_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose bytes equal an earlier delivery's under another path.

    Each file gets a fingerprint (line count and two independent order-insensitive
    hash sums over ``(line_no, line)``), computed by an aggregation Spark combines
    map-side. Files sharing a fingerprint are candidates; each candidate is then
    verified line by line against its group's original, so a hash collision can never
    report two different files as copies.
    """
    lines = read_table(spark, base_dir, "feed_lines")
    files = read_table(spark, base_dir, "feed_files").select("file_id", "delivered_at")
    prints = (
        lines.groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
            F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("h2"),
        )
        .join(files, "file_id")
    )
    groups = prints.groupBy("n_lines", "h1", "h2").agg(
        F.min(F.struct("delivered_at", "file_id"))["file_id"].alias("original_file_id"),
        F.count("*").alias("members"),
    ).where(F.col("members") > 1)
    candidates = prints.join(groups, ["n_lines", "h1", "h2"]).where(
        F.col("file_id") != F.col("original_file_id")
    ).select("file_id", "original_file_id", "n_lines")
    cand = broadcast_if_small(candidates)
    copy_lines = lines.join(cand, "file_id").select("file_id", "original_file_id", "n_lines", "line_no", "line")
    orig_lines = lines.select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("orig_line")
    )
    matched = (
        copy_lines.join(orig_lines, ["original_file_id", "line_no"])
        .where(F.col("line") == F.col("orig_line"))
        .groupBy("file_id", "original_file_id", "n_lines")
        .agg(F.count("*").alias("equal_lines"))
    )
    return matched.where(F.col("equal_lines") == F.col("n_lines")).select("file_id", "original_file_id")


def duplicate_load_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests repeating an earlier request's arguments (NULL equal to NULL)."""
    req = read_table(spark, base_dir, "load_requests")
    keys = ["path_input", "schema_name", "table_name", "frequency"]
    first = req.groupBy(*keys).agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias("first_request_id")
    )
    cond = [req[k].eqNullSafe(first[k]) for k in keys]
    return (
        req.join(first, cond)
        .where(req["request_id"] != first["first_request_id"])
        .select(req["request_id"], first["first_request_id"])
    )


# ---- the same results as SQL statements (DuckDB dialect), for the request and delivery reports
DUPLICATE_LOAD_REQUESTS_SQL = """
WITH f AS (SELECT *, first_value(request_id) OVER (
             PARTITION BY path_input, schema_name, table_name, frequency
             ORDER BY requested_at, request_id) AS first_request_id
           FROM load_requests)
SELECT request_id, first_request_id FROM f WHERE request_id <> first_request_id
"""

LATE_FILE_DELIVERIES_SQL = """
WITH p AS (
  SELECT f.file_id, f.delivered_at,
         regexp_extract(regexp_extract(f.path, '[^/]*$'), '^' || d.feed_name || '_([0-9]+)', 1) AS period
  FROM feed_files f LEFT JOIN feeds d USING (feed_id))
SELECT file_id,
       CASE WHEN length(period) = 8 THEN try_strptime(period, '%Y%m%d')::DATE
            WHEN length(period) = 6 THEN last_day(try_strptime(period, '%Y%m')::DATE) END AS period_end,
       date_diff('day', period_end, delivered_at::DATE)::INT AS lag_days
FROM p
"""
