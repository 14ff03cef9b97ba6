"""Business tables built from feed rows: card totals, branch balances, loan buckets and
moves between them, city spellings, cluster-key counts, the current customer state, its
history, and card transactions enriched from that history.

Rows come from ``FeedSource.rows``; fields are looked up by header name, so files
with swapped or extra columns still land in the right place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.functions.fields import field_by_name
from feedloom.functions.unicode import spelling_key
from feedloom.session import broadcast_if_small, new_work_dir
from feedloom.sources.feeds import FeedSource

LOAD_DATE = "fecha_cargue"
AMOUNT_TYPE = "decimal(38,6)"

_DECIMAL_TEXT = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\z"
_INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def decimal_value(text: Column) -> Column:
    """A plain decimal number (digits, optional sign and point) as an exact decimal."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(AMOUNT_TYPE))


def integer_value(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def _fields(rows: DataFrame, *names: str) -> DataFrame:
    for n in names:
        rows = rows.withColumn(n, field_by_name(F.col("fields"), F.col("names"), n))
    return rows


def feed_rows(src: FeedSource, feed_name: str, latest_per_period: bool = False) -> DataFrame:
    """Data rows of one feed's files.

    With ``latest_per_period`` only the latest delivery per sender and file period
    counts (ties to the larger file_id): a redelivered snapshot replaces the earlier one.
    The choice is made on the per-file catalog, then applied to rows as a semi join.
    """
    cat = src.catalog().where(F.col("feed_name") == F.lit(feed_name))
    if latest_per_period:
        chosen = cat.groupBy("sender", "period").agg(
            F.max(F.struct("delivered_at", "file_id"))["file_id"].alias("file_id")
        )
        cat = cat.join(broadcast_if_small(chosen.select("file_id")), "file_id", "left_semi")
    return src.rows(catalog=cat)


# ---- card transactions -----------------------------------------------------------------
def card_txn_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily transaction counts and amounts per currency, each txn_id counted once
    (the row of the latest delivered file, then larger file_id, then larger line_no)."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = _fields(feed_rows(src, "card_transactions"), "txn_id", "txn_ts", "currency", "amount")
    latest = (
        rows.where(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(F.max_by(F.struct("txn_ts", "currency", "amount"),
                      F.struct("delivered_at", "file_id", "line_no")).alias("r"))
        .select("r.*")
    )
    return (
        latest.select(
            F.to_date(dates.parse_timestamp_24h(F.col("txn_ts"))).alias("txn_day"),
            F.upper(F.trim(F.col("currency"))).alias("currency"),
            decimal_value(F.col("amount")).alias("amount"),
        )
        .groupBy("txn_day", "currency")
        .agg(F.count("*").alias("n_txn"), F.sum("amount").cast("double").alias("total_amount"))
    )


# ---- monthly snapshots ---------------------------------------------------------------
def _month_of(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", dates.month_key(F.col(LOAD_DATE))).where(F.col("month").isNotNull())


def branch_balance_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly accounts and balances per branch, a redelivered month counted once."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = _fields(feed_rows(src, "branch_balances", latest_per_period=True),
                   LOAD_DATE, "branch_code", "accounts", "balance")
    return (
        _month_of(rows)
        .groupBy("month", "branch_code")
        .agg(
            F.sum(integer_value(F.col("accounts"))).cast("long").alias("total_accounts"),
            F.sum(decimal_value(F.col("balance"))).cast("double").alias("total_balance"),
            F.count("*").alias("n_rows"),
        )
    )


def delinquency_bucket(days: Column) -> Column:
    d = integer_value(days)
    return (
        F.when(d == 0, F.lit("current"))
        .when(d.between(1, 30), F.lit("1-30"))
        .when(d.between(31, 90), F.lit("31-90"))
        .when(d.between(91, 180), F.lit("91-180"))
        .when(d >= 181, F.lit("181+"))
        .otherwise(F.lit("unknown"))
    )


def loan_delinquency_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly loan counts and principal by days-past-due bucket."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = _fields(feed_rows(src, "loan_portfolio", latest_per_period=True),
                   LOAD_DATE, "loan_id", "principal", "days_past_due")
    return (
        _month_of(rows)
        .withColumn("bucket", delinquency_bucket(F.col("days_past_due")))
        .groupBy("month", "bucket")
        .agg(
            F.count_distinct("loan_id").alias("n_loans"),
            F.sum(decimal_value(F.col("principal"))).cast("double").alias("total_principal"),
        )
    )


def loan_bucket_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans per month by their days-past-due bucket and the bucket of their latest earlier
    month (NULL for a loan's first month), from which roll rates follow."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = _month_of(_fields(feed_rows(src, "loan_portfolio"), LOAD_DATE, "loan_id", "days_past_due"))
    # one row per loan and month reaches the window, however often a month was delivered
    monthly = rows.where(F.col("loan_id").isNotNull()).groupBy("loan_id", "month").agg(
        F.max_by(delinquency_bucket(F.col("days_past_due")), F.struct("delivered_at", "file_id", "line_no")).alias("bucket"))
    earlier = F.lag("bucket").over(Window.partitionBy("loan_id").orderBy("month"))
    return monthly.withColumn("from_bucket", earlier).groupBy("month", "from_bucket", "bucket").agg(
        F.count("*").alias("n_loans"))


# ---- daily feeds ---------------------------------------------------------------------
def _daily_rows(src: FeedSource) -> DataFrame:
    return src.rows(catalog=src.catalog().where(F.col("frequency") == F.lit("D")))


def rows_by_cluster_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-feed rows per feed, load day and cluster key (id_type, city), values as is."""
    rows = _fields(_daily_rows(FeedSource.from_dir(spark, base_dir)), LOAD_DATE, "id_type", "city")
    return (
        rows.withColumn("partition", dates.day_key(F.col(LOAD_DATE)))
        .groupBy("feed_id", "partition", "id_type", "city")
        .agg(F.count("*").alias("n_rows"))
    )


def city_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """City values of customers and card transactions grouped by canonical spelling.

    Rows are first counted per raw spelling (combined map-side), so the normalizing
    helper runs once per distinct spelling rather than once per row.
    """
    src = FeedSource.from_dir(spark, base_dir)
    named = src.catalog().where(F.col("feed_name").isin("customers", "card_transactions"))
    rows = _fields(src.rows(catalog=named), "city")
    spellings = rows.where(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("n"))
    return (
        spellings.withColumn("city_key", spelling_key(F.col("city")))
        .where(F.col("city_key").isNotNull())
        .groupBy("city_key")
        .agg(F.count("*").alias("n_spellings"), F.sum("n").cast("long").alias("n_rows"))
    )


# ---- current customer state ------------------------------------------------------------
CUSTOMER_KEY = ["id_type", "id_number"]
CUSTOMER_VALUES = ["full_name", "city", "segment", "email", "phone", "balance"]
CUSTOMER_COLUMNS = CUSTOMER_KEY + ["as_of"] + CUSTOMER_VALUES


def customer_updates(src: FeedSource) -> DataFrame:
    """Customer rows keyed by (id_type trimmed and upper-cased, id_number), with an
    ordering struct ``version`` = (as_of, delivered_at, file_id, line_no); rows with a
    NULL key part or an invalid load date are skipped."""
    rows = _fields(feed_rows(src, "customers"), LOAD_DATE, "id_type", "id_number", *CUSTOMER_VALUES)
    return (
        rows.withColumn("id_type", F.upper(F.trim(F.col("id_type"))))
        .withColumn("as_of", dates.day_key(F.col(LOAD_DATE)))
        .where(F.col("id_type").isNotNull() & F.col("id_number").isNotNull() & F.col("as_of").isNotNull())
        .withColumn("version", F.struct("as_of", "delivered_at", "file_id", "line_no"))
        .select(*CUSTOMER_COLUMNS, "version")
    )


def latest_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``version``.

    ``max_by`` is combined map-side, so a key holding many rows never sends them all
    to one task.
    """
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*[c for c in columns if c not in key and c != "version"], "version"),
                      F.col("version")).alias("w"))
        .select(*key, "w.*")
    )


def upsert_current_state(spark: SparkSession, table_path: str | None, updates: DataFrame,
                         out_path: str) -> DataFrame:
    """Merge ``updates`` into the current-state table at ``table_path`` and write the new
    version to ``out_path`` (copy-on-write; the old version stays readable).

    Unseen keys are inserted; a known key changes only when an update carries a newer
    ``version``. Returns the new table as read back.
    """
    batch = latest_per_key(updates, CUSTOMER_KEY, CUSTOMER_COLUMNS + ["version"])
    if table_path is not None:
        current = spark.read.parquet(table_path)
        batch = latest_per_key(current.unionByName(batch), CUSTOMER_KEY, CUSTOMER_COLUMNS + ["version"])
    batch.select(*CUSTOMER_COLUMNS, "version").write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def _delivery_halves(src: FeedSource, updates: DataFrame) -> list[DataFrame]:
    """``updates`` in two batches: those of files delivered in the first half of the
    delivery period or at an unknown time, then those of the second."""
    ends = src.files.agg(F.min("delivered_at").alias("a"), F.max("delivered_at").alias("b")).first()
    early = F.lit(True) if ends["a"] is None else F.coalesce(
        F.col("version.delivered_at") <= F.lit(ends["a"] + (ends["b"] - ends["a"]) / 2), F.lit(True))
    return [updates.where(early), updates.where(~early)]


def customer_current_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every customer row into a current-state table, one row per customer,
    newest load date winning (then latest delivery, larger file_id, larger line_no).

    The files delivered in the first half of the delivery period make the table, and
    those of the second half are merged into it."""
    src = FeedSource.from_dir(spark, base_dir)
    table, path = None, None
    for batch in _delivery_halves(src, customer_updates(src)):
        new_path = new_work_dir(spark, "customer_current")
        table, path = upsert_current_state(spark, path, batch, new_path), new_path
    return table.select(*CUSTOMER_COLUMNS)


# ---- customer history ------------------------------------------------------------------
TRACKED = ["full_name", "city", "segment", "email", "phone"]


def merge_customer_days(spark: SparkSession, table_path: str | None, updates: DataFrame, out_path: str) -> DataFrame:
    """Merge ``updates`` into the table of daily customer states at ``table_path`` and write
    the new version to ``out_path``.

    The table holds one row per customer and load date, so a row that arrives late takes its
    place between its neighbours, which a table of closed versions could not offer."""
    key = [*CUSTOMER_KEY, "as_of"]
    days = latest_per_key(updates, key, CUSTOMER_COLUMNS + ["version"])
    if table_path is not None:
        known = spark.read.parquet(table_path)
        days = latest_per_key(known.unionByName(days), key, CUSTOMER_COLUMNS + ["version"])
    days.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def customer_versions(days: DataFrame) -> DataFrame:
    """Versions of each customer from its daily states: neighbouring days with equal
    ``TRACKED`` values are one version, valid until the next one starts (NULL: still open)."""
    by_date = Window.partitionBy(*CUSTOMER_KEY).orderBy("as_of")
    now = F.struct(*TRACKED)
    starts = days.withColumn("before", F.lag(now).over(by_date)).where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before")))
    return starts.select(*CUSTOMER_KEY, F.col("as_of").alias("valid_from"),
                         F.lead("as_of").over(by_date).alias("valid_to"), *TRACKED)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each customer with its validity dates.

    Customer rows are merged in two batches by delivery time. The current-state table, one
    row per customer, is written from the same daily states, so both always agree."""
    src = FeedSource.from_dir(spark, base_dir)
    days, path = None, None
    for batch in _delivery_halves(src, customer_updates(src)):
        new_path = new_work_dir(spark, "customer_days")
        days, path = merge_customer_days(spark, path, batch, new_path), new_path
    upsert_current_state(spark, None, days, new_work_dir(spark, "customer_current"))
    return customer_versions(days)


def card_txn_customer_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card transaction (its latest delivered row) with the segment and city of its
    customer as known on the day of the transaction.

    Customer states become intervals that do not overlap, so the join finds at most one per
    transaction and adaptive execution may split a customer with very many transactions."""
    src = FeedSource.from_dir(spark, base_dir)
    rows = _fields(feed_rows(src, "card_transactions"), "txn_id", "txn_ts", "id_type", "id_number")
    txns = latest_per_key(
        rows.where(F.col("txn_id").isNotNull()).withColumn("version", F.struct("delivered_at", "file_id", "line_no")),
        ["txn_id"], ["txn_ts", "id_type", "id_number", "version"],
    ).select("txn_id", F.to_date(dates.parse_timestamp_24h(F.col("txn_ts"))).alias("txn_day"),
             F.upper(F.trim("id_type")).alias("id_type"), "id_number")
    days = latest_per_key(customer_updates(src), [*CUSTOMER_KEY, "as_of"], CUSTOMER_COLUMNS + ["version"])
    until = F.lead("as_of").over(Window.partitionBy(*CUSTOMER_KEY).orderBy("as_of"))
    known = days.select(F.col("id_type").alias("k1"), F.col("id_number").alias("k2"), "as_of", until.alias("until"), "segment", "city")
    # only transactions that can match are shuffled by customer
    able = F.col("txn_day").isNotNull() & F.col("id_type").isNotNull() & F.col("id_number").isNotNull()
    on = ((F.col("id_type") == F.col("k1")) & (F.col("id_number") == F.col("k2")) & (F.col("txn_day") >= F.col("as_of"))
          & (F.col("until").isNull() | (F.col("txn_day") < F.col("until"))))
    matched = txns.where(able).join(known, on, "left").select("txn_id", "txn_day", "as_of", "segment", "city")
    rest = txns.where(~able).select("txn_id", "txn_day")
    return matched.unionByName(rest, allowMissingColumns=True)
