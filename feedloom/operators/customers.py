"""Customers across feeds: what each one did in a month, and which were never delivered themselves.

A customer is an ``id_type``, trimmed and in upper case, with an ``id_number`` as it is. Rows
that lack either belong to nobody and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.functions.fields import field_by_name
from feedloom.operators.feed_marts import LOAD_DATE, decimal_value, latest_per_key
from feedloom.sources.feeds import FeedSource

CUSTOMER = ["id_type", "id_number"]
CUSTOMER_FEED = "customers"
#: the feeds whose rows name a customer
NAMING_FEEDS = ["card_transactions", "loan_portfolio"]


def named_customers(src: FeedSource, feeds: list[str], *fields: str) -> DataFrame:
    """The rows of ``feeds`` that name a customer: the customer, feed_id, feed_name, ``fields`` as
    text and ``version``, by which later deliveries of a row are greater."""
    rows = src.rows(catalog=src.catalog().where(F.col("feed_name").isin(feeds)), keep_text=False)
    value = {n: field_by_name(F.col("fields"), F.col("names"), n) for n in [*CUSTOMER, *fields]}
    value["id_type"] = F.upper(F.trim(value["id_type"]))
    return rows.select("feed_id", "feed_name", *[c.alias(n) for n, c in value.items()],
                       F.struct("delivered_at", "file_id", "line_no").alias("version")).dropna(subset=CUSTOMER)


def customer_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's card transactions of a month next to their loans and worst arrears.

    A transaction counts once, in the month of its time, and a loan once a month; the row that
    was delivered last decides. Amounts count in COP only. Both feeds are reduced to the same
    columns and summed together, so customers need no join.
    """
    src = FeedSource.from_dir(spark, base_dir)
    month = F.trunc(F.to_date(dates.parse_timestamp_24h(F.col("txn_ts"))), "month")
    spent = F.when(F.upper("currency") == "COP", decimal_value(F.col("amount")))
    txns = named_customers(src, ["card_transactions"], "txn_id", "txn_ts", "currency", "amount").select(
        *CUSTOMER, "txn_id", month.alias("month"), spent.alias("spent"), "version").dropna(subset=["txn_id", "month"])
    txns = latest_per_key(txns, ["txn_id"], [*CUSTOMER, "month", "spent"])

    days = F.floor(decimal_value(F.col("days_past_due"))).try_cast("int")
    loans = named_customers(src, ["loan_portfolio"], LOAD_DATE, "loan_id", "principal", "days_past_due").select(
        *CUSTOMER, "loan_id", dates.month_key(F.col(LOAD_DATE)).alias("month"), decimal_value(F.col("principal")).alias("principal"),
        days.alias("days"), "version").dropna(subset=["loan_id", "month"])
    loans = latest_per_key(loans, ["loan_id", "month"], [*CUSTOMER, "principal", "days"])

    both = txns.drop("version").unionByName(loans.drop("version"), allowMissingColumns=True)
    return both.groupBy(*CUSTOMER, "month").agg(
        F.count("txn_id").alias("n_txn"), F.sum("spent").cast("double").alias("spent_cop"),
        F.count("loan_id").alias("n_loans"), F.sum("principal").cast("double").alias("total_principal"),
        F.max("days").alias("max_days_past_due"))


def customer_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whom card transactions or loans name, but no customers file ever delivered, with
    the number of rows that name them per feed. One aggregation over all feeds decides: each task
    sends one row per customer, however often they are named."""
    rows = named_customers(FeedSource.from_dir(spark, base_dir), [CUSTOMER_FEED, *NAMING_FEEDS])

    def of(feed: str):
        own = F.col("feed_name") == feed
        return F.struct(F.max(F.when(own, F.col("feed_id"))).alias("feed_id"), F.count_if(own).alias("n_rows"))

    seen = rows.groupBy(*CUSTOMER).agg(
        F.count_if(F.col("feed_name") == CUSTOMER_FEED).alias("delivered"), F.array(*map(of, NAMING_FEEDS)).alias("named"))
    return seen.where("delivered = 0").select(*CUSTOMER, F.inline("named")).where("n_rows > 0").select("feed_id", *CUSTOMER, "n_rows")
