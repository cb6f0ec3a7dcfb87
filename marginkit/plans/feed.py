"""The JSON order feed: parse valid documents, quarantine the rest.

Every feed row lands in exactly one of the two results.  The quarantine is
written as its own stored table so malformed documents can be corrected and
replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginkit.plans.layers import date_sql, price_sql
from marginkit.session import fresh_location
from marginkit.sources.json_orders import feed_quarantine, scan_json
from marginkit.sources.tables import ORDER_FEED, read_table


def store_quarantine(feed: DataFrame, location: str) -> DataFrame:
    path = f"{location}/quarantine"
    feed_quarantine(feed).write.mode("errorifexists").parquet(path)
    return feed.sparkSession.read.parquet(path)


def scan_json_job(spark: SparkSession, base: str) -> DataFrame:
    """Parse the feed into order rows; malformed documents go to a stored quarantine."""
    feed = read_table(spark, base, ORDER_FEED)
    store_quarantine(feed, fresh_location(spark, "order-feed"))
    return scan_json(feed)


def feed_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the malformed feed documents to a quarantine table and return it."""
    feed = read_table(spark, base, ORDER_FEED)
    return store_quarantine(feed, fresh_location(spark, "order-feed"))


def _field(key: str) -> str:
    return f"json_extract_string(body, '$.\"{key}\"')"


# Reference SQL (DuckDB) for the feed.
SCAN_JSON_SQL = f"""
SELECT feed_id, received_at,
       TRY_CAST({_field('Row ID')} AS BIGINT) AS row_id,
       {_field('Order ID')} AS order_id,
       {date_sql(_field('Order Date'))} AS order_date,
       {date_sql(_field('Ship Date'))} AS ship_date,
       {_field('Ship Mode')} AS ship_mode,
       {_field('Customer ID')} AS customer_id,
       {_field('Product ID')} AS product_id,
       TRY_CAST({_field('Quantity')} AS INTEGER) AS quantity,
       {price_sql(_field('Price'))} AS price,
       TRY_CAST({_field('Discount')} AS DOUBLE) AS discount,
       TRY_CAST({_field('Profit')} AS DOUBLE) AS profit
FROM order_feed
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""

FEED_QUARANTINE_SQL = """
SELECT feed_id, received_at, body FROM order_feed
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""
