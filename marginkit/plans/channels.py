"""Order lines of both channels together: order files and the JSON feed.

``all_channel_profit`` takes lines as they come, like the profit reports.
``curate_order_lines`` builds the table that corrected reports rest on: each
line once, misspelt ids repaired, and one customer and one product per line,
so that repeated dimension rows multiply nothing.  Lines it can't place go to a
quarantine table with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum, round_cents
from marginkit.operators.joins import join_dimensions
from marginkit.plans.feed import SCAN_JSON_SQL
from marginkit.plans.key_repair import LOWER, UPPER, known_keys, plain_key
from marginkit.plans.layers import (
    LAYERS_SQL,
    ORDER_COLUMNS,
    enriched_customers,
    enriched_products,
    order_lines,
    raw_orders,
    with_year,
)
from marginkit.plans.maintenance import current_customers, order_dedup
from marginkit.plans.pipeline import store, store_reports
from marginkit.plans.views import publish
from marginkit.session import fresh_location
from marginkit.sources.json_orders import scan_json
from marginkit.sources.tables import ORDER_FEED, Inputs, read_table


def feed_order_lines(feed: DataFrame) -> DataFrame:
    """Cleaned order lines of the feed: each distinct valid document once, as first delivered."""
    lines = scan_json(feed.withColumn("body_key", F.sha2("body", 256)), ("feed_id", "received_at", "body_key"))
    first = F.min(F.struct("received_at", "feed_id", *ORDER_COLUMNS)).alias("first")
    return lines.groupBy("body_key").agg(first).select(*[f"first.{c}" for c in ORDER_COLUMNS])


def both_channels(from_files: DataFrame, from_feed: DataFrame) -> DataFrame:
    """Cleaned order lines with the ``channel`` they came through."""
    return from_files.withColumn("channel", F.lit("files")).unionByName(
        from_feed.withColumn("channel", F.lit("feed"))
    )


def all_channel_profit(lines: DataFrame) -> DataFrame:
    """Lines and profit per order year, category and channel."""
    return (
        with_year(lines)
        .groupBy("Year", "Category", "channel")
        .agg(F.count(F.lit(1)).alias("lines"), as_double(exact_sum("Profit")).alias("Profit"))
    )


def all_channel_profit_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the enriched lines of both channels as all_channel_orders and total them."""
    inputs = Inputs.load(spark, base)
    raw = both_channels(raw_orders(inputs.order_records), feed_order_lines(read_table(spark, base, ORDER_FEED)))
    lines = order_lines(raw, enriched_customers(inputs.customer_sheet), enriched_products(inputs.product_list))
    return all_channel_profit(publish(lines, "all_channel_orders"))


@dataclass
class CuratedLines:
    """Stored results of a curation: every line is in exactly one of the first two."""

    lines: DataFrame
    quarantine: DataFrame
    reports: dict[str, DataFrame]


def _meant_rows(lines: DataFrame, key: str, dimension: DataFrame, own_key: str) -> DataFrame:
    """The dimension row that each id on the lines means, the line's id as ``used_<key>``.

    ``dimension`` has one row per id.  An id means the one with exactly its
    text, else the only one that reads like it, else nothing.
    """
    used = lines.select(F.col(key).alias("used")).where("used is not null").distinct()
    exact = dimension.select(F.col(own_key).alias("used"), F.col(own_key).alias("exact"))
    meant = (
        used.join(exact, "used", "left")
        .withColumn("plain", plain_key("used"))
        .join(known_keys(dimension, own_key), "plain", "left")
        .select(F.col("used").alias(f"used_{key}"), F.coalesce("exact", "repaired_key").alias(own_key))
    )
    return meant.join(dimension, own_key).checkpoint()


def curate_order_lines(inputs: Inputs, feed: DataFrame, location: str) -> CuratedLines:
    """Store the curated lines, the quarantined ones and the four profit reports below ``location``.

    A customer's attributes are those of the latest export.  Where the rows of
    a product disagree, the smallest category and its smallest sub-category count.
    """
    cleaned = both_channels(raw_orders(order_dedup(inputs.order_records)), feed_order_lines(feed))
    lines = store(cleaned, f"{location}/all_lines")
    customers = current_customers(inputs.customer_sheet).drop("exported_at")
    products = (
        enriched_products(inputs.product_list)
        .where("ProductID is not null")
        .groupBy("ProductID")
        .agg(F.min(F.struct("Category", "SubCategory")).alias("kind"))
        .select("ProductID", "kind.*")
    )
    placed = join_dimensions(
        lines,
        [
            ("customer_id", _meant_rows(lines, "customer_id", customers, "CustomerID"), "used_customer_id"),
            ("product_id", _meant_rows(lines, "product_id", products, "ProductID"), "used_product_id"),
        ],
        how="left",
    )
    no_customer, no_product = F.col("CustomerID").isNull(), F.col("ProductID").isNull()
    reason = (
        F.when(no_customer & no_product, "unknown customer and product")
        .when(no_customer, "unknown customer")
        .when(no_product, "unknown product")
    )
    curated = placed.where(~no_customer & ~no_product).select(
        "channel",
        "row_id",
        F.col("order_id").alias("OrderID"),
        F.col("order_date").alias("OrderDate"),
        "CustomerID",
        "CustomerName",
        "Country",
        "Segment",
        "ProductID",
        "Category",
        "SubCategory",
        round_cents("profit").alias("Profit"),
    )
    left_out = placed.where(no_customer | no_product).select(*lines.columns, reason.alias("reason"))
    kept = store(curated, f"{location}/curated_order_lines")
    quarantine = store(left_out, f"{location}/quarantine")
    return CuratedLines(kept, quarantine, store_reports(with_year(kept), location, "Profit"))


def curated_order_lines_job(spark: SparkSession, base: str) -> DataFrame:
    feed = read_table(spark, base, ORDER_FEED)
    return curate_order_lines(Inputs.load(spark, base), feed, fresh_location(spark, "curated-orders")).lines


# Reference SQL (DuckDB).
_CENTS = "CAST(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))"

_CHANNELS_SQL = LAYERS_SQL + f"""
, feed_documents AS (
  {SCAN_JSON_SQL.replace("SELECT feed_id, received_at,", "SELECT feed_id, received_at, body,", 1)}
), feed_lines AS (
  SELECT * FROM feed_documents
  QUALIFY row_number() OVER (PARTITION BY body ORDER BY received_at, feed_id) = 1
)
"""

ALL_CHANNEL_PROFIT_SQL = _CHANNELS_SQL + f"""
, lines AS (
  SELECT 'files' AS channel, order_date, customer_id, product_id, profit FROM raw_orders
  UNION ALL SELECT 'feed', order_date, customer_id, product_id, profit FROM feed_lines
)
SELECT CAST(year(order_date) AS INTEGER) AS Year, Category, channel, count(*) AS lines,
       CAST(sum({_CENTS}) AS DOUBLE) AS Profit
FROM lines JOIN enriched_customers ON customer_id = CustomerID JOIN enriched_products ON product_id = ProductID
GROUP BY ALL
"""


def _plain_sql(text: str) -> str:
    return f"translate(trim({text}, ' ' || chr(9) || chr(10) || chr(13)), '{UPPER}', '{LOWER}')"


def _meant_sql(dimension: str, own_key: str) -> str:
    return f"""
  SELECT {own_key} AS used, {own_key} AS meant FROM {dimension}
  UNION ALL
  SELECT used, min({own_key}) FROM used_ids JOIN {dimension} ON {_plain_sql("used")} = {_plain_sql(own_key)}
  WHERE used NOT IN (SELECT {own_key} FROM {dimension})
  GROUP BY used HAVING count(*) = 1
"""


CURATED_ORDER_LINES_SQL = _CHANNELS_SQL + f"""
, lines AS (
  SELECT 'files' AS channel, row_id, order_id, order_date, customer_id, product_id, profit
  FROM (SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at, source_file) = 1)
  UNION ALL SELECT 'feed', row_id, order_id, order_date, customer_id, product_id, profit FROM feed_lines
), used_ids AS (
  SELECT customer_id AS used FROM lines WHERE customer_id IS NOT NULL
  UNION SELECT product_id FROM lines WHERE product_id IS NOT NULL
), customers AS (
  SELECT customer_id AS CustomerID, customer_name AS CustomerName, country AS Country, segment AS Segment
  FROM customer_sheet WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, sheet_file DESC, sheet_row DESC) = 1
), products AS (
  SELECT ProductID, Category, SubCategory FROM enriched_products WHERE ProductID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY Category NULLS FIRST, SubCategory NULLS FIRST) = 1
), meant_customers AS ({_meant_sql("customers", "CustomerID")}
), meant_products AS ({_meant_sql("products", "ProductID")}
)
SELECT channel, row_id, order_id AS OrderID, order_date AS OrderDate, CustomerID, CustomerName, Country, Segment,
       ProductID, Category, SubCategory, CAST({_CENTS} AS DOUBLE) AS Profit
FROM lines
JOIN meant_customers mc ON customer_id = mc.used JOIN customers ON mc.meant = CustomerID
JOIN meant_products mp ON product_id = mp.used JOIN products ON mp.meant = ProductID
"""
