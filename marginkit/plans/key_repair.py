"""Order ids that the dimensions don't know, and the ids they most likely mean.

Ids are compared as they stand first.  What is left over is compared again
without white space at its ends and with a-z for A-Z, and repaired only if
exactly one dimension id reads the same, so no profit moves to a wrong key.
Order rows are summed per id before anything is matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum, nan_to_null, round_cents
from marginkit.sources.tables import Inputs

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_key(key: str) -> Column:
    """An id without spaces, tabs and line breaks at its ends and with a-z for A-Z."""
    return F.translate(F.btrim(F.col(key), F.lit(" \t\r\n")), UPPER, LOWER)


def known_keys(dimension: DataFrame, key: str) -> DataFrame:
    """For each plain id: how many dimension ids read like it (``candidates``), and the id if it is the only one."""
    own = dimension.select(F.col(key).alias("own_key")).where(F.col("own_key").isNotNull()).distinct()
    return (
        own.groupBy(plain_key("own_key").alias("plain"))
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("own_key").alias("only"))
        .withColumn("repaired_key", F.when(F.col("candidates") == 1, F.col("only")))
        .drop("only")
    )


def unmatched_keys(order_records: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Each order id that no dimension row has exactly, with its possible repair, order rows and profit."""
    used = (
        order_records.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("raw_key"))
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            exact_sum(round_cents(nan_to_null("profit"))).alias("profit"),
        )
    )
    exact = dimension.select(F.col(key).alias("raw_key")).distinct()
    unmatched = used.join(exact, "raw_key", "left_anti").withColumn("plain", plain_key("raw_key"))
    return unmatched.join(known_keys(dimension, key), "plain", "left").select(
        "raw_key",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "repaired_key",
        "order_rows",
        as_double("profit").alias("profit"),
    )


def order_key_repair(order_records: DataFrame, customer_sheet: DataFrame, product_list: DataFrame) -> DataFrame:
    """Unmatched customer and product ids of order rows with their repairs, one row per dimension and id."""
    customers = unmatched_keys(order_records, customer_sheet, "customer_id")
    products = unmatched_keys(order_records, product_list, "product_id")
    return customers.select(F.lit("customer").alias("dimension"), "*").unionByName(
        products.select(F.lit("product").alias("dimension"), "*")
    )


def order_key_repair_job(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs.load(spark, base)
    return order_key_repair(inputs.order_records, inputs.customer_sheet, inputs.product_list)


def _repair_sql(name: str, table: str, key: str) -> str:
    def plain(text: str) -> str:
        return f"translate(trim({text}, ' ' || chr(9) || chr(10) || chr(13)), '{UPPER}', '{LOWER}')"

    return f"""
SELECT '{name}' AS dimension, o.{key} AS raw_key,
       (SELECT count(DISTINCT d.{key}) FROM {table} d WHERE {plain(f'd.{key}')} = {plain(f'o.{key}')}) AS candidates,
       (SELECT CASE WHEN count(DISTINCT d.{key}) = 1 THEN min(d.{key}) END FROM {table} d
        WHERE {plain(f'd.{key}')} = {plain(f'o.{key}')}) AS repaired_key,
       count(*) AS order_rows,
       CAST(sum(CASE WHEN NOT isnan(profit)
                     THEN CAST(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END)
            AS DOUBLE) AS profit
FROM order_records o
WHERE o.{key} IS NOT NULL AND o.{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)
GROUP BY o.{key}
"""


# Reference SQL (DuckDB).
ORDER_KEY_REPAIR_SQL = (
    _repair_sql("customer", "customer_sheet", "customer_id")
    + "UNION ALL"
    + _repair_sql("product", "product_list", "product_id")
)
