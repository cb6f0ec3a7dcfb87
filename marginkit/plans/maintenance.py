"""Keeping stored tables current: order dedup, customer upserts and history,
and an incrementally merged profit aggregate.

Winners are picked with ``max``/``min`` over a struct whose leading fields are
the ordering keys, a plain grouped aggregation with map-side partial
aggregation, so no group is sorted or collected in one task.  Stored tables
keep one partition per workbook or load month: a run writes only what is new,
and merging a file or day again replaces its partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, month_start, utc_day
from marginkit.plans.layers import (
    AGGREGATE_KEYS,
    LAYERS_SQL,
    enriched_customers,
    enriched_products,
    id_totals,
    raw_orders,
    summarized_lines,
)
from marginkit.session import fresh_location
from marginkit.sources.partitioned import PartitionedTable, is_one_of
from marginkit.sources.tables import CUSTOMER_SHEET, ORDER_RECORDS, Inputs, read_table

ORDER_RECORD_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "discount",
    "profit",
    "source_file",
    "loaded_at",
]
CUSTOMER_ATTRIBUTES = ["customer_name", "country", "segment"]
EXPORT_ORDER = ["exported_at", "sheet_file", "sheet_row"]
CUSTOMER_ROWS = (
    "customer_id string, customer_name string, country string, segment string, "
    "exported_at timestamp, sheet_row int, sheet_file string"
)
#: A load month's profit totals, and one row for each of its days with what they were computed from.
MONTH_TOTALS = (
    "Year int, customer_id string, product_id string, Profit decimal(38,2), Lines long, "
    "load_day date, source_rows long, newest_load timestamp, load_month date"
)


def order_dedup(order_records: DataFrame) -> DataFrame:
    """One row per row_id: its earliest load, ties broken by the smallest source_file.

    Few lines come twice, so rows meet their copies before they are compared:
    sorting and comparing them ahead of the shuffle would only fill memory.
    """
    rest = [c for c in ORDER_RECORD_COLUMNS if c not in ("row_id", "loaded_at", "source_file")]
    first = F.min(F.struct("loaded_at", "source_file", *rest)).alias("_first")
    picked = order_records.repartition("row_id").groupBy("row_id").agg(first)
    return picked.select("row_id", *[F.col(f"_first.{c}").alias(c) for c in ORDER_RECORD_COLUMNS[1:]])


def latest_customers(rows: DataFrame) -> DataFrame:
    """Latest export row per customer_id (ties: largest sheet_file, then sheet_row)."""
    latest = F.max(F.struct(*EXPORT_ORDER, *CUSTOMER_ATTRIBUTES)).alias("_latest")
    picked = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(latest)
    return picked.select("customer_id", *[F.col(f"_latest.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES + EXPORT_ORDER])


def customer_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Customer rows as exported, one partition for each workbook."""
    return PartitionedTable(spark, location, CUSTOMER_ROWS, "sheet_file")


def merge_customer_files(table: PartitionedTable, export: DataFrame, files: list | None = None) -> DataFrame:
    """Store the rows of workbooks not stored yet, and return all stored rows.

    Workbooks named in ``files`` are stored again, in place of their old rows.
    """
    pending = table.missing(export) if files is None else files
    if pending:
        rows = export.where(is_one_of("sheet_file", pending))
        table.replace(rows.select("customer_id", *CUSTOMER_ATTRIBUTES, *EXPORT_ORDER))
    return table.rows()


def current_customers(rows: DataFrame) -> DataFrame:
    """One row per customer id, from its latest export."""
    return latest_customers(rows).select(
        F.col("customer_id").alias("CustomerID"),
        F.col("customer_name").alias("CustomerName"),
        F.col("country").alias("Country"),
        F.col("segment").alias("Segment"),
        "exported_at",
    )


def _same_attributes(a: str, b: str):
    same = F.lit(True)
    for c in CUSTOMER_ATTRIBUTES:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def customer_versions(rows: DataFrame) -> DataFrame:
    """Validity intervals: a row opens a version unless its attributes repeat the previous row's.

    ``version`` counts a customer's versions from 1.
    """
    keyed = rows.where(F.col("customer_id").isNotNull())
    in_customer = Window.partitionBy("customer_id").orderBy(*EXPORT_ORDER)
    attrs = F.struct(*CUSTOMER_ATTRIBUTES)
    flagged = keyed.withColumn("_attrs", attrs).withColumn("_prev", F.lag("_attrs").over(in_customer))
    starts = flagged.where(F.col("_prev").isNull() | ~_same_attributes("_attrs", "_prev"))
    following = F.lead("exported_at").over(in_customer)
    return starts.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("customer_name").alias("CustomerName"),
        F.col("country").alias("Country"),
        F.col("segment").alias("Segment"),
        F.col("exported_at").alias("valid_from"),
        following.alias("valid_to"),
        F.lead(F.lit(1)).over(in_customer).isNull().alias("is_current"),
        F.row_number().over(in_customer).alias("version"),
    )


def profit_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Profit totals by customer and product id, one partition for each load month."""
    return PartitionedTable(spark, location, MONTH_TOTALS, "load_month")


def merge_profit_days(
    table: PartitionedTable, inputs: Inputs, days: list | None = None, months_at_once: int = 12
) -> DataFrame:
    """Store the totals of new and changed load days, and return the aggregate of all stored days.

    A day has changed if its number of order rows or its newest load time has,
    as when more files arrive on it.  Its month is computed again from all the
    month's rows, so ``inputs`` must hold them all.  Days named in ``days`` are
    computed again instead, such as after rows were corrected in place.  Months
    are stored in order, ``months_at_once`` with each write, so a run that stops
    leaves the earliest ones, and the next run goes on from there.

    Totals are kept by id and meet the customers and products of ``inputs`` when
    they are read, so a new export changes the aggregate of all months as if it
    were computed anew.  A group whose every profit is null has a null total.
    """
    orders = inputs.order_records.withColumn("load_day", utc_day("loaded_at")).withColumn(
        "load_month", month_start("load_day")
    )
    if days is None:
        found = _day_sources(orders).drop("load_month")
        stored = table.rows().where(F.col("source_rows").isNotNull()).select(found.columns)
        days = [row.load_day for row in found.subtract(stored).collect()]
    months = sorted({day and day.replace(day=1) for day in days}, key=lambda month: (month is None, month))
    for first in range(0, len(months), months_at_once):
        part = months[first : first + months_at_once]
        new = orders.where(is_one_of("load_month", part))
        if None not in part:
            # Lets the scan skip other files; a day's slack covers any session time zone.
            new = new.where(F.col("loaded_at").between(part[0] - dt.timedelta(days=1), part[-1] + dt.timedelta(days=32)))
        totals = id_totals(raw_orders(new, keep=["load_month"]), "load_month")
        table.replace(totals.unionByName(_day_sources(new), allowMissingColumns=True))
    totals = table.rows().where(F.col("source_rows").isNull())
    totals = totals.groupBy("Year", "customer_id", "product_id").agg(
        F.sum("Profit").alias("Profit"), F.sum("Lines").alias("Lines")
    )
    lines = summarized_lines(totals, enriched_customers(inputs.customer_sheet), enriched_products(inputs.product_list))
    return lines.groupBy(*AGGREGATE_KEYS).agg(F.sum("Profit").cast("decimal(38,2)").alias("TotalProfit"))


def _day_sources(orders: DataFrame) -> DataFrame:
    """How many order rows each load day has, and when the newest was loaded."""
    return orders.groupBy("load_month", "load_day").agg(
        F.count("*").alias("source_rows"), F.max("loaded_at").alias("newest_load")
    )


def order_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return order_dedup(read_table(spark, base, ORDER_RECORDS))


def customer_upsert_job(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Merge new customer workbooks into the table at ``location`` (default: a new one); the latest row of each."""
    table = customer_table(spark, location or fresh_location(spark, "customers"))
    return current_customers(merge_customer_files(table, read_table(spark, base, CUSTOMER_SHEET)))


def customer_history_job(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Merge new customer workbooks as above; every version of each customer."""
    table = customer_table(spark, location or fresh_location(spark, "customers"))
    return customer_versions(merge_customer_files(table, read_table(spark, base, CUSTOMER_SHEET))).drop("version")


def profit_aggregate_merge_job(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Merge new and changed load days into the table at ``location`` (default: a new one); the profit aggregate."""
    table = profit_table(spark, location or fresh_location(spark, "profit-aggregate"))
    return merge_profit_days(table, Inputs.load(spark, base)).withColumn("TotalProfit", as_double("TotalProfit"))


# Reference SQL (DuckDB).
ORDER_DEDUP_SQL = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity, price, discount,
       profit, source_file, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at, source_file) AS rn FROM order_records)
WHERE rn = 1
"""

CUSTOMER_UPSERT_SQL = """
SELECT customer_id AS CustomerID, customer_name AS CustomerName, country AS Country, segment AS Segment,
       exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY exported_at DESC, sheet_file DESC, sheet_row DESC) AS rn
      FROM customer_sheet WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

CUSTOMER_HISTORY_SQL = """
WITH r AS (
  SELECT *, lag(customer_name) OVER w AS pn, lag(country) OVER w AS pc, lag(segment) OVER w AS ps,
         row_number() OVER w AS rn
  FROM customer_sheet WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at, sheet_file, sheet_row)
), v AS (
  SELECT * FROM r
  WHERE rn = 1 OR customer_name IS DISTINCT FROM pn OR country IS DISTINCT FROM pc OR segment IS DISTINCT FROM ps
)
SELECT customer_id AS CustomerID, customer_name AS CustomerName, country AS Country, segment AS Segment,
       exported_at AS valid_from,
       lead(exported_at) OVER w AS valid_to,
       lead(exported_at) OVER w IS NULL AND lead(rn) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at, sheet_file, sheet_row)
"""

PROFIT_AGGREGATE_MERGE_SQL = LAYERS_SQL + """
SELECT Year, Category, SubCategory, CustomerName, CAST(TotalProfit AS DOUBLE) AS TotalProfit
FROM profit_aggregate
"""
