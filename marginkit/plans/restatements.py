"""Why reported profit is what it is: errors in it, later changes to it, and what moved it.

Order rows are summed per year and id, or per month, before they are compared,
so no step depends on how many rows one customer or product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum, money, month_start, round_cents, utc_day
from marginkit.operators.joins import join_dimensions
from marginkit.plans.layers import LAYERS_SQL, load_order_lines, raw_orders, with_year
from marginkit.plans.maintenance import order_dedup
from marginkit.sources.tables import Inputs


def _rows_by_key(dimension: DataFrame, key: str) -> DataFrame:
    return dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"own_{key}")).agg(
        F.count(F.lit(1)).alias(f"n_{key}")
    )


def profit_correction_by_year(inputs: Inputs) -> DataFrame:
    """How far each order year's reported profit is off, by cause.

    ``reported`` is what the reports show.  Without ``repeated_deliveries`` and
    ``repeated_keys`` (dimension keys with several rows), and with the
    ``unmatched`` lines that the joins drop, it is ``corrected``.
    """

    def summed(rows: DataFrame, once: bool) -> DataFrame:
        year = F.year("order_date").alias("Year")
        profit = exact_sum(round_cents("profit")).alias("profit")
        return raw_orders(rows).groupBy(year, "customer_id", "product_id").agg(profit).withColumn("once", F.lit(once))

    totals = summed(inputs.order_records, False).unionByName(summed(order_dedup(inputs.order_records), True))
    counted = join_dimensions(
        totals,
        [
            ("customer_id", _rows_by_key(inputs.customer_sheet, "customer_id"), "own_customer_id"),
            ("product_id", _rows_by_key(inputs.product_list, "product_id"), "own_product_id"),
        ],
        how="left",
    ).withColumn("copies", F.coalesce(F.col("n_customer_id") * F.col("n_product_id"), F.lit(0)))
    profit, copies = F.col("profit"), F.col("copies")

    def total(amount, where) -> F.Column:
        return F.coalesce(F.sum(F.when(where, amount)), F.lit(0))

    return (
        counted.groupBy("Year")
        .agg(
            total(profit * copies, ~F.col("once")).alias("reported"),
            total(profit * copies, F.col("once")).alias("reported_once"),
            total(profit * (copies - 1), F.col("once") & (copies > 1)).alias("repeated_keys"),
            total(profit, F.col("once") & (copies == 0)).alias("unmatched"),
            total(profit, F.col("once")).alias("corrected"),
        )
        .select(
            "Year",
            as_double("reported").alias("reported"),
            as_double(F.col("reported") - F.col("reported_once")).alias("repeated_deliveries"),
            *[as_double(c).alias(c) for c in ("repeated_keys", "unmatched", "corrected")],
        )
    )


def profit_report_history(inputs: Inputs) -> DataFrame:
    """Each order year's profit as reported at the end of every month that changed it.

    A line enters the report when both its order row is loaded and its customer
    row exported.  ``by_orders`` is the profit that entered with order rows,
    ``by_customers`` what entered with customer rows.
    """
    customers = inputs.customer_sheet.select(F.col("customer_id").alias("CustomerID"), "exported_at")
    products = inputs.product_list.select(F.col("product_id").alias("ProductID"))
    lines = join_dimensions(
        raw_orders(inputs.order_records, keep=["loaded_at"]),
        [("customer_id", customers, "CustomerID"), ("product_id", products, "ProductID")],
    )
    with_order = F.coalesce(F.col("loaded_at") >= F.col("exported_at"), F.lit(True))
    cents = money(round_cents("profit"))
    monthly = lines.groupBy(
        F.year("order_date").alias("Year"),
        month_start(utc_day(F.greatest("loaded_at", "exported_at"))).alias("as_of_month"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(with_order, cents)).alias("by_orders"),
        F.sum(F.when(~with_order, cents)).alias("by_customers"),
        F.sum(cents).alias("entered"),
    )
    until_then = Window.partitionBy("Year").orderBy("as_of_month")
    return monthly.select(
        "Year",
        "as_of_month",
        "lines",
        *[as_double(F.coalesce(c, F.lit(0))).alias(c) for c in ("by_orders", "by_customers")],
        as_double(F.sum("entered").over(until_then)).alias("Profit"),
    )


def profit_change_drivers(lines: DataFrame) -> DataFrame:
    """Each category's profit change against the year before, by what drove it.

    Products sold in both years contribute by units sold (``volume``) and by
    profit per unit (``unit_profit``), the others as ``gained`` or ``lost``.
    """
    yearly = (
        with_year(lines)
        .where("Year is not null")
        .groupBy("Category", "Year", "ProductID")
        .agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"), exact_sum("Profit").alias("profit"))
        .withColumn("profit", F.coalesce("profit", F.lit(0)))
    )
    # Every total counts once in its own year and once as the next year's past.
    sides = F.array(
        F.struct(F.col("Year").alias("Year"), F.lit(True).alias("now")),
        F.struct((F.col("Year") + 1).alias("Year"), F.lit(False).alias("now")),
    )
    now, units, profit = F.col("now"), F.col("units"), F.col("profit")
    products = yearly.select("Category", "ProductID", "units", "profit", F.inline(sides))
    both = products.groupBy("Category", "Year", "ProductID").agg(
        F.max(now).alias("is_now"),
        F.max(~now).alias("was_before"),
        *[
            F.coalesce(F.sum(F.when(side, c)), F.lit(0)).alias(name)
            for name, side, c in [("u0", ~now, units), ("u1", now, units), ("p0", ~now, profit), ("p1", now, profit)]
        ],
    )
    u0, u1, p0, p1 = F.col("u0"), F.col("u1"), as_double("p0"), as_double("p1")
    stayed = (u0 > 0) & (u1 > 0)
    drivers = {
        "volume": F.when(stayed, (u1 - u0) * p0 / u0),
        "unit_profit": F.when(stayed, p1 - u1 * p0 / u0),
        "gained": F.when(~stayed, p1),
        "lost": F.when(~stayed, -p0),
    }
    return (
        both.groupBy("Category", "Year")
        .agg(
            F.max("is_now").alias("is_now"),
            F.max("was_before").alias("was_before"),
            as_double(F.sum(F.col("p1") - F.col("p0"))).alias("change"),
            *[F.coalesce(F.sum(amount), F.lit(0.0)).alias(name) for name, amount in drivers.items()],
        )
        .where("is_now and was_before")
        .drop("is_now", "was_before")
    )


def profit_correction_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return profit_correction_by_year(Inputs.load(spark, base))


def profit_report_history_job(spark: SparkSession, base: str) -> DataFrame:
    return profit_report_history(Inputs.load(spark, base))


def profit_change_drivers_job(spark: SparkSession, base: str) -> DataFrame:
    return profit_change_drivers(load_order_lines(spark, base))


# Reference SQL (DuckDB).
_CENTS = "CAST(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))"

PROFIT_CORRECTION_BY_YEAR_SQL = LAYERS_SQL + f"""
, lines AS (
  SELECT CAST(year(order_date) AS INTEGER) AS Year, coalesce({_CENTS}, 0) AS p,
         (SELECT count(*) FROM customer_sheet c WHERE c.customer_id = o.customer_id)
         * (SELECT count(*) FROM product_list l WHERE l.product_id = o.product_id) AS m,
         row_number() OVER (PARTITION BY row_id ORDER BY loaded_at, source_file) = 1 AS kept
  FROM raw_orders o
)
SELECT Year,
       CAST(sum(p * m) AS DOUBLE) AS reported,
       CAST(coalesce(sum(p * m) FILTER (NOT kept), 0) AS DOUBLE) AS repeated_deliveries,
       CAST(coalesce(sum(p * (m - 1)) FILTER (kept AND m > 1), 0) AS DOUBLE) AS repeated_keys,
       CAST(coalesce(sum(p) FILTER (kept AND m = 0), 0) AS DOUBLE) AS unmatched,
       CAST(coalesce(sum(p) FILTER (kept), 0) AS DOUBLE) AS corrected
FROM lines GROUP BY Year
"""

PROFIT_REPORT_HISTORY_SQL = LAYERS_SQL + f"""
, lines AS (
  SELECT CAST(year(order_date) AS INTEGER) AS Year, {_CENTS} AS p, loaded_at >= exported_at AS with_order,
         CAST(date_trunc('month', greatest(loaded_at, exported_at) AT TIME ZONE 'UTC') AS DATE) AS as_of_month
  FROM raw_orders o JOIN customer_sheet c ON o.customer_id = c.customer_id
  JOIN product_list l ON o.product_id = l.product_id
), monthly AS (
  SELECT Year, as_of_month, count(*) AS lines, sum(p) FILTER (with_order) AS by_orders,
         sum(p) FILTER (NOT with_order) AS by_customers, sum(p) AS entered
  FROM lines GROUP BY ALL
)
SELECT Year, as_of_month, lines, CAST(coalesce(by_orders, 0) AS DOUBLE) AS by_orders,
       CAST(coalesce(by_customers, 0) AS DOUBLE) AS by_customers,
       CAST(sum(entered) OVER (PARTITION BY Year ORDER BY as_of_month) AS DOUBLE) AS Profit
FROM monthly
"""

PROFIT_CHANGE_DRIVERS_SQL = LAYERS_SQL + """
, yearly AS (
  SELECT Category, CAST(year(OrderDate) AS INTEGER) AS Year, ProductID,
         coalesce(sum(Quantity), 0) AS u, coalesce(sum(Money), 0) AS p
  FROM wide_lines WHERE OrderDate IS NOT NULL GROUP BY ALL
), periods AS (
  SELECT DISTINCT a.Category, a.Year FROM yearly a JOIN yearly b
  ON a.Category IS NOT DISTINCT FROM b.Category AND a.Year = b.Year + 1
), products AS (
  SELECT t.Category, t.Year, ProductID,
         coalesce(sum(u) FILTER (y.Year < t.Year), 0) AS u0, coalesce(sum(u) FILTER (y.Year = t.Year), 0) AS u1,
         coalesce(sum(p) FILTER (y.Year < t.Year), 0) AS p0, coalesce(sum(p) FILTER (y.Year = t.Year), 0) AS p1
  FROM periods t JOIN yearly y ON t.Category IS NOT DISTINCT FROM y.Category AND y.Year IN (t.Year, t.Year - 1)
  GROUP BY ALL
)
SELECT Category, Year, CAST(sum(p1 - p0) AS DOUBLE) AS change,
       coalesce(sum((u1 - u0) * CAST(p0 AS DOUBLE) / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS volume,
       coalesce(sum(CAST(p1 AS DOUBLE) - u1 * CAST(p0 AS DOUBLE) / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS unit_profit,
       coalesce(sum(CAST(p1 AS DOUBLE)) FILTER (NOT (u0 > 0 AND u1 > 0)), 0) AS gained,
       coalesce(sum(-CAST(p0 AS DOUBLE)) FILTER (NOT (u0 > 0 AND u1 > 0)), 0) AS lost
FROM products GROUP BY Category, Year
"""
