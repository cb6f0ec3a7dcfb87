"""Profit broken down by shipping, geography, time and product hierarchy.

All of these read the wide order lines (enriched lines plus the raw order's
ship mode, dates, quantity, price and discount and the customer's segment).
Each is one grouped aggregation with map-side partial aggregation; windows
only run over already-aggregated rows grouped by a low-cardinality key
(category, year, month), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum, money, month_start
from marginkit.operators.ordering import measure_order
from marginkit.plans.layers import LAYERS_SQL, load_order_lines, with_year

# Exact sums of amounts with up to six decimals (line prices, raw profits).
AMOUNT = "decimal(30,6)"


def _amount_sum(col: str):
    """Sum of amounts as a double: exact, except for amounts too large for ``AMOUNT``."""
    exact = F.col(col).try_cast(AMOUNT)
    large = F.sum(F.when(exact.isNull(), F.col(col)))
    return F.coalesce(as_double(F.sum(exact)) + large, as_double(F.sum(exact)), large)


def _with_void_line(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Lines, marked in ``_line``, and one unmarked row of nulls.

    Grouping sets have no total row when there are no rows; the void line gives
    them one, and ``_line`` keeps it out of every count.
    """
    marked = lines.select(*columns, F.lit(1).alias("_line"))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in marked.schema]
    return marked.unionByName(lines.sparkSession.range(1).select(nulls))


def _count() -> F.Column:
    return F.count(F.lit(1))


def _ratio(num, den):
    """num / den as double; null when either is null or den is 0."""
    return F.when(den != 0, as_double(num) / as_double(den))


def profit_by_ship_mode(lines: DataFrame) -> DataFrame:
    out = lines.groupBy(F.col("ShipMode")).agg(_count().alias("lines"), exact_sum("Profit").alias("Profit"))
    return out.orderBy(*measure_order("Profit", ["ShipMode"])).withColumn("Profit", as_double("Profit"))


def profit_by_country_segment(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Country", "Segment").agg(
        _count().alias("lines"),
        F.countDistinct("CustomerID").alias("customers"),
        as_double(exact_sum("Profit")).alias("Profit"),
    )


def sales_margin_by_category(lines: DataFrame) -> DataFrame:
    out = with_year(lines).groupBy("Year", "Category").agg(
        _amount_sum("Price").alias("sales"),
        F.sum(F.col("Quantity").cast("bigint")).alias("units"),
        exact_sum("Profit").alias("Profit"),
    )
    return out.select(
        "Year",
        "Category",
        as_double("sales").alias("sales"),
        "units",
        as_double("Profit").alias("Profit"),
        _ratio(F.col("Profit"), F.col("sales")).alias("margin"),
    )


def discount_band_profit(lines: DataFrame) -> DataFrame:
    out = lines.groupBy("Discount").agg(
        _count().alias("lines"),
        _amount_sum("Price").alias("sales"),
        exact_sum("Profit").alias("Profit"),
        F.count(F.when(F.col("Profit") < 0, True)).alias("_loss"),
        F.count("Profit").alias("_known"),
    )
    return out.select(
        "Discount",
        "lines",
        as_double("sales").alias("sales"),
        as_double("Profit").alias("Profit"),
        _ratio(F.col("_loss"), F.col("_known")).alias("loss_share"),
    )


def profit_by_year_category(lines: DataFrame) -> DataFrame:
    """Exact profit per (Year, Category), unordered and still decimal."""
    return with_year(lines).groupBy("Year", "Category").agg(exact_sum("Profit").alias("Profit"))


def yearly_profit_growth(by_year_category: DataFrame) -> DataFrame:
    """Change against the same category's previous year (null-safe category match)."""
    w = Window.partitionBy("Category").orderBy("Year")
    rows = by_year_category.where(F.col("Year").isNotNull())
    prev = F.when(F.lag("Year").over(w) == F.col("Year") - 1, F.lag("Profit").over(w))
    out = rows.withColumn("prev_profit", prev).withColumn("change", F.col("Profit") - F.col("prev_profit"))
    return out.select(
        "Category",
        "Year",
        as_double("Profit").alias("Profit"),
        as_double("prev_profit").alias("prev_profit"),
        as_double("change").alias("change"),
        _ratio(F.col("change"), F.abs(F.col("prev_profit"))).alias("growth"),
    )


def monthly_profit_by_category(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("OrderDate").isNotNull())
    return dated.groupBy(month_start("OrderDate").alias("month"), "Category").agg(
        _count().alias("lines"), as_double(exact_sum("Profit")).alias("Profit")
    )


def cumulative_profit_by_month(lines: DataFrame) -> DataFrame:
    """Monthly profit and its running total; the window spans months, not lines."""
    dated = lines.where(F.col("OrderDate").isNotNull())
    monthly = dated.groupBy(month_start("OrderDate").alias("month")).agg(exact_sum("Profit").alias("Profit"))
    running = F.sum("Profit").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(
        "month", as_double("Profit").alias("Profit"), as_double(running).alias("running_profit")
    )


def profit_rollup_year_category(lines: DataFrame) -> DataFrame:
    levels = F.when(F.grouping_id() == 0, "year_category").when(F.grouping_id() == 1, "year").otherwise("total")
    out = (
        _with_void_line(with_year(lines), ["Year", "Category", "Profit"])
        .rollup("Year", "Category")
        .agg(exact_sum("Profit").alias("Profit"), levels.alias("level"), F.count("_line").alias("lines"))
        .where("lines > 0 or level = 'total'")
    )
    return out.select("level", "Year", "Category", as_double("Profit").alias("Profit"))


def profit_cube_segment_ship_mode(lines: DataFrame) -> DataFrame:
    gid = F.grouping_id()
    levels = (
        F.when(gid == 0, "segment_mode")
        .when(gid == 1, "segment")
        .when(gid == 2, "mode")
        .otherwise("total")
    )
    out = (
        _with_void_line(lines, ["Segment", "ShipMode", "Profit"])
        .cube("Segment", "ShipMode")
        .agg(F.count("_line").alias("lines"), exact_sum("Profit").alias("Profit"), levels.alias("level"))
        .where("lines > 0 or level = 'total'")
    )
    return out.select("level", "Segment", "ShipMode", "lines", as_double("Profit").alias("Profit"))


# Ship modes that get their own pivot column, with the column names they get.
PIVOT_SHIP_MODES = {
    "Standard": "Standard",
    "Second Class": "Second_Class",
    "Express": "Express",
    "Same Day": "Same_Day",
}


def profit_pivot_category_ship_mode(lines: DataFrame) -> DataFrame:
    """One pass of conditional sums: a column per known mode, the rest, and the total."""
    amount = money("Profit")
    known = F.col("ShipMode").isin(list(PIVOT_SHIP_MODES))
    sums = [
        F.sum(F.when(F.col("ShipMode") == mode, amount)).alias(name) for mode, name in PIVOT_SHIP_MODES.items()
    ]
    sums.append(F.sum(F.when(F.col("ShipMode").isNull() | ~known, amount)).alias("other_modes"))
    sums.append(F.sum(amount).alias("total"))
    out = lines.groupBy("Category").agg(*sums)
    money_cols = list(PIVOT_SHIP_MODES.values()) + ["other_modes", "total"]
    return out.select("Category", *[as_double(c).alias(c) for c in money_cols])


def subcategory_profit_share(lines: DataFrame) -> DataFrame:
    pairs = lines.groupBy("Category", "SubCategory").agg(exact_sum("Profit").alias("Profit"))
    in_category = Window.partitionBy("Category")
    ranked = pairs.withColumn("category_profit", F.sum("Profit").over(in_category)).withColumn(
        "rank", F.dense_rank().over(in_category.orderBy(F.desc_nulls_last("Profit")))
    )
    return ranked.select(
        "Category",
        "SubCategory",
        as_double("Profit").alias("Profit"),
        as_double("category_profit").alias("category_profit"),
        _ratio(F.col("Profit"), F.col("category_profit")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def country_profit_share(lines: DataFrame) -> DataFrame:
    pairs = with_year(lines).groupBy("Year", "Country").agg(exact_sum("Profit").alias("Profit"))
    in_year = Window.partitionBy("Year")
    ranked = pairs.withColumn("year_profit", F.sum("Profit").over(in_year)).withColumn(
        "rank", F.dense_rank().over(in_year.orderBy(F.desc_nulls_last("Profit")))
    )
    return ranked.select(
        "Year",
        "Country",
        as_double("Profit").alias("Profit"),
        as_double("year_profit").alias("year_profit"),
        _ratio(F.col("Profit"), F.col("year_profit")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def order_profit_summary(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID")
        .agg(
            F.min("OrderDate").alias("OrderDate"),
            F.countDistinct("CustomerID").alias("customers"),
            _count().alias("lines"),
            F.countDistinct("ProductID").alias("products"),
            as_double(exact_sum("Profit")).alias("Profit"),
        )
    )


def monthly_profit_by_category_job(spark, base):
    return monthly_profit_by_category(load_order_lines(spark, base))


def profit_by_ship_mode_job(spark, base):
    return profit_by_ship_mode(load_order_lines(spark, base))


def profit_by_country_segment_job(spark, base):
    return profit_by_country_segment(load_order_lines(spark, base))


def sales_margin_by_category_job(spark, base):
    return sales_margin_by_category(load_order_lines(spark, base))


def discount_band_profit_job(spark, base):
    return discount_band_profit(load_order_lines(spark, base))


def yearly_profit_growth_job(spark, base):
    return yearly_profit_growth(profit_by_year_category(load_order_lines(spark, base)))


def cumulative_profit_by_month_job(spark, base):
    return cumulative_profit_by_month(load_order_lines(spark, base))


def profit_rollup_year_category_job(spark, base):
    return profit_rollup_year_category(load_order_lines(spark, base))


def profit_cube_segment_ship_mode_job(spark, base):
    return profit_cube_segment_ship_mode(load_order_lines(spark, base))


def profit_pivot_category_ship_mode_job(spark, base):
    return profit_pivot_category_ship_mode(load_order_lines(spark, base))


def subcategory_profit_share_job(spark, base):
    return subcategory_profit_share(load_order_lines(spark, base))


def country_profit_share_job(spark, base):
    return country_profit_share(load_order_lines(spark, base))


def order_profit_summary_job(spark, base):
    return order_profit_summary(load_order_lines(spark, base))


# Reference SQL (DuckDB) for the breakdowns.
PROFIT_BY_SHIP_MODE_SQL = LAYERS_SQL + """
SELECT ShipMode, count(*) AS lines, CAST(sum(Money) AS DOUBLE) AS Profit
FROM wide_lines GROUP BY ShipMode
ORDER BY sum(Money) DESC NULLS LAST, ShipMode ASC NULLS LAST
"""

PROFIT_BY_COUNTRY_SEGMENT_SQL = LAYERS_SQL + """
SELECT Country, Segment, count(*) AS lines, count(DISTINCT CustomerID) AS customers,
       CAST(sum(Money) AS DOUBLE) AS Profit
FROM wide_lines GROUP BY Country, Segment
"""

SALES_MARGIN_BY_CATEGORY_SQL = LAYERS_SQL + """
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, Category,
       CAST(sum(CAST(Price AS DECIMAL(30,6))) AS DOUBLE) AS sales,
       CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(Money) AS DOUBLE) AS Profit,
       CASE WHEN sum(CAST(Price AS DECIMAL(30,6))) <> 0
            THEN CAST(sum(Money) AS DOUBLE) / CAST(sum(CAST(Price AS DECIMAL(30,6))) AS DOUBLE) END AS margin
FROM wide_lines GROUP BY ALL
"""

DISCOUNT_BAND_PROFIT_SQL = LAYERS_SQL + """
SELECT Discount, count(*) AS lines,
       CAST(sum(CAST(Price AS DECIMAL(30,6))) AS DOUBLE) AS sales,
       CAST(sum(Money) AS DOUBLE) AS Profit,
       CASE WHEN count(Money) > 0
            THEN CAST(count(*) FILTER (WHERE Money < 0) AS DOUBLE) / count(Money) END AS loss_share
FROM wide_lines GROUP BY Discount
"""

_YEAR_CATEGORY_SQL = """
, yc AS (
  SELECT CAST(year(OrderDate) AS INTEGER) AS Year, Category, sum(Money) AS Profit
  FROM wide_lines GROUP BY ALL
)
"""

YEARLY_PROFIT_GROWTH_SQL = LAYERS_SQL + _YEAR_CATEGORY_SQL + """
SELECT a.Category, a.Year, CAST(a.Profit AS DOUBLE) AS Profit, CAST(b.Profit AS DOUBLE) AS prev_profit,
       CAST(a.Profit - b.Profit AS DOUBLE) AS change,
       CASE WHEN b.Profit <> 0 THEN CAST(a.Profit - b.Profit AS DOUBLE) / abs(CAST(b.Profit AS DOUBLE)) END AS growth
FROM yc a LEFT JOIN yc b
  ON a.Category IS NOT DISTINCT FROM b.Category AND b.Year = a.Year - 1
WHERE a.Year IS NOT NULL
"""

MONTHLY_PROFIT_BY_CATEGORY_SQL = LAYERS_SQL + """
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month, Category, count(*) AS lines,
       CAST(sum(Money) AS DOUBLE) AS Profit
FROM wide_lines WHERE OrderDate IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_PROFIT_BY_MONTH_SQL = LAYERS_SQL + """
SELECT month, CAST(Profit AS DOUBLE) AS Profit,
       CAST(sum(Profit) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_profit
FROM (SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month, sum(Money) AS Profit
      FROM wide_lines WHERE OrderDate IS NOT NULL GROUP BY 1)
"""

PROFIT_ROLLUP_YEAR_CATEGORY_SQL = LAYERS_SQL + """
SELECT CASE grouping(Year, Category) WHEN 0 THEN 'year_category' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       Year, Category, CAST(sum(Money) AS DOUBLE) AS Profit
FROM (SELECT CAST(year(OrderDate) AS INTEGER) AS Year, Category, Money FROM wide_lines)
GROUP BY ROLLUP (Year, Category)
"""

PROFIT_CUBE_SEGMENT_SHIP_MODE_SQL = LAYERS_SQL + """
SELECT CASE grouping(Segment, ShipMode) WHEN 0 THEN 'segment_mode' WHEN 1 THEN 'segment'
            WHEN 2 THEN 'mode' ELSE 'total' END AS level,
       Segment, ShipMode, count(*) AS lines, CAST(sum(Money) AS DOUBLE) AS Profit
FROM wide_lines GROUP BY CUBE (Segment, ShipMode)
"""

PROFIT_PIVOT_CATEGORY_SHIP_MODE_SQL = LAYERS_SQL + """
SELECT Category,
  CAST(sum(Money) FILTER (WHERE ShipMode = 'Standard') AS DOUBLE) AS Standard,
  CAST(sum(Money) FILTER (WHERE ShipMode = 'Second Class') AS DOUBLE) AS Second_Class,
  CAST(sum(Money) FILTER (WHERE ShipMode = 'Express') AS DOUBLE) AS Express,
  CAST(sum(Money) FILTER (WHERE ShipMode = 'Same Day') AS DOUBLE) AS Same_Day,
  CAST(sum(Money) FILTER (WHERE ShipMode IS NULL
       OR ShipMode NOT IN ('Standard', 'Second Class', 'Express', 'Same Day')) AS DOUBLE) AS other_modes,
  CAST(sum(Money) AS DOUBLE) AS total
FROM wide_lines GROUP BY Category
"""

SUBCATEGORY_PROFIT_SHARE_SQL = LAYERS_SQL + """
SELECT Category, SubCategory, CAST(Profit AS DOUBLE) AS Profit, CAST(cp AS DOUBLE) AS category_profit,
       CASE WHEN cp <> 0 THEN CAST(Profit AS DOUBLE) / CAST(cp AS DOUBLE) END AS share,
       CAST(dense_rank() OVER (PARTITION BY Category ORDER BY Profit DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT Category, SubCategory, sum(Money) AS Profit,
             sum(sum(Money)) OVER (PARTITION BY Category) AS cp
      FROM wide_lines GROUP BY Category, SubCategory)
"""

COUNTRY_PROFIT_SHARE_SQL = LAYERS_SQL + """
SELECT Year, Country, CAST(Profit AS DOUBLE) AS Profit, CAST(yp AS DOUBLE) AS year_profit,
       CASE WHEN yp <> 0 THEN CAST(Profit AS DOUBLE) / CAST(yp AS DOUBLE) END AS share,
       CAST(dense_rank() OVER (PARTITION BY Year ORDER BY Profit DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT CAST(year(OrderDate) AS INTEGER) AS Year, Country, sum(Money) AS Profit,
             sum(sum(Money)) OVER (PARTITION BY CAST(year(OrderDate) AS INTEGER)) AS yp
      FROM wide_lines GROUP BY 1, 2)
"""

ORDER_PROFIT_SUMMARY_SQL = LAYERS_SQL + """
SELECT OrderID, min(OrderDate) AS OrderDate, count(DISTINCT CustomerID) AS customers, count(*) AS lines,
       count(DISTINCT ProductID) AS products, CAST(sum(Money) AS DOUBLE) AS Profit
FROM wide_lines WHERE OrderID IS NOT NULL GROUP BY OrderID
"""
