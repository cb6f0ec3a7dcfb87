"""Customer analytics: activity spans, cohorts, repeat buying, RFM and spells.

Customers are keyed by CustomerID.  One wholesale customer can hold a large
share of all lines, so every per-customer figure is a grouped aggregation
(partial aggregation runs map-side, before the shuffle) and every window runs
over per-customer days or months, never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum, month_start
from marginkit.operators.ordering import measure_order, top_k_per_group, with_rank
from marginkit.plans.layers import LAYERS_SQL, load_order_lines, with_year
from marginkit.plans.reports import report
from marginkit.session import storage_root
from marginkit.sources.tables import CUSTOMER_SHEET, read_table


def _count():
    return F.count(F.lit(1))


def distinct_customers_per_year(lines: DataFrame) -> DataFrame:
    return with_year(lines).groupBy("Year").agg(
        F.countDistinct("CustomerID").alias("customers"), F.countDistinct("CustomerName").alias("names")
    )


def customer_first_last_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("CustomerID").agg(
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
        F.countDistinct("OrderID").alias("orders"),
        _count().alias("lines"),
        as_double(exact_sum("Profit")).alias("Profit"),
    )


def _month_index(day):
    return F.year(day) * 12 + F.month(day)


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each monthly cohort active k months after its first purchase."""
    active = (
        lines.where(F.col("OrderDate").isNotNull())
        .select("CustomerID", month_start("OrderDate").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    activity = (
        active.join(cohorts, "CustomerID")
        .withColumn("months_since", (_month_index("month") - _month_index("cohort_month")).cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(_count().alias("active"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    per_customer = (
        with_year(lines.where(F.col("OrderDate").isNotNull() & F.col("OrderID").isNotNull()))
        .groupBy("Year", "CustomerID")
        .agg(F.countDistinct("OrderID").alias("orders"))
    )
    return per_customer.groupBy("Year").agg(
        _count().alias("customers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_customers"),
    ).withColumn("rate", F.col("repeat_customers") / F.col("customers"))


def _with_count_ahead(df: DataFrame, column: str, descending: bool, name: str) -> DataFrame:
    """Add 1 + the number of rows whose ``column`` comes strictly before in the order.

    Counts come from a histogram of the column's distinct values: recency has
    at most one value per calendar day and order counts at most about
    sqrt(2 * orders) distinct values, so the running sum over the histogram is
    small however many customers there are.
    """
    hist = df.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    order = F.desc(column) if descending else F.asc(column)
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = hist.select(column, (F.coalesce(F.sum("_c").over(before), F.lit(0)) + 1).alias(name))
    return df.join(ahead, column)


def _score(rank_col: str, population: str):
    """1 + floor(5 * (customers strictly ahead) / N)."""
    return (F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.col(population)) + 1).cast("int")


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores, ties sharing a score.

    Counts of customers ahead come from histograms for recency and frequency
    and from a range-partitioned global rank for monetary (no single-task
    window over all customers).
    """
    dated = lines.where(F.col("OrderDate").isNotNull())
    per_customer = dated.groupBy("CustomerID").agg(
        F.max("OrderDate").alias("_last"),
        F.countDistinct("OrderID").alias("frequency"),
        exact_sum("Profit").alias("_monetary"),
    )
    # Every score reads the per-customer table; store it once instead of
    # recomputing the scan, joins and aggregation for each of them.
    storage_root(lines.sparkSession)
    per_customer = per_customer.checkpoint()
    stats = per_customer.agg(F.max("_last"), _count(), F.count("_monetary")).first()
    scored = per_customer.select(
        "*",
        F.lit(stats[1]).cast("long").alias("_n"),
        F.lit(stats[2]).cast("long").alias("_n_m"),
        F.datediff(F.lit(stats[0]).cast("date"), "_last").alias("recency_days"),
    )
    scored = _with_count_ahead(scored, "recency_days", True, "_r_rank")
    scored = _with_count_ahead(scored, "frequency", False, "_f_rank")
    known = scored.where(F.col("_monetary").isNotNull())
    unknown = scored.where(F.col("_monetary").isNull()).withColumn("_m_rank", F.lit(None).cast("bigint"))
    scored = with_rank(known, F.asc("_monetary"), "_m_rank").unionByName(unknown)
    return scored.select(
        "CustomerID",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        as_double("_monetary").alias("monetary"),
        _score("_r_rank", "_n").alias("r_score"),
        _score("_f_rank", "_n").alias("f_score"),
        _score("_m_rank", "_n_m").alias("m_score"),
    )


def customer_buying_sessions(lines: DataFrame, gap_days: int = 30) -> DataFrame:
    """Buying spells: a new spell starts after more than ``gap_days`` without an order.

    Spells are found on each customer's distinct order days (bounded by the
    calendar, however many lines a customer has), then lines are joined back.
    """
    dated = lines.where(F.col("OrderDate").isNotNull())
    days = dated.select("CustomerID", F.col("OrderDate").alias("day")).distinct()
    w = Window.partitionBy("CustomerID").orderBy("day")
    gap = F.datediff(F.col("day"), F.lag("day").over(w))
    starts = days.withColumn("_new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    spells = starts.withColumn(
        "spell_start",
        F.max(F.when(F.col("_new") == 1, F.col("day"))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    ).select("CustomerID", "day", "spell_start")
    joined = dated.join(spells, (dated.CustomerID == spells.CustomerID) & (dated.OrderDate == spells.day)).drop(
        spells.CustomerID
    )
    return joined.groupBy("CustomerID", "spell_start").agg(
        F.max("day").alias("spell_end"),
        F.countDistinct("OrderID").alias("orders"),
        _count().alias("lines"),
        as_double(exact_sum("Profit")).alias("Profit"),
    )


def top_customers_per_year(lines: DataFrame, k: int = 10) -> DataFrame:
    by_name_year = report(with_year(lines), "profit_by_customer_year", measure="Profit", ordered=False)
    ranked = top_k_per_group(
        by_name_year.where(F.col("Year").isNotNull()),
        ["Year"],
        measure_order("Profit", ["CustomerName"]),
        k,
        spread=["CustomerName"],
    )
    return ranked.select("Year", F.col("rank").cast("int").alias("rank"), "CustomerName", as_double("Profit").alias("Profit"))


def customer_name_collisions(customer_sheet: DataFrame, lines: DataFrame) -> DataFrame:
    """Names shared by several customer ids, with the merged profit the name reports carry."""
    ids = customer_sheet.where(F.col("customer_name").isNotNull() & F.col("customer_id").isNotNull())
    shared = (
        ids.groupBy("customer_name")
        .agg(F.countDistinct("customer_id").alias("customer_count"), F.collect_set("customer_id").alias("_ids"))
        .where(F.col("customer_count") >= 2)
        .select("customer_name", "customer_count", F.array_sort("_ids").alias("customer_ids"))
    )
    by_name = report(lines, "profit_by_customer", measure="Profit", ordered=False)
    return shared.join(by_name, shared.customer_name == by_name.CustomerName, "left").select(
        "customer_name", "customer_count", "customer_ids", as_double("Profit").alias("merged_profit")
    )


def distinct_customers_per_year_job(spark, base):
    return distinct_customers_per_year(load_order_lines(spark, base))


def customer_first_last_order_job(spark, base):
    return customer_first_last_order(load_order_lines(spark, base))


def customer_cohort_retention_job(spark, base):
    return customer_cohort_retention(load_order_lines(spark, base))


def repeat_purchase_rate_job(spark, base):
    return repeat_purchase_rate(load_order_lines(spark, base))


def rfm_scores_job(spark, base):
    return rfm_scores(load_order_lines(spark, base))


def customer_buying_sessions_job(spark, base):
    return customer_buying_sessions(load_order_lines(spark, base))


def top_customers_per_year_job(spark, base):
    return top_customers_per_year(load_order_lines(spark, base))


def customer_name_collisions_job(spark, base):
    return customer_name_collisions(read_table(spark, base, CUSTOMER_SHEET), load_order_lines(spark, base))


# Reference SQL (DuckDB) for the customer analytics.
DISTINCT_CUSTOMERS_PER_YEAR_SQL = LAYERS_SQL + """
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, count(DISTINCT CustomerID) AS customers,
       count(DISTINCT CustomerName) AS names
FROM wide_lines GROUP BY 1
"""

CUSTOMER_FIRST_LAST_ORDER_SQL = LAYERS_SQL + """
SELECT CustomerID, min(OrderDate) AS first_order, max(OrderDate) AS last_order,
       count(DISTINCT OrderID) AS orders, count(*) AS lines, CAST(sum(Money) AS DOUBLE) AS Profit
FROM wide_lines GROUP BY CustomerID
"""

CUSTOMER_COHORT_RETENTION_SQL = LAYERS_SQL + """
, active AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month
  FROM wide_lines WHERE OrderDate IS NOT NULL
), cohorts AS (SELECT CustomerID, min(month) AS cohort_month FROM active GROUP BY 1)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
         AS months_since,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (CustomerID) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
"""

REPEAT_PURCHASE_RATE_SQL = LAYERS_SQL + """
SELECT Year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS rate
FROM (SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CustomerID, count(DISTINCT OrderID) AS n
      FROM wide_lines WHERE OrderDate IS NOT NULL AND OrderID IS NOT NULL GROUP BY 1, 2)
GROUP BY Year
"""

RFM_SCORES_SQL = LAYERS_SQL + """
, per AS (
  SELECT CustomerID, max(OrderDate) AS last_day, count(DISTINCT OrderID) AS frequency, sum(Money) AS monetary
  FROM wide_lines WHERE OrderDate IS NOT NULL GROUP BY CustomerID
), s AS (SELECT max(last_day) AS as_of, count(*) AS n, count(monetary) AS n_m FROM per)
SELECT CustomerID, CAST(as_of - last_day AS INTEGER) AS recency_days, frequency,
       CAST(monetary AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY as_of - last_day DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n) AS INTEGER) AS f_score,
       CASE WHEN monetary IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (
            ORDER BY CASE WHEN monetary IS NULL THEN 1 ELSE 0 END, monetary ASC) - 1) / n_m) AS INTEGER) END AS m_score
FROM per, s
"""

CUSTOMER_BUYING_SESSIONS_SQL = LAYERS_SQL + """
, days AS (SELECT DISTINCT CustomerID, OrderDate AS day FROM wide_lines WHERE OrderDate IS NOT NULL)
, flagged AS (
  SELECT CustomerID, day,
         CASE WHEN lag(day) OVER (PARTITION BY CustomerID ORDER BY day) IS NULL
                OR day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) > 30 THEN day END AS start_day
  FROM days
), spells AS (
  SELECT CustomerID, day,
         max(start_day) OVER (PARTITION BY CustomerID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS spell_start
  FROM flagged
)
SELECT l.CustomerID, s.spell_start, max(l.OrderDate) AS spell_end, count(DISTINCT l.OrderID) AS orders,
       count(*) AS lines, CAST(sum(l.Money) AS DOUBLE) AS Profit
FROM wide_lines l JOIN spells s ON l.CustomerID = s.CustomerID AND l.OrderDate = s.day
GROUP BY l.CustomerID, s.spell_start
"""

TOP_CUSTOMERS_PER_YEAR_SQL = LAYERS_SQL + """
SELECT Year, rank, CustomerName, CAST(Profit AS DOUBLE) AS Profit FROM (
  SELECT Year, CustomerName, Profit,
         CAST(row_number() OVER (PARTITION BY Year ORDER BY Profit DESC NULLS LAST, CustomerName ASC NULLS LAST)
              AS INTEGER) AS rank
  FROM (SELECT CustomerName, Year, sum(TotalProfit) AS Profit FROM profit_aggregate GROUP BY 1, 2)
  WHERE Year IS NOT NULL
) WHERE rank <= 10
"""

CUSTOMER_NAME_COLLISIONS_SQL = LAYERS_SQL + """
, shared AS (
  SELECT customer_name, count(DISTINCT customer_id) AS customer_count,
         list_sort(list(DISTINCT customer_id)) AS customer_ids
  FROM customer_sheet WHERE customer_name IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
), by_name AS (SELECT CustomerName, sum(TotalProfit) AS Profit FROM profit_aggregate GROUP BY 1)
SELECT customer_name, customer_count, customer_ids, CAST(Profit AS DOUBLE) AS merged_profit
FROM shared LEFT JOIN by_name ON shared.customer_name = by_name.CustomerName
"""
