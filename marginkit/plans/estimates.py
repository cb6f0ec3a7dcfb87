"""Approximate counts and quantiles, and profit anomalies over a daily series.

The approximate figures use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles): each task builds a
small sketch map-side and only sketches are shuffled, so the cost stays one
scan however many rows there are.  Anomaly detection runs on the calendar of
daily totals, whose length is bounded by the date span, not the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum, month_start
from marginkit.plans.layers import LAYERS_SQL, load_order_lines, raw_orders
from marginkit.sources.tables import ORDER_RECORDS, read_table

# Relative standard deviation of the distinct-count sketch; three standard
# deviations stay inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def approx_distinct_customers_per_month(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    dated = raw.where(F.col("order_date").isNotNull())
    return dated.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_profit_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    known = lines.where(F.col("Profit").isNotNull())
    out = known.groupBy("Category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Profit", list(QUANTILES.values()), accuracy).alias("_q"),
    )
    return out.select("Category", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILES)])


def profit_anomaly_days(lines: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose profit is more than ``threshold`` standard deviations from the
    mean of the previous ``baseline_days`` days (days without lines count as 0)."""
    dated = lines.where(F.col("OrderDate").isNotNull())
    daily = dated.groupBy(F.col("OrderDate").alias("day")).agg(exact_sum("Profit").alias("_profit"))
    span = dated.agg(F.min("OrderDate").alias("_first"), F.max("OrderDate").alias("_last"))
    calendar = span.select("_first", F.explode(F.sequence("_first", "_last")).alias("day"))
    series = calendar.join(daily, "day", "left").select(
        "day", "_first", as_double(F.coalesce("_profit", F.lit(0))).alias("Profit")
    )
    baseline = Window.orderBy("day").rowsBetween(-baseline_days, -1)
    scored = series.select(
        "day",
        "_first",
        "Profit",
        F.avg("Profit").over(baseline).alias("baseline_mean"),
        F.stddev_pop("Profit").over(baseline).alias("baseline_std"),
    ).withColumn("z", (F.col("Profit") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where(
        (F.col("day") >= F.date_add("_first", baseline_days))
        & (F.col("baseline_std") > 0)
        & (F.abs("z") > threshold)
    ).select("day", "Profit", "baseline_mean", "baseline_std", "z")


def approx_distinct_customers_per_month_job(spark, base):
    return approx_distinct_customers_per_month(raw_orders(read_table(spark, base, ORDER_RECORDS)))


def approx_profit_quantiles_job(spark, base):
    return approx_profit_quantiles(load_order_lines(spark, base))


def profit_anomaly_days_job(spark, base):
    return profit_anomaly_days(load_order_lines(spark, base))


# Reference SQL (DuckDB) for the anomaly days (the sketches have no exact form).
PROFIT_ANOMALY_DAYS_SQL = LAYERS_SQL + """
, daily AS (SELECT OrderDate AS day, sum(Money) AS p FROM wide_lines WHERE OrderDate IS NOT NULL GROUP BY 1)
, span AS (SELECT min(OrderDate) AS f, max(OrderDate) AS l FROM wide_lines WHERE OrderDate IS NOT NULL)
, cal AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day, f FROM span)
, series AS (SELECT cal.day, cal.f, CAST(coalesce(p, 0) AS DOUBLE) AS Profit FROM cal LEFT JOIN daily USING (day))
, scored AS (
  SELECT day, f, Profit,
         avg(Profit) OVER w AS baseline_mean, stddev_pop(Profit) OVER w AS baseline_std
  FROM series WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, Profit, baseline_mean, baseline_std, (Profit - baseline_mean) / baseline_std AS z
FROM scored
WHERE day >= f + 28 AND baseline_std > 0 AND abs((Profit - baseline_mean) / baseline_std) > 3
"""
