"""The four profit reports and what is built on them.

A report re-aggregates exact profit to a coarser set of keys and sorts the
whole result by profit descending, ties broken by its keys.  Reports accept
either the profit aggregate (measure ``TotalProfit``) or enriched order lines
(measure ``Profit``): decimal sums make both give identical rows, and reading
lines directly saves one shuffle when no aggregate is materialised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginkit.functions.cleaning import money
from marginkit.operators.ordering import measure_order, with_position
from marginkit.plans.layers import LAYERS_SQL, load_profit_basis, money_as_double

REPORT_KEYS = {
    "profit_by_year": ["Year"],
    "profit_by_year_category": ["Year", "Category"],
    "profit_by_customer": ["CustomerName"],
    "profit_by_customer_year": ["CustomerName", "Year"],
}


def exact_measure(df: DataFrame, measure: str):
    """The measure as an exact decimal (cast only when it is not one already)."""
    if isinstance(df.schema[measure].dataType, DecimalType):
        return F.col(measure)
    return money(measure)


def profit_report(source: DataFrame, keys, measure: str = "TotalProfit", ordered: bool = True) -> DataFrame:
    """Exact profit per ``keys``, largest first, ties by the keys (nulls last)."""
    report = source.groupBy(*keys).agg(F.sum(exact_measure(source, measure)).alias("Profit"))
    return report.orderBy(*measure_order("Profit", keys)) if ordered else report


def report(source: DataFrame, name: str, measure: str = "TotalProfit", ordered: bool = True) -> DataFrame:
    return profit_report(source, REPORT_KEYS[name], measure, ordered)


def preview_top(report_df: DataFrame, keys, n: int = 20) -> DataFrame:
    """First ``n`` rows of a report in its defined order, numbered from 1.

    Sort-plus-limit plans as a distributed top-k; only ``n`` rows are numbered.
    """
    order = measure_order("Profit", keys)
    top = report_df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *keys,
        "Profit",
    ).orderBy("position")


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack the four reports with their 1-based position in each report's order."""
    parts = []
    for name, df in reports.items():
        keys = REPORT_KEYS[name]
        numbered = with_position(df, measure_order("Profit", keys)) if "position" not in df.columns else df
        parts.append(
            numbered.select(
                F.lit(name).alias("report"),
                (F.col("Year") if "Year" in keys else F.lit(None)).cast("int").alias("Year"),
                (F.col("Category") if "Category" in keys else F.lit(None)).cast("string").alias("Category"),
                (F.col("CustomerName") if "CustomerName" in keys else F.lit(None)).cast("string").alias("CustomerName"),
                F.col("Profit").cast("double").alias("Profit"),
                F.col("position").cast("int").alias("position"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def consistency_checks(enriched: DataFrame, aggregate: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Compare the exact profit total of the aggregate and each report to the fact's."""
    expected = enriched.agg(F.sum(exact_measure(enriched, "Profit")).alias("expected"))
    totals = [
        aggregate.agg(F.sum(exact_measure(aggregate, "TotalProfit")).alias("actual")).select(
            F.lit("profit_aggregate_total").alias("check"), F.col("actual").cast("decimal(38,2)").alias("actual")
        )
    ]
    for name, df in reports.items():
        totals.append(
            df.agg(F.sum(exact_measure(df, "Profit")).alias("actual")).select(
                F.lit(f"{name}_total").alias("check"), F.col("actual").cast("decimal(38,2)").alias("actual")
            )
        )
    actual = reduce(DataFrame.unionByName, totals)
    total = expected.select(F.col("expected").cast("decimal(38,2)")).first()[0]
    joined = actual.withColumn("expected", F.lit(total).cast("decimal(38,2)"))
    return joined.select(
        "check",
        F.col("expected").cast("double").alias("expected"),
        F.col("actual").cast("double").alias("actual"),
        F.col("actual").eqNullSafe(F.col("expected")).alias("passed"),
    )


def _report_sql(keys) -> str:
    cols = ", ".join(keys)
    order = ", ".join(f"{k} ASC NULLS LAST" for k in keys)
    return (
        LAYERS_SQL
        + f"SELECT {cols}, CAST(sum(TotalProfit) AS DOUBLE) AS Profit FROM profit_aggregate "
        + f"GROUP BY {cols} ORDER BY sum(TotalProfit) DESC NULLS LAST, {order}"
    )


# Reference SQL (DuckDB) for the four reports.
PROFIT_BY_YEAR_SQL = _report_sql(REPORT_KEYS["profit_by_year"])
PROFIT_BY_YEAR_CATEGORY_SQL = _report_sql(REPORT_KEYS["profit_by_year_category"])
PROFIT_BY_CUSTOMER_SQL = _report_sql(REPORT_KEYS["profit_by_customer"])
PROFIT_BY_CUSTOMER_YEAR_SQL = _report_sql(REPORT_KEYS["profit_by_customer_year"])

PREVIEW_TOP_SQL = LAYERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Profit DESC NULLS LAST, CustomerName ASC NULLS LAST) AS INTEGER) AS position,
       CustomerName, CAST(Profit AS DOUBLE) AS Profit
FROM (SELECT CustomerName, sum(TotalProfit) AS Profit FROM profit_aggregate GROUP BY CustomerName)
ORDER BY Profit DESC NULLS LAST, CustomerName ASC NULLS LAST
LIMIT 20
"""

# Jobs over stored tables.  A standalone report sums enriched lines straight to
# its keys: one partial/final aggregation instead of two stacked ones.


def _report_job(spark, base: str, name: str) -> DataFrame:
    basis = load_profit_basis(spark, base)
    return money_as_double(report(basis, name, measure="Profit"), "Profit")


def profit_by_year_job(spark, base: str) -> DataFrame:
    return _report_job(spark, base, "profit_by_year")


def profit_by_year_category_job(spark, base: str) -> DataFrame:
    return _report_job(spark, base, "profit_by_year_category")


def profit_by_customer_job(spark, base: str) -> DataFrame:
    return _report_job(spark, base, "profit_by_customer")


def profit_by_customer_year_job(spark, base: str) -> DataFrame:
    return _report_job(spark, base, "profit_by_customer_year")


def preview_top_job(spark, base: str, n: int = 20) -> DataFrame:
    """The top ``n`` customer names by profit, numbered in report order."""
    by_name = report(load_profit_basis(spark, base), "profit_by_customer", measure="Profit", ordered=False)
    return money_as_double(preview_top(by_name, REPORT_KEYS["profit_by_customer"], n), "Profit")
