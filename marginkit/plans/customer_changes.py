"""Profit against the customers as they were: customer attributes on the order day, and segment changes.

Orders are summed per customer and day before they meet any history, so a
customer with a tenth of all lines brings no more rows than there are days.
Histories and days of a customer are then read in one order, which finds the
state on each day without comparing days with intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum, round_cents, utc_day
from marginkit.operators.joins import join_dimension
from marginkit.plans.layers import LAYERS_SQL, raw_orders
from marginkit.plans.maintenance import CUSTOMER_HISTORY_SQL, EXPORT_ORDER, customer_versions
from marginkit.plans.views import publish
from marginkit.sources.tables import CUSTOMER_SHEET, ORDER_RECORDS, read_table

ORDER_LINES_VIEW = "order_lines_at_order_time"


def daily_totals(raw: DataFrame) -> DataFrame:
    """Order rows and exact profit per customer id and order day; rows lacking either are left out."""
    return (
        raw.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum(round_cents("profit")).alias("Profit"))
    )


def customers_on(days: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each customer's name, country and segment on ``order_date`` to rows of customer id and day.

    That is the last version valid from that UTC day or an earlier one, or the
    first version if the customer was exported later.  Customers without a
    version drop out.
    """
    attributes = ["CustomerName", "Country", "Segment"]
    # The first version holds from the beginning: a null day sorts first.
    since = F.when(F.col("version") > 1, utc_day("valid_from"))
    states = versions.select(
        F.col("CustomerID").alias("customer_id"),
        since.alias("order_date"),
        F.col("version").alias("_version"),
        F.struct(*attributes).alias("_state"),
    )
    so_far = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("order_date"), F.asc_nulls_last("_version"))
    state = F.last("_state", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    read = days.unionByName(states, allowMissingColumns=True).withColumn("_on_day", state)
    return read.where(F.col("_state").isNull() & F.col("_on_day").isNotNull()).select(*days.columns, "_on_day.*")


def order_lines_at_order_time(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Order rows with their customer's attributes on the order day."""
    days = raw.select("customer_id", "order_date").dropna().distinct()
    return raw.join(customers_on(days, versions), ["customer_id", "order_date"])


def profit_by_segment_at_order_time(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines and exact profit per order year, country and segment as they were on the order day."""
    return (
        customers_on(daily_totals(raw), versions)
        .groupBy(F.year("order_date").alias("Year"), "Country", "Segment")
        .agg(F.sum("lines").alias("lines"), as_double(F.sum("Profit")).alias("Profit"))
    )


def segment_changes(customer_sheet: DataFrame) -> DataFrame:
    """One row per customer and change of segment from one export row to the next, counted from 1."""
    in_customer = Window.partitionBy("customer_id").orderBy(*EXPORT_ORDER)
    rows = customer_sheet.where(F.col("customer_id").isNotNull() & F.col("segment").isNotNull())
    changed = rows.withColumn("from_segment", F.lag("segment").over(in_customer)).where("segment != from_segment")
    return changed.select(
        "customer_id",
        F.row_number().over(in_customer).alias("change_no"),
        "from_segment",
        F.col("segment").alias("to_segment"),
        F.col("exported_at").alias("changed_at"),
    )


def customer_segment_migration(raw: DataFrame, customer_sheet: DataFrame) -> DataFrame:
    """Each segment change with the customer's profit since the change before it and until the next one.

    A change takes effect on its UTC day.  Changes cut a customer's days into
    periods numbered like the change that opens them, 0 before the first.
    """
    changes = segment_changes(customer_sheet)
    moved = changes.select(F.col("customer_id").alias("_moved")).distinct()
    days = join_dimension(daily_totals(raw), moved, "customer_id", "_moved", hot=[]).drop("_moved", "lines")
    marks = changes.select("customer_id", utc_day("changed_at").alias("order_date"), "change_no")
    # On the same day a change comes before the day's orders.
    so_far = Window.partitionBy("customer_id").orderBy("order_date", F.asc_nulls_last("change_no"))
    period = F.coalesce(F.max("change_no").over(so_far.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    periods = (
        days.unionByName(marks, allowMissingColumns=True)
        .withColumn("period", period)
        .groupBy("customer_id", "period")
        .agg(F.sum("Profit").alias("Profit"))
    )

    def profit_of(shift: int, name: str) -> DataFrame:
        return periods.select("customer_id", (F.col("period") + shift).alias("change_no"), as_double("Profit").alias(name))

    keys = ["customer_id", "change_no"]
    return (
        changes.join(profit_of(1, "profit_before"), keys, "left")
        .join(profit_of(0, "profit_after"), keys, "left")
        .withColumnRenamed("customer_id", "CustomerID")
    )


def profit_by_segment_at_order_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the order lines with their customers as they were, and total their profit."""
    raw = raw_orders(read_table(spark, base, ORDER_RECORDS))
    versions = customer_versions(read_table(spark, base, CUSTOMER_SHEET))
    publish(order_lines_at_order_time(raw, versions), ORDER_LINES_VIEW)
    return profit_by_segment_at_order_time(raw, versions)


def customer_segment_migration_job(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_orders(read_table(spark, base, ORDER_RECORDS))
    return customer_segment_migration(raw, read_table(spark, base, CUSTOMER_SHEET))


_CENTS = "CAST(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))"

# Reference SQL (DuckDB): every order row is compared with every version or change of its customer.
PROFIT_BY_SEGMENT_AT_ORDER_TIME_SQL = (
    LAYERS_SQL
    + f""", versions AS (
  {CUSTOMER_HISTORY_SQL.replace("AS is_current", "AS is_current, row_number() OVER w AS version")}
), placed AS (
  SELECT row_number() OVER () AS line, order_date, customer_id, {_CENTS} AS money
  FROM raw_orders WHERE order_date IS NOT NULL
), matched AS (
  SELECT p.line, any_value(order_date) AS order_date, any_value(money) AS money,
         coalesce(max(version) FILTER (WHERE CAST(valid_from AT TIME ZONE 'UTC' AS DATE) <= order_date), 1) AS version,
         any_value(customer_id) AS customer_id
  FROM placed p JOIN versions v ON p.customer_id = v.CustomerID GROUP BY p.line
)
SELECT CAST(year(order_date) AS INTEGER) AS Year, Country, Segment, count(*) AS lines,
       CAST(sum(money) AS DOUBLE) AS Profit
FROM matched m JOIN versions v ON m.customer_id = v.CustomerID AND m.version = v.version
GROUP BY ALL
"""
)

CUSTOMER_SEGMENT_MIGRATION_SQL = (
    LAYERS_SQL
    + f""", r AS (
  SELECT *, lag(segment) OVER w AS before FROM customer_sheet
  WHERE customer_id IS NOT NULL AND segment IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at, sheet_file, sheet_row)
), c AS (
  SELECT customer_id, before, segment, exported_at, CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER w AS change_no,
         lag(CAST(exported_at AT TIME ZONE 'UTC' AS DATE)) OVER w AS day_before,
         lead(CAST(exported_at AT TIME ZONE 'UTC' AS DATE)) OVER w AS day_after
  FROM r WHERE segment <> before
  WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at, sheet_file, sheet_row)
), o AS (
  SELECT customer_id, order_date, {_CENTS} AS money FROM raw_orders WHERE order_date IS NOT NULL
)
SELECT c.customer_id AS CustomerID, CAST(change_no AS INTEGER) AS change_no, before AS from_segment,
       segment AS to_segment, exported_at AS changed_at,
       CAST(sum(money) FILTER (WHERE order_date < day AND (day_before IS NULL OR order_date >= day_before)) AS DOUBLE)
         AS profit_before,
       CAST(sum(money) FILTER (WHERE order_date >= day AND (day_after IS NULL OR order_date < day_after)) AS DOUBLE)
         AS profit_after
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
GROUP BY ALL
"""
)
