"""Data-quality checks on the raw order rows and the dimensions.

These jobs explain what the inner joins and the cleaning silently do: which
rows break a validation rule, which lines the joins drop and why, which
dimension keys multiply fact rows, which rows arrive late or twice, and how
each order file reconciles from rows read to profit carried forward.  Each is
a single pass (or a pass per input) of grouped aggregation over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import (
    as_double,
    clean_price,
    exact_sum,
    month_start,
    nan_to_null,
    parse_day_month_year,
    round_cents,
    utc_day,
)
from marginkit.operators.joins import join_dimensions
from marginkit.plans.layers import LAYERS_SQL, date_sql, load_order_lines
from marginkit.session import fresh_location
from marginkit.sources.tables import ORDER_RECORDS, Inputs, read_table

# Exact sums of raw amounts with up to six decimals.
AMOUNT = "decimal(30,6)"


def _count():
    return F.count(F.lit(1))


def _count_if(cond):
    return F.count(F.when(cond, True))


def validation_rules(order_records: DataFrame) -> dict:
    """Each validation rule as a boolean column over a raw order row."""
    price, od, sd = F.col("price"), F.col("order_date"), F.col("ship_date")
    order_day, ship_day = parse_day_month_year(od), parse_day_month_year(sd)
    profit = F.col("profit")
    return {
        "price_null": price.isNull(),
        "price_unparseable": price.isNotNull() & clean_price(price).isNull(),
        "price_percent": price.endswith("%"),
        "order_date_null": od.isNull(),
        "order_date_invalid": od.isNotNull() & order_day.isNull(),
        "ship_date_null": sd.isNull(),
        "ship_date_invalid": sd.isNotNull() & ship_day.isNull(),
        "ship_before_order": order_day.isNotNull() & ship_day.isNotNull() & (ship_day < order_day),
        "customer_null": F.col("customer_id").isNull(),
        "product_null": F.col("product_id").isNull(),
        "profit_missing": profit.isNull() | F.isnan(profit),
    }


def order_validation_report(order_records: DataFrame) -> DataFrame:
    """One row per rule with its count of breaking rows, in one scan."""
    rules = validation_rules(order_records)
    counts = order_records.agg(
        *[_count_if(cond).alias(name) for name, cond in rules.items()], _count().alias("total_rows")
    )
    long = counts.unpivot("total_rows", list(rules), "rule", "bad_rows")
    share = F.when(F.col("total_rows") > 0, F.col("bad_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    return long.select("rule", "bad_rows", "total_rows", share.alias("share"))


def orphan_order_lines(order_records: DataFrame, customer_sheet: DataFrame, product_list: DataFrame) -> DataFrame:
    """Order rows without an exact customer or product match, with the first reason."""
    customer_keys = (
        customer_sheet.where(F.col("customer_id").isNotNull())
        .select(F.col("customer_id").alias("_customer_key"))
        .distinct()
    )
    product_keys = (
        product_list.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("_product_key")).distinct()
    )
    keys = [("customer_id", customer_keys, "_customer_key"), ("product_id", product_keys, "_product_key")]
    flagged = join_dimensions(order_records, keys, how="left")
    reason = (
        F.when(F.col("customer_id").isNull(), "customer_null")
        .when(F.col("_customer_key").isNull(), "customer_unknown")
        .when(F.col("product_id").isNull(), "product_null")
        .when(F.col("_product_key").isNull(), "product_unknown")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "row_id",
            "order_id",
            "customer_id",
            "product_id",
            "source_file",
            round_cents(nan_to_null("profit")).alias("profit"),
            "reason",
        )
    )


def _fanout(dim: DataFrame, key: str, own: list, order_records: DataFrame, label: str) -> DataFrame:
    repeated = (
        dim.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_count().alias("copies"), F.countDistinct(F.struct(*own)).alias("versions"))
        .where(F.col("copies") > 1)
    )
    order_rows = order_records.where(F.col(key).isNotNull()).groupBy(key).agg(_count().alias("order_rows"))
    joined = repeated.join(order_rows, key, "left").fillna(0, ["order_rows"])
    return joined.select(
        F.lit(label).alias("dimension"),
        F.col(key).alias("key_value"),
        "copies",
        "versions",
        "order_rows",
        (F.col("order_rows") * (F.col("copies") - 1)).alias("extra_rows"),
    )


def dimension_key_fanout(order_records: DataFrame, customer_sheet: DataFrame, product_list: DataFrame) -> DataFrame:
    """Repeated dimension keys and the extra fact rows each creates."""
    return _fanout(
        customer_sheet, "customer_id", ["customer_name", "country", "segment"], order_records, "customer"
    ).unionByName(
        _fanout(product_list, "product_id", ["category", "sub_category", "product_name"], order_records, "product")
    )


def late_arrivals(order_records: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per UTC load month: considered rows, late rows, worst delay and late profit."""
    order_day = parse_day_month_year("order_date")
    load_day = utc_day("loaded_at")
    rows = order_records.select(
        order_day.alias("_order_day"),
        load_day.alias("_load_day"),
        nan_to_null("profit").cast(AMOUNT).alias("_profit"),
    ).where(F.col("_order_day").isNotNull())
    delay = F.datediff("_load_day", "_order_day")
    late = delay > late_after_days
    out = rows.groupBy(month_start("_load_day").alias("load_month")).agg(
        _count().alias("rows"),
        _count_if(late).alias("late_rows"),
        F.max(F.when(late, delay)).cast("int").alias("max_days_late"),
        F.sum(F.when(late, F.col("_profit"))).alias("late_profit"),
    )
    return out.withColumn("late_profit", as_double("late_profit"))


def file_reconciliation(order_records: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows read, rejected, joined and profit carried forward, per order file."""
    per_file = order_records.groupBy("source_file").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        _count().alias("rows"),
        F.countDistinct("row_id").alias("distinct_lines"),
        _count_if(F.col("price").isNotNull() & clean_price("price").isNull()).alias("bad_price_rows"),
        _count_if(F.col("order_date").isNotNull() & parse_day_month_year("order_date").isNull()).alias(
            "bad_date_rows"
        ),
        exact_sum(round_cents(nan_to_null("profit"))).alias("profit_in"),
    )
    joined = lines.groupBy("source_file").agg(_count().alias("joined_rows"))
    return (
        per_file.join(joined, "source_file", "left")
        .fillna(0, ["joined_rows"])
        .select(
            "source_file",
            "first_loaded_at",
            "rows",
            "distinct_lines",
            "bad_price_rows",
            "bad_date_rows",
            "joined_rows",
            as_double("profit_in").alias("profit_in"),
        )
    )


ORDER_VALUE_COLUMNS = [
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
]


def duplicate_deliveries(order_records: DataFrame) -> DataFrame:
    """Row ids delivered more than once, and whether the copies are identical."""
    values = F.struct(*ORDER_VALUE_COLUMNS)
    return (
        order_records.groupBy("row_id")
        .agg(
            _count().alias("deliveries"),
            F.countDistinct("source_file").alias("files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min(values).alias("_least"),
            F.max(values).alias("_most"),
        )
        .where(F.col("deliveries") > 1)
        .select(
            "row_id",
            "deliveries",
            "files",
            "first_loaded_at",
            "last_loaded_at",
            (F.col("_least") == F.col("_most")).alias("identical"),
        )
    )


def cleaning_rejects(order_records: DataFrame) -> DataFrame:
    """Raw text of every price or date value that cleaning turns into null."""
    checks = {
        "price": clean_price("price"),
        "order_date": parse_day_month_year("order_date"),
        "ship_date": parse_day_month_year("ship_date"),
    }
    candidates = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col(field).alias("raw_value"),
                (F.col(field).isNotNull() & cleaned.isNull()).alias("rejected"),
            )
            for field, cleaned in checks.items()
        ]
    )
    exploded = order_records.select("row_id", "source_file", F.inline(candidates))
    return exploded.where("rejected").select("row_id", "source_file", "field", "raw_value")


def ship_delay_stats(order_records: DataFrame) -> DataFrame:
    order_day, ship_day = parse_day_month_year("order_date"), parse_day_month_year("ship_date")
    dated = order_records.select(
        F.col("ship_mode").alias("ShipMode"), F.datediff(ship_day, order_day).alias("days")
    ).where(F.col("days").isNotNull())
    return dated.groupBy("ShipMode").agg(
        _count().alias("lines"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        _count_if(F.col("days") < 0).alias("early_lines"),
    )


def order_size_distribution(order_records: DataFrame) -> DataFrame:
    sizes = order_records.groupBy("order_id").agg(F.countDistinct("row_id").cast("int").alias("size"))
    return sizes.groupBy("size").agg(_count().alias("orders"))


def order_validation_report_job(spark, base):
    return order_validation_report(read_table(spark, base, ORDER_RECORDS))


def orphan_order_lines_job(spark, base):
    t = Inputs.load(spark, base)
    return orphan_order_lines(t.order_records, t.customer_sheet, t.product_list)


def dimension_key_fanout_job(spark, base):
    t = Inputs.load(spark, base)
    return dimension_key_fanout(t.order_records, t.customer_sheet, t.product_list)


def file_arrival_lag(order_records: DataFrame) -> DataFrame:
    """Per load day, how far its newest order day lies back and the lateness allowance it needed.

    ``allowance_days`` is the smallest watermark delay that would have kept all
    of the day's rows, given the newest order day of all earlier loads; null for
    the first load day.  Rows without an order day, or dated after their load,
    say nothing about lateness and are left out.
    """
    days = order_records.select(
        utc_day("loaded_at").alias("load_day"), parse_day_month_year("order_date").alias("order_day")
    ).where("order_day <= load_day")
    per_load = days.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows"), F.max("order_day").alias("newest_order_day"), F.min("order_day").alias("oldest")
    )
    earlier = F.max("newest_order_day").over(Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1))
    return per_load.withColumn("earlier", earlier).select(
        "load_day",
        "rows",
        "newest_order_day",
        F.datediff("load_day", "newest_order_day").alias("lag_days"),
        F.when(F.col("earlier").isNotNull(), F.greatest(F.datediff("earlier", "oldest"), F.lit(0))).alias("allowance_days"),
    )


def file_arrival_lag_job(spark, base):
    return file_arrival_lag(read_table(spark, base, ORDER_RECORDS))


def late_arrivals_job(spark, base):
    return late_arrivals(read_table(spark, base, ORDER_RECORDS))


def file_reconciliation_job(spark, base):
    lines = load_order_lines(spark, base, keep=["source_file"])
    return file_reconciliation(read_table(spark, base, ORDER_RECORDS), lines)


def duplicate_deliveries_job(spark, base):
    return duplicate_deliveries(read_table(spark, base, ORDER_RECORDS))


def cleaning_rejects_job(spark, base):
    """Write the rejected values to a quarantine table and return it."""
    stored = fresh_location(spark, "cleaning-rejects")
    cleaning_rejects(read_table(spark, base, ORDER_RECORDS)).write.parquet(stored)
    return spark.read.parquet(stored)


def ship_delay_stats_job(spark, base):
    return ship_delay_stats(read_table(spark, base, ORDER_RECORDS))


def order_size_distribution_job(spark, base):
    return order_size_distribution(read_table(spark, base, ORDER_RECORDS))


# Reference SQL (DuckDB) for the quality checks.
_RULES_SQL = """
, ruled AS (
  SELECT price_text IS NULL AS price_null,
         price_text IS NOT NULL AND price IS NULL AS price_unparseable,
         coalesce(ends_with(price_text, '%'), false) AS price_percent,
         order_date_text IS NULL AS order_date_null,
         order_date_text IS NOT NULL AND order_date IS NULL AS order_date_invalid,
         ship_date_text IS NULL AS ship_date_null,
         ship_date_text IS NOT NULL AND ship_date IS NULL AS ship_date_invalid,
         coalesce(ship_date < order_date, false) AS ship_before_order,
         customer_id IS NULL AS customer_null,
         product_id IS NULL AS product_null,
         profit_raw IS NULL OR isnan(profit_raw) AS profit_missing
  FROM raw_orders
)
"""

ORDER_VALIDATION_REPORT_SQL = LAYERS_SQL + _RULES_SQL + """
, counts AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE price_null) AS price_null,
    count(*) FILTER (WHERE price_unparseable) AS price_unparseable,
    count(*) FILTER (WHERE price_percent) AS price_percent,
    count(*) FILTER (WHERE order_date_null) AS order_date_null,
    count(*) FILTER (WHERE order_date_invalid) AS order_date_invalid,
    count(*) FILTER (WHERE ship_date_null) AS ship_date_null,
    count(*) FILTER (WHERE ship_date_invalid) AS ship_date_invalid,
    count(*) FILTER (WHERE ship_before_order) AS ship_before_order,
    count(*) FILTER (WHERE customer_null) AS customer_null,
    count(*) FILTER (WHERE product_null) AS product_null,
    count(*) FILTER (WHERE profit_missing) AS profit_missing
  FROM ruled
)
SELECT rule, bad_rows, total_rows,
       CASE WHEN total_rows > 0 THEN bad_rows / total_rows ELSE 0.0 END AS share
FROM (UNPIVOT counts ON price_null, price_unparseable, price_percent, order_date_null, order_date_invalid,
      ship_date_null, ship_date_invalid, ship_before_order, customer_null, product_null, profit_missing
      INTO NAME rule VALUE bad_rows)
"""

ORPHAN_ORDER_LINES_SQL = LAYERS_SQL + """
SELECT row_id, order_id, customer_id, product_id, source_file,
       CAST(round(CAST(CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS VARCHAR) AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS profit,
       CASE WHEN customer_id IS NULL THEN 'customer_null'
            WHEN customer_id NOT IN (SELECT customer_id FROM customer_sheet WHERE customer_id IS NOT NULL)
              THEN 'customer_unknown'
            WHEN product_id IS NULL THEN 'product_null'
            ELSE 'product_unknown' END AS reason
FROM order_records o
WHERE customer_id IS NULL OR product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_sheet c WHERE c.customer_id = o.customer_id)
   OR NOT EXISTS (SELECT 1 FROM product_list p WHERE p.product_id = o.product_id)
"""

DIMENSION_KEY_FANOUT_SQL = """
WITH c AS (
  SELECT customer_id AS key_value, count(*) AS copies,
         count(DISTINCT (customer_name, country, segment)) AS versions
  FROM customer_sheet WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
), p AS (
  SELECT product_id AS key_value, count(*) AS copies,
         count(DISTINCT (category, sub_category, product_name)) AS versions
  FROM product_list WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
), oc AS (SELECT customer_id AS key_value, count(*) AS n FROM order_records GROUP BY 1)
, op AS (SELECT product_id AS key_value, count(*) AS n FROM order_records GROUP BY 1)
SELECT 'customer' AS dimension, key_value, copies, versions, coalesce(n, 0) AS order_rows,
       coalesce(n, 0) * (copies - 1) AS extra_rows
FROM c LEFT JOIN oc USING (key_value)
UNION ALL
SELECT 'product', key_value, copies, versions, coalesce(n, 0), coalesce(n, 0) * (copies - 1)
FROM p LEFT JOIN op USING (key_value)
"""

LATE_ARRIVALS_SQL = LAYERS_SQL + """
, r AS (
  SELECT order_date AS d, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS ld,
         CAST(profit AS DECIMAL(30,6)) AS p
  FROM raw_orders WHERE order_date IS NOT NULL
)
SELECT CAST(date_trunc('month', ld) AS DATE) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE ld - d > 30) AS late_rows,
       CAST(max(ld - d) FILTER (WHERE ld - d > 30) AS INTEGER) AS max_days_late,
       CAST(sum(p) FILTER (WHERE ld - d > 30) AS DOUBLE) AS late_profit
FROM r GROUP BY 1
"""

FILE_RECONCILIATION_SQL = LAYERS_SQL + """
, f AS (
  SELECT source_file, min(loaded_at) AS first_loaded_at, count(*) AS rows,
         count(DISTINCT row_id) AS distinct_lines,
         count(*) FILTER (WHERE price_text IS NOT NULL AND price IS NULL) AS bad_price_rows,
         count(*) FILTER (WHERE order_date_text IS NOT NULL AND order_date IS NULL) AS bad_date_rows,
         sum(CAST(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))) AS profit_in
  FROM raw_orders
  GROUP BY 1
), j AS (SELECT source_file, count(*) AS joined_rows FROM wide_lines GROUP BY 1)
SELECT source_file, first_loaded_at, rows, distinct_lines, bad_price_rows, bad_date_rows,
       coalesce(joined_rows, 0) AS joined_rows, CAST(profit_in AS DOUBLE) AS profit_in
FROM f LEFT JOIN j USING (source_file)
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT row_id, count(*) AS deliveries, count(DISTINCT source_file) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity, price,
                       discount, profit)) = 1 AS identical
FROM order_records GROUP BY row_id HAVING count(*) > 1
"""

CLEANING_REJECTS_SQL = LAYERS_SQL + """
, pairs AS (
  SELECT row_id, source_file, price_text AS raw_price, price, order_date_text AS raw_od, order_date AS od,
         ship_date_text AS raw_sd, ship_date AS sd
  FROM raw_orders
)
SELECT row_id, source_file, 'price' AS field, raw_price AS raw_value FROM pairs
WHERE raw_price IS NOT NULL AND price IS NULL
UNION ALL SELECT row_id, source_file, 'order_date', raw_od FROM pairs WHERE raw_od IS NOT NULL AND od IS NULL
UNION ALL SELECT row_id, source_file, 'ship_date', raw_sd FROM pairs WHERE raw_sd IS NOT NULL AND sd IS NULL
"""

SHIP_DELAY_STATS_SQL = LAYERS_SQL + """
SELECT ship_mode AS ShipMode, count(*) AS lines, avg(ship_date - order_date) AS avg_days,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_days,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE ship_date < order_date) AS early_lines
FROM raw_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(size AS INTEGER) AS size, count(*) AS orders
FROM (SELECT order_id, count(DISTINCT row_id) AS size FROM order_records GROUP BY 1) GROUP BY 1
"""

FILE_ARRIVAL_LAG_SQL = f"""
WITH days AS (
  SELECT CAST(loaded_at AS DATE) AS load_day, {date_sql('order_date')} AS order_day FROM order_records
), loads AS (
  SELECT load_day, count(*) AS rows, max(order_day) AS newest_order_day, min(order_day) AS oldest
  FROM days WHERE order_day <= load_day GROUP BY load_day
), known AS (
  SELECT *, max(newest_order_day) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM loads
)
SELECT load_day, rows, newest_order_day, CAST(load_day - newest_order_day AS INTEGER) AS lag_days,
       CASE WHEN earlier IS NOT NULL THEN CAST(greatest(earlier - oldest, 0) AS INTEGER) END AS allowance_days
FROM known
"""
