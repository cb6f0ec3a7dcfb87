"""Raw, enriched and aggregate layers of the order-profit pipeline.

    order lines ── clean price, dates ── raw_orders ─────────┐
    customer rows ── raw_customers ── enriched_customers ────┼── enriched_orders ── profit_aggregate
    product rows ─── raw_products ─── enriched_products ─────┘

Each layer is a plain ``DataFrame -> DataFrame`` function.  Nothing is
deduplicated: a repeated dimension key multiplies its order lines and repeated
order rows stay, exactly as the inner joins define it.  Money is rounded to
cents per line and summed as exact decimals, so totals do not depend on how the
data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginkit.functions.cleaning import (
    as_double,
    clean_price,
    exact_sum,
    nan_to_null,
    parse_day_month_year,
    round_cents,
    strict_price,
)
from marginkit.operators.joins import fits_broadcast, join_dimensions
from marginkit.plans.views import publish
from marginkit.sources.tables import Inputs

# Declared schema of a cleaned order line, bound to source fields by name.
ORDER_SCHEMA = [
    ("row_id", "bigint"),
    ("order_id", "string"),
    ("order_date", "date"),
    ("ship_date", "date"),
    ("ship_mode", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("quantity", "int"),
    ("price", "double"),
    ("discount", "double"),
    ("profit", "double"),
]
ORDER_COLUMNS = [name for name, _ in ORDER_SCHEMA]

# Source columns each dimension needs, and the tidy names they get.
CUSTOMER_RENAMES = {
    "customer_id": "CustomerID",
    "customer_name": "CustomerName",
    "country": "Country",
    "segment": "Segment",
}
PRODUCT_RENAMES = {
    "product_id": "ProductID",
    "category": "Category",
    "sub_category": "SubCategory",
}

ENRICHED_COLUMNS = [
    "OrderID",
    "OrderDate",
    "CustomerID",
    "CustomerName",
    "Country",
    "ProductID",
    "Category",
    "SubCategory",
    "Profit",
]
AGGREGATE_KEYS = ["Year", "Category", "SubCategory", "CustomerName"]


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail early, naming every missing source column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing column(s): {', '.join(missing)}")


def clean_order_fields(df: DataFrame, strict: bool = False) -> list:
    """Expressions turning raw order fields (bound by name) into the declared schema."""
    require_columns(df, ORDER_COLUMNS, "order input")
    price = strict_price("price") if strict else clean_price("price")
    return [
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("order_id").cast("string").alias("order_id"),
        parse_day_month_year(F.col("order_date").cast("string")).alias("order_date"),
        parse_day_month_year(F.col("ship_date").cast("string")).alias("ship_date"),
        F.col("ship_mode").cast("string").alias("ship_mode"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        price.alias("price"),
        F.col("discount").cast("double").alias("discount"),
        nan_to_null(F.col("profit").cast("double")).alias("profit"),
    ]


def raw_orders(order_records: DataFrame, strict: bool = False, keep=()) -> DataFrame:
    """One cleaned row per order row; ``keep`` names extra columns carried along."""
    return order_records.select(*clean_order_fields(order_records, strict), *keep)


def require_clean_prices(order_records: DataFrame) -> None:
    """Fail when a price is neither null nor a number, whichever columns are read later."""
    bad = order_records.where(F.col("price").isNotNull() & clean_price("price").isNull()).select("price").first()
    if bad:
        raise ValueError(f"unparseable price: {bad.price}")


def enriched_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer dimension: the four attributes under tidy names, rows untouched."""
    require_columns(raw_customers, CUSTOMER_RENAMES, "customer input")
    return raw_customers.select(*[F.col(s).alias(t) for s, t in CUSTOMER_RENAMES.items()])


def enriched_products(raw_products: DataFrame) -> DataFrame:
    """Product dimension: the three attributes under tidy names, rows untouched."""
    require_columns(raw_products, PRODUCT_RENAMES, "product input")
    return raw_products.select(*[F.col(s).alias(t) for s, t in PRODUCT_RENAMES.items()])


def order_lines(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Wide fact: every enriched order line with its raw order and customer fields.

    ``customers`` and ``products`` are the enriched dimensions.  Besides the
    enriched columns a line carries ShipMode, ShipDate, Quantity, Price,
    Discount and Segment, plus any extra raw columns (such as source_file).
    """
    extras = [c for c in raw.columns if c not in ORDER_COLUMNS]
    joined = join_dimensions(raw, [("customer_id", customers, "CustomerID"), ("product_id", products, "ProductID")])
    return joined.select(
        F.col("order_id").alias("OrderID"),
        F.col("order_date").alias("OrderDate"),
        "CustomerID",
        "CustomerName",
        "Country",
        "ProductID",
        "Category",
        "SubCategory",
        round_cents("profit").alias("Profit"),
        F.col("ship_mode").alias("ShipMode"),
        F.col("ship_date").alias("ShipDate"),
        F.col("quantity").alias("Quantity"),
        F.col("price").alias("Price"),
        F.col("discount").alias("Discount"),
        "Segment",
        F.col("row_id").alias("RowID"),
        *extras,
    )


def enriched_orders(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Denormalised order-line fact with profit rounded to cents."""
    return order_lines(raw, customers, products).select(*ENRICHED_COLUMNS)


def with_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("Year", F.year("OrderDate"))


def profit_aggregate(enriched: DataFrame) -> DataFrame:
    """Exact total profit per (Year, Category, SubCategory, CustomerName).

    TotalProfit stays an exact decimal so the reports built on it re-sum
    without rounding drift; ``money_as_double`` converts it for output.
    """
    return (
        with_year(enriched)
        .groupBy(*AGGREGATE_KEYS)
        .agg(exact_sum("Profit").alias("TotalProfit"))
    )


def id_totals(raw: DataFrame, *keys) -> DataFrame:
    """Exact profit and number of cleaned order rows per year, customer id and product id (and ``keys``)."""
    return (
        raw.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(*keys, F.year("order_date").alias("Year"), "customer_id", "product_id")
        .agg(exact_sum(round_cents("profit")).alias("Profit"), F.count(F.lit(1)).alias("Lines"))
    )


def summarized_lines(totals: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched profit from ``id_totals``, summed before the joins.

    Exact sums distribute over the join, so grouping these rows by any
    dimension attributes gives the same totals as grouping the enriched lines.
    Summing first collapses a hot customer's lines map-side to one row per
    year and product, so a shuffle join on the customer key moves aggregates,
    not raw lines.  Profit is an exact decimal; Lines counts enriched lines.
    """
    joined = join_dimensions(totals, [("customer_id", customers, "CustomerID"), ("product_id", products, "ProductID")])
    return joined.select(
        "Year", "CustomerID", "CustomerName", "Country", "Segment", "ProductID", "Category", "SubCategory",
        "Profit", "Lines",
    )


def load_profit_basis(spark, base: str) -> DataFrame:
    """Rows to total profit from: enriched lines with Year when both dimensions
    can be broadcast (one shuffle, of partial aggregates), otherwise line totals
    summed before the shuffle joins (see ``summarized_lines``)."""
    inputs = Inputs.load(spark, base)
    raw = raw_orders(inputs.order_records)
    customers = enriched_customers(inputs.customer_sheet)
    products = enriched_products(inputs.product_list)
    if fits_broadcast(customers) and fits_broadcast(products):
        return with_year(enriched_orders(raw, customers, products))
    return summarized_lines(id_totals(raw), customers, products)


def money_as_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact decimal money columns to double for returned results."""
    return df.withColumns({c: as_double(c) for c in columns})


# Reference SQL (DuckDB) for the layers above, over tables registered under
# their own names.  Queries append one SELECT to this WITH clause.
LAYERS_SQL = r"""
WITH raw_orders AS (
  SELECT
    row_id,
    order_id,
    CASE WHEN regexp_full_match(order_date, '\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(regexp_replace(order_date, '^\s+', ''), '%d/%m/%Y') AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(ship_date, '\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(regexp_replace(ship_date, '^\s+', ''), '%d/%m/%Y') AS DATE) END AS ship_date,
    ship_mode,
    customer_id,
    product_id,
    quantity,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(price, '%+$', ''), '^\s+|\s+$', '', 'g'),
                                '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(regexp_replace(price, '%+$', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    discount,
    CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit,
    source_file,
    loaded_at,
    order_records.price AS price_text,
    order_records.order_date AS order_date_text,
    order_records.ship_date AS ship_date_text,
    order_records.profit AS profit_raw
  FROM order_records
), enriched_customers AS (
  SELECT customer_id AS CustomerID, customer_name AS CustomerName, country AS Country, segment AS Segment
  FROM customer_sheet
), enriched_products AS (
  SELECT product_id AS ProductID, category AS Category, sub_category AS SubCategory
  FROM product_list
), wide_lines AS (
  SELECT
    o.order_id AS OrderID,
    o.order_date AS OrderDate,
    c.CustomerID, c.CustomerName, c.Country,
    p.ProductID, p.Category, p.SubCategory,
    CAST(round(CAST(CAST(o.profit AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS Money,
    o.ship_mode AS ShipMode, o.ship_date AS ShipDate, o.quantity AS Quantity,
    o.price AS Price, o.discount AS Discount, c.Segment,
    o.row_id AS RowID, o.source_file, o.loaded_at
  FROM raw_orders o
  JOIN enriched_customers c ON o.customer_id = c.CustomerID
  JOIN enriched_products p ON o.product_id = p.ProductID
), enriched_orders AS (
  SELECT OrderID, OrderDate, CustomerID, CustomerName, Country, ProductID, Category, SubCategory,
         CAST(Money AS DOUBLE) AS Profit, Money
  FROM wide_lines
), profit_aggregate AS (
  SELECT CAST(year(OrderDate) AS INTEGER) AS Year, Category, SubCategory, CustomerName,
         sum(Money) AS TotalProfit
  FROM enriched_orders
  GROUP BY ALL
)
"""

RAW_ORDERS_SQL = LAYERS_SQL + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity,
       price, discount, profit
FROM raw_orders
"""

ENRICHED_CUSTOMERS_SQL = LAYERS_SQL + "SELECT * FROM enriched_customers"

ENRICHED_PRODUCTS_SQL = LAYERS_SQL + "SELECT * FROM enriched_products"

ENRICHED_ORDERS_SQL = LAYERS_SQL + """
SELECT OrderID, OrderDate, CustomerID, CustomerName, Country, ProductID, Category, SubCategory, Profit
FROM enriched_orders
"""

PROFIT_AGGREGATE_SQL = LAYERS_SQL + """
SELECT Year, Category, SubCategory, CustomerName, CAST(TotalProfit AS DOUBLE) AS TotalProfit
FROM profit_aggregate
"""


# Jobs over stored tables: each takes a session and the folder holding them.


def load_order_lines(spark, base: str, keep=()) -> DataFrame:
    """Wide enriched order lines built from the stored raw tables."""
    inputs = Inputs.load(spark, base)
    return order_lines(
        raw_orders(inputs.order_records, keep=keep),
        enriched_customers(inputs.customer_sheet),
        enriched_products(inputs.product_list),
    )


def load_enriched_orders(spark, base: str) -> DataFrame:
    return load_order_lines(spark, base).select(*ENRICHED_COLUMNS)


def raw_orders_job(spark, base: str, strict: bool = False) -> DataFrame:
    """Clean the order lines and publish raw_orders, raw_customers and raw_products."""
    inputs = Inputs.load(spark, base)
    if strict:
        require_clean_prices(inputs.order_records)
    publish(inputs.customer_sheet, "raw_customers")
    publish(inputs.product_list, "raw_products")
    return publish(raw_orders(inputs.order_records, strict=strict), "raw_orders")


def enriched_customers_job(spark, base: str) -> DataFrame:
    inputs = Inputs.load(spark, base)
    return publish(enriched_customers(inputs.customer_sheet), "enriched_customers")


def enriched_products_job(spark, base: str) -> DataFrame:
    inputs = Inputs.load(spark, base)
    return publish(enriched_products(inputs.product_list), "enriched_products")


def enriched_orders_job(spark, base: str) -> DataFrame:
    return publish(load_enriched_orders(spark, base), "enriched_orders")


def profit_aggregate_job(spark, base: str) -> DataFrame:
    basis = load_profit_basis(spark, base)
    money = basis.schema["Profit"].dataType
    totals = basis.groupBy(*AGGREGATE_KEYS).agg(
        (F.sum("Profit") if isinstance(money, DecimalType) else exact_sum("Profit")).alias("TotalProfit")
    )
    aggregate = publish(totals, "profit_aggregate")
    return money_as_double(aggregate, "TotalProfit")


def price_sql(text: str) -> str:
    """Reference SQL (DuckDB) cleaning price text as ``clean_price`` does."""
    body = f"regexp_replace(regexp_replace({text}, '%+$', ''), '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({body}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN CAST({body} AS DOUBLE) END"
    )


def date_sql(text: str) -> str:
    """Reference SQL (DuckDB) parsing day/month/year text as ``parse_day_month_year`` does."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\s*[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime(regexp_replace({text}, '^\\s+', ''), '%d/%m/%Y') AS DATE) END"
    )
