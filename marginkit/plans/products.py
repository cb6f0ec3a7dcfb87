"""Product analytics: rankings, losses, co-purchase pairs and components.

Baskets are the distinct products of each order.  Pair counting joins baskets
on the order id (an equi-join; orders are small, so each order yields a handful
of pairs), after dropping products that occur in fewer orders than a reported
pair needs.  Co-purchase components come from iterative min-label propagation
over the order-product graph with the lineage cut at every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import as_double, exact_sum
from marginkit.operators.components import connected_components
from marginkit.operators.ordering import measure_order, top_k_per_group
from marginkit.plans.layers import LAYERS_SQL, load_order_lines
from marginkit.sources.tables import ORDER_RECORDS, PRODUCT_LIST, read_table


def _count():
    return F.count(F.lit(1))


def top_products_per_category(lines: DataFrame, k: int = 5) -> DataFrame:
    per_product = lines.groupBy("Category", "ProductID").agg(
        _count().alias("lines"), exact_sum("Profit").alias("Profit")
    )
    ranked = top_k_per_group(
        per_product, ["Category"], measure_order("Profit", ["ProductID"]), k, spread=["ProductID"]
    )
    return ranked.select(
        "Category", F.col("rank").cast("int").alias("rank"), "ProductID", "lines", as_double("Profit").alias("Profit")
    )


def loss_making_products(lines: DataFrame) -> DataFrame:
    per_product = lines.groupBy("ProductID").agg(
        _count().alias("lines"),
        F.count(F.when(F.col("Profit") < 0, True)).alias("loss_lines"),
        exact_sum("Profit").alias("Profit"),
    )
    return per_product.where(F.col("Profit") < 0).withColumn("Profit", as_double("Profit"))


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (OrderID, ProductID) of lines with an order id."""
    return lines.where(F.col("OrderID").isNotNull()).select("OrderID", "ProductID").distinct()


def product_pair_affinity(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Support, confidence and lift of product pairs bought together in ``min_orders``+ orders."""
    basket = baskets(lines)
    per_product = basket.groupBy("ProductID").agg(_count().alias("n"))
    orders = F.lit(basket.agg(F.countDistinct("OrderID")).first()[0]).cast("long")
    # A pair in k orders needs each of its products in at least k orders.
    frequent = basket.join(per_product.where(F.col("n") >= min_orders).select("ProductID"), "ProductID", "left_semi")
    a = frequent.select("OrderID", F.col("ProductID").alias("product_a"))
    b = frequent.select(F.col("OrderID").alias("_order_b"), F.col("ProductID").alias("product_b"))
    pairs = (
        a.join(b, (F.col("OrderID") == F.col("_order_b")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b")
        .agg(_count().alias("together"))
        .where(F.col("together") >= min_orders)
    )
    n_a = per_product.select(F.col("ProductID").alias("product_a"), F.col("n").alias("n_a"))
    n_b = per_product.select(F.col("ProductID").alias("product_b"), F.col("n").alias("n_b"))
    out = pairs.join(n_a, "product_a").join(n_b, "product_b").withColumn("T", orders)
    support = F.col("together") / F.col("T")
    return out.select(
        "product_a",
        "product_b",
        "together",
        support.alias("support"),
        (F.col("together") / F.col("n_a")).alias("confidence_ab"),
        (F.col("together") / F.col("n_b")).alias("confidence_ba"),
        (support / ((F.col("n_a") / F.col("T")) * (F.col("n_b") / F.col("T")))).alias("lift"),
    )


def product_co_purchase_components(lines: DataFrame) -> DataFrame:
    """Connected components of products linked through shared orders.

    Linking each order's smallest product to its others connects the same
    products as all its pairs do; equal links of many orders are one.
    """
    smallest = F.min("ProductID").over(Window.partitionBy("OrderID"))
    links = baskets(lines).select("ProductID", smallest.alias("other")).distinct()
    alone = lines.where(F.col("ProductID").isNotNull()).select("ProductID", F.col("ProductID").alias("other")).distinct()
    labels = connected_components(links.union(alone), "ProductID", "other")
    sizes = labels.groupBy("component").agg(_count().alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("ProductID"), "component", "component_size")


def heavy_hitter_products(order_records: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order rows with a product id.

    Counting per product runs as one scan with map-side partial aggregation; the
    grand total is summed over the per-product counts (one row per product), so
    the rows are read once.  The reported counts are exact, well inside any
    approximation bound.
    """
    counts = (
        order_records.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_count().alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("rows") >= F.lit(share) * F.col("_n"))
        .select("product_id", F.col("rows").cast("double").alias("approx_rows"))
    )


def product_conflicts(product_list: DataFrame) -> DataFrame:
    """Product ids whose catalogue rows disagree on (category, sub_category)."""
    return (
        product_list.groupBy("product_id")
        .agg(
            _count().alias("rows"),
            F.countDistinct(F.struct("category", "sub_category")).alias("variants"),
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.array_sort(F.collect_set("sub_category")).alias("sub_categories"),
        )
        .where(F.col("variants") > 1)
    )


def top_products_per_category_job(spark, base):
    return top_products_per_category(load_order_lines(spark, base))


def loss_making_products_job(spark, base):
    return loss_making_products(load_order_lines(spark, base))


def product_pair_affinity_job(spark, base):
    return product_pair_affinity(load_order_lines(spark, base))


def product_co_purchase_components_job(spark, base):
    return product_co_purchase_components(load_order_lines(spark, base))


def heavy_hitter_products_job(spark, base):
    return heavy_hitter_products(read_table(spark, base, ORDER_RECORDS))


def product_conflicts_job(spark, base):
    return product_conflicts(read_table(spark, base, PRODUCT_LIST))


# Reference SQL (DuckDB) for the product analytics.
TOP_PRODUCTS_PER_CATEGORY_SQL = LAYERS_SQL + """
SELECT Category, rank, ProductID, lines, CAST(Profit AS DOUBLE) AS Profit FROM (
  SELECT Category, ProductID, count(*) AS lines, sum(Money) AS Profit,
         CAST(row_number() OVER (PARTITION BY Category ORDER BY sum(Money) DESC NULLS LAST, ProductID ASC NULLS LAST)
              AS INTEGER) AS rank
  FROM wide_lines GROUP BY Category, ProductID
) WHERE rank <= 5
"""

LOSS_MAKING_PRODUCTS_SQL = LAYERS_SQL + """
SELECT ProductID, count(*) AS lines, count(*) FILTER (WHERE Money < 0) AS loss_lines,
       CAST(sum(Money) AS DOUBLE) AS Profit
FROM wide_lines GROUP BY ProductID HAVING sum(Money) < 0
"""

PRODUCT_PAIR_AFFINITY_SQL = LAYERS_SQL + """
, b AS (SELECT DISTINCT OrderID, ProductID FROM wide_lines WHERE OrderID IS NOT NULL)
, n AS (SELECT ProductID, count(*) AS n FROM b GROUP BY 1)
, t AS (SELECT count(DISTINCT OrderID) AS T FROM b)
, p AS (
  SELECT x.ProductID AS product_a, y.ProductID AS product_b, count(*) AS together
  FROM b x JOIN b y ON x.OrderID = y.OrderID AND x.ProductID < y.ProductID
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, together, together / T AS support, together / na.n AS confidence_ab,
       together / nb.n AS confidence_ba, (together / T) / ((na.n / T) * (nb.n / T)) AS lift
FROM p JOIN n na ON na.ProductID = p.product_a JOIN n nb ON nb.ProductID = p.product_b, t
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS rows FROM order_records WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, CAST(rows AS DOUBLE) AS approx_rows FROM c
WHERE rows >= 0.01 * (SELECT sum(rows) FROM c)
"""

PRODUCT_CONFLICTS_SQL = """
SELECT product_id, count(*) AS rows, count(DISTINCT (category, sub_category)) AS variants,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories,
       list_sort(list(DISTINCT sub_category) FILTER (WHERE sub_category IS NOT NULL)) AS sub_categories
FROM product_list GROUP BY product_id HAVING count(DISTINCT (category, sub_category)) > 1
"""

PRODUCT_CO_PURCHASE_COMPONENTS_SQL = LAYERS_SQL.replace("WITH raw_orders AS", "WITH RECURSIVE raw_orders AS", 1) + """
, b AS (SELECT DISTINCT OrderID, ProductID FROM wide_lines WHERE OrderID IS NOT NULL)
, nodes AS (SELECT DISTINCT ProductID FROM wide_lines)
, links AS (SELECT DISTINCT x.ProductID AS a, y.ProductID AS z FROM b x JOIN b y ON x.OrderID = y.OrderID)
, reach(node, label) AS (
  SELECT ProductID, ProductID FROM nodes
  UNION
  SELECT l.z, r.label FROM reach r JOIN links l ON l.a = r.node
)
, comp AS (SELECT node AS ProductID, min(label) AS component FROM reach GROUP BY node)
SELECT ProductID, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
