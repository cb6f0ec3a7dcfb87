"""Products that the same customers buy, by vectors learned from purchase counts.

The table of customers by products is almost empty.  Alternating least squares
factors it into short vectors without ever building it; products whose vectors
point the same way attract the same customers, also if no one has bought both.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.operators.ordering import top_k_per_group, with_position
from marginkit.plans.layers import load_enriched_orders
from marginkit.session import storage_root


def purchase_counts(lines: DataFrame) -> DataFrame:
    """In how many orders each customer bought each product; repeated lines change nothing."""
    orders = lines.where("CustomerID is not null and ProductID is not null").select("CustomerID", "ProductID", "OrderID")
    return orders.distinct().groupBy("CustomerID", "ProductID").agg(F.count("*").alias("orders"))


def product_vectors(counts: DataFrame, length: int = 16, passes: int = 10, seed: int = 7) -> DataFrame:
    """ProductID and its learned ``vector`` of length 1, for every product bought."""
    storage_root(counts.sparkSession)
    counts = counts.checkpoint()
    if counts.isEmpty():
        return counts.select("ProductID", F.array(F.lit(0.0)).alias("vector"))
    customers = with_position(counts.select("CustomerID").distinct(), [F.col("CustomerID")], "customer")
    products = with_position(counts.select("ProductID").distinct(), [F.col("ProductID")], "product").checkpoint()
    rated = counts.join(customers, "CustomerID").join(products, "ProductID")
    model = ALS(
        rank=length, maxIter=passes, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed, checkpointInterval=5,
        userCol="customer", itemCol="product", ratingCol="weight",
    ).fit(rated.select("customer", "product", F.log1p("orders").cast("float").alias("weight")))
    size = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("features", lambda x: F.when(F.col("size") > 0, x / F.col("size")).otherwise(F.lit(0.0)))
    learned = model.itemFactors.withColumn("size", size).select(F.col("id").alias("product"), unit.alias("vector"))
    return products.join(learned, "product").select("ProductID", "vector")


def _nearest(most: int):
    def nearest(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"ProductID": [], "similar_product": [], "similarity": []})
        near = np.stack(own["vector"]) @ np.stack(others["vector"]).T
        near[own["ProductID"].to_numpy()[:, None] == others["ProductID"].to_numpy()[None]] = -np.inf
        # Ties go to the smaller id, so columns are ranked in its order.
        near = near[:, np.argsort(others["ProductID"].to_numpy())].round(9)
        names = np.sort(others["ProductID"].to_numpy())
        best = np.argsort(-near, axis=1, kind="stable")[:, :most]
        found = pd.DataFrame(
            {
                "ProductID": np.repeat(own["ProductID"].to_numpy(), best.shape[1]),
                "similar_product": names[best].ravel(),
                "similarity": np.take_along_axis(near, best, axis=1).ravel(),
            }
        )
        return found[np.isfinite(found["similarity"])]

    return nearest


def similar_products(vectors: DataFrame, most: int = 10, block: int = 2048) -> DataFrame:
    """Each product's ``most`` similar others by cosine, ranked from 1, ties to the smaller id.

    Products are compared as matrices, ``block`` by ``block``, so no task needs
    them all at once.
    """
    vectors = vectors.checkpoint()
    blocks = -(-vectors.count() // block) or 1
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = F.pmod(F.xxhash64("ProductID"), F.lit(blocks)).cast("int")
    own = vectors.select("*", mine.alias("own"), every.alias("other"))
    others = vectors.select("*", mine.alias("other"), every.alias("own"))
    found = (
        own.groupBy("own", "other")
        .cogroup(others.groupBy("own", "other"))
        .applyInPandas(_nearest(most), "ProductID string, similar_product string, similarity double")
    )
    ranked = top_k_per_group(found, ["ProductID"], [F.desc("similarity"), F.asc("similar_product")], most)
    return ranked.select("ProductID", "rank", "similar_product", "similarity")


def product_co_purchase_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten most similar products of every product that was ever sold."""
    return similar_products(product_vectors(purchase_counts(load_enriched_orders(spark, base))))
