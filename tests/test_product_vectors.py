"""Learned product vectors on made-up customers with clear tastes, and exact search among vectors."""

import random

import numpy as np

from marginkit.plans.product_vectors import (
    product_co_purchase_embeddings_job,
    product_vectors,
    purchase_counts,
    similar_products,
)

LINES = "CustomerID string, ProductID string, OrderID string"


def test_products_of_one_taste_are_similar(spark):
    rng = random.Random(1)
    rows = []
    for c in range(90):
        taste = "abc"[c % 3]
        rows += [(f"C{c}", f"{taste}{p}", f"O{c}-{p}") for p in rng.sample(range(8), 4)]
    rows += rows[:50] + [(None, "a1", "O"), ("C1", None, "O")]
    counts = purchase_counts(spark.createDataFrame(rows, LINES))
    assert counts.count() == 360 and counts.where("orders != 1").isEmpty()
    found = similar_products(product_vectors(counts, length=3), most=5).collect()
    assert len(found) == 24 * 5
    assert all(r.ProductID[0] == r.similar_product[0] and r.ProductID != r.similar_product for r in found)


def test_search_is_exact_whatever_the_blocks(spark):
    vectors = np.random.default_rng(3).normal(size=(70, 5))
    vectors[9] = vectors[8] = vectors[7]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(f"P{i:02}", v.tolist()) for i, v in enumerate(vectors)], "ProductID string, vector array<double>")
    near = (vectors @ vectors.T).round(9)
    want = set()
    for i in range(70):
        order = sorted((j for j in range(70) if j != i), key=lambda j: (-near[i, j], j))[:4]
        want |= {(f"P{i:02}", rank, f"P{j:02}") for rank, j in enumerate(order, 1)}
    for block in (16, 1000):
        assert {tuple(r)[:3] for r in similar_products(table, 4, block).collect()} == want


def test_stored_and_missing_orders(spark, data_dir):
    found = product_co_purchase_embeddings_job(spark, f"{data_dir}/odd")
    assert found.groupBy("ProductID").count().where("count != 10").isEmpty() and not found.isEmpty()
    assert similar_products(product_vectors(purchase_counts(spark.createDataFrame([], LINES)))).isEmpty()
