"""Sketch-based estimates stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from marginkit.plans import estimates, layers, products
from marginkit.sources.tables import ORDER_RECORDS, read_table


def test_distinct_customer_estimates_within_five_percent(spark, data_dir):
    raw = layers.raw_orders(read_table(spark, f"{data_dir}/sf0.01", ORDER_RECORDS))
    approx = {r["month"]: r["approx_customers"] for r in estimates.approx_distinct_customers_per_month(raw).collect()}
    exact = raw.where(F.col("order_date").isNotNull()).groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.countDistinct("customer_id").alias("n")
    )
    for row in exact.collect():
        assert abs(approx[row["m"]] - row["n"]) <= 0.05 * row["n"]


def test_quantiles_follow_the_rank_rule(spark, data_dir):
    lines = layers.load_order_lines(spark, f"{data_dir}/sf0.01")
    got = {r["Category"]: r for r in estimates.approx_profit_quantiles(lines).collect()}
    values = {}
    for r in lines.where(F.col("Profit").isNotNull()).select("Category", "Profit").collect():
        values.setdefault(r["Category"], []).append(r["Profit"])
    for category, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[category]["n"] == n
        for name, q in estimates.QUANTILES.items():
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got[category][name]]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 0)


def test_heavy_hitters_threshold(spark, data_dir):
    records = read_table(spark, f"{data_dir}/sf0.01", ORDER_RECORDS)
    got = {r["product_id"]: r["approx_rows"] for r in products.heavy_hitter_products(records).collect()}
    counts = {r["product_id"]: r["count"] for r in records.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    total = sum(counts.values())
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert abs(got[pid] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert pid not in got
