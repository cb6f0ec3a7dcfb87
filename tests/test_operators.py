"""Distributed numbering, ranking, top-k and components against brute force."""

import random

from pyspark.sql import functions as F

from marginkit.operators.joins import fits_broadcast
from marginkit.operators.ordering import measure_order, top_k_per_group, with_position, with_rank
from marginkit.plans.products import product_co_purchase_components


def _values(n=500, seed=7):
    rng = random.Random(seed)
    return [(f"k{i:04d}", rng.choice([None, rng.randint(-20, 20)])) for i in range(n)]


def test_positions_follow_the_order_across_partitions(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "key string, v int").repartition(7)
    got = {r["key"]: r["position"] for r in with_position(df, measure_order("v", ["key"])).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {key: i + 1 for i, (key, _) in enumerate(expected)}


def test_global_rank_counts_rows_strictly_before(spark):
    rows = [r for r in _values() if r[1] is not None]
    df = spark.createDataFrame(rows, "key string, v int").repartition(5)
    got = {r["key"]: r["rank"] for r in with_rank(df, F.asc("v")).collect()}
    for key, v in rows:
        assert got[key] == 1 + sum(1 for _, w in rows if w < v)


def test_top_k_per_group_matches_sorting_each_group(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), f"n{i:03d}", rng.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, name string, v int")
    got = top_k_per_group(df, ["g"], measure_order("v", ["name"]), 5, spread=["name"], buckets=8)
    got = sorted((r["g"] or "", r["rank"], r["name"]) for r in got.collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(g or "", i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(expected)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    products = [f"P{i:03d}" for i in range(60)]
    lines = []
    for order in range(40):
        for p in rng.sample(products, rng.randint(1, 3)):
            lines.append((f"O{order}", p))
    lines += [(None, "P999")]  # a product whose only line has no order id
    df = spark.createDataFrame(lines, "OrderID string, ProductID string")
    got = {r["ProductID"]: (r["component"], r["component_size"]) for r in product_co_purchase_components(df).collect()}
    nodes = {p for _, p in lines}
    pairs = []
    by_order = {}
    for o, p in lines:
        if o is not None:
            by_order.setdefault(o, []).append(p)
    for members in by_order.values():
        pairs += [(members[0], m) for m in members[1:]]
    roots = _union_find(pairs, nodes)
    sizes = {}
    for n, r in roots.items():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {n: (r, sizes[r]) for n, r in roots.items()}


def test_broadcast_check_is_bounded(spark):
    small = spark.range(10).withColumn("s", F.lit("x"))
    assert fits_broadcast(small, max_rows=10)
    assert not fits_broadcast(small, max_rows=9)
    assert not fits_broadcast(small, max_rows=100, max_bytes=50)


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    from marginkit.operators.joins import hot_keys, join_dimension, salted_join

    # Made-up skewed fact: one key holds a third of the rows; dimension keys repeat.
    fact = spark.createDataFrame(
        [("hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(3000)] + [(None, -1)], "key string, v int"
    )
    dim = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("zz", "d")], "dkey string, attr string")
    assert hot_keys(fact, "key", "v", share=0.2, fraction=1.0) == {"key": ["hot"], "v": []}
    for how in ("inner", "left"):
        salted = salted_join(fact, dim, "key", "dkey", ["hot"], salts=8, how=how)
        plain = fact.join(dim, F.col("key") == F.col("dkey"), how)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    forced = join_dimension(fact, dim, "key", "dkey", max_rows=1)
    assert forced.count() == fact.join(dim, F.col("key") == F.col("dkey")).count()


def test_left_join_spreads_rows_without_a_key(spark):
    from marginkit.operators.joins import join_dimension

    fact = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, "a").alias("key"))
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "dkey string, v int")
    joined = join_dimension(fact, dim, "key", "dkey", how="left", max_rows=0)
    assert joined.count() == 4000 and joined.where("v = 1").count() == 1000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plain = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = join_dimension(fact, dim, "key", "dkey", how="left", max_rows=0)
        tasks = joined.where("key is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", plain)
    assert len(tasks) > 2
