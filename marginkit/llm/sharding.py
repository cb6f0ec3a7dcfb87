"""Shard documents by a k-d tree over their metadata, in column expressions only.

The space of a few text metadata (size, line count, share of spaces, bytes per
character) is split recursively along its widest dimension at the weighted
median, until the leaves hold the wanted bytes.  Medians come from distributed
histograms that zoom in on the bin with the median, so no rows are sorted or
collected.  Every dimension is a function of the text, so equal texts share a
leaf.  A text whose copies fill a good part of a shard can't be split; such
texts are placed first, and the tree fills up what they leave.

Every level stores each row's node, and the splits travel to the rows as a small
table, so that plans stay as short for thousands of leaves as for two.
"""

from __future__ import annotations

import heapq
import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.session import fresh_location
from marginkit.sources.tables import read_table

BINS = 1024
HEAVY = 0.02
_LEVELS = 1 << 30


def _dimensions(text: Column) -> dict[str, Column]:
    chars, size = F.length(text), F.octet_length(text)

    def number_of(mark: str) -> Column:
        return chars - F.length(F.replace(text, F.lit(mark), F.lit("")))

    return {
        "d_size": F.log2(size + F.lit(1.0)),
        "d_lines": F.log2(number_of("\n") + F.lit(1.0)),
        "d_spaces": number_of(" ") / F.greatest(chars, F.lit(1)),
        "d_script": size / F.greatest(chars, F.lit(1)),
    }


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of few rows that the plan itself carries."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _place_heavy(weights: list[tuple[int, int]], leaves: int, total: int) -> tuple[list[dict], list[float]]:
    """A leaf for each heavy text, and the bytes each leaf may still take so that all end up level."""
    emptiest = [(0, leaf) for leaf in range(leaves)]
    where = []
    for key, weight in sorted(weights, key=lambda x: (-x[1], x[0])):
        placed, leaf = emptiest[0]
        heapq.heapreplace(emptiest, (placed + weight, leaf))
        where.append({"text_key": key, "leaf": leaf})
    emptiest.sort()
    rest, level = total - sum(placed for placed, _ in emptiest), 0.0
    taken = list(accumulate(placed for placed, _ in emptiest))
    for k in range(leaves, 0, -1):
        level = (rest + taken[k - 1]) / k
        if level >= emptiest[k - 1][0]:
            break
    capacity = [0.0] * leaves
    for placed, leaf in emptiest:
        capacity[leaf] = max(0.0, level - placed)
    return where, capacity


def _medians(placed: DataFrame, aims: dict[int, float], exact: float) -> dict[int, int]:
    """For each node the position below which about ``aims`` of its weight lies.

    Every round counts weight in bins of the range that holds the aim, and goes
    on in the bin where it is reached, until that bin weighs little.
    """
    cuts = dict.fromkeys(aims, 0)
    open_nodes = {node: (0, _LEVELS << 32, 0) for node in aims}
    so_far = Window.partitionBy("node").orderBy("bin")
    while open_nodes:
        ranges = [
            {"node": node, "low": low, "width": max(1, -(-(high - low) // BINS)), "before": before, "aim": aims[node]}
            for node, (low, high, before) in open_nodes.items()
        ]
        table = _small_table(placed.sparkSession, ranges, "node int, low long, width long, before long, aim double")
        reached = (
            placed.join(F.broadcast(table), "node")
            .withColumn("bin", F.floor((F.col("position") - F.col("low")) / F.col("width")))
            .where((F.col("position") >= F.col("low")) & (F.col("bin") < BINS))
            .groupBy("node", "low", "width", "before", "aim", "bin")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("upto", F.col("before") + F.sum("weight").over(so_far))
            .where("upto >= aim")
            .groupBy("node", "low", "width", "aim")
            .agg(F.min(F.struct("bin", "weight", "upto")).alias("at"))
        )
        # A node without rows is in no answer and needs no cut.
        answers = reached.collect()
        open_nodes = {}
        for r in answers:
            start, before = r.low + r.at.bin * r.width, r.at.upto - r.at.weight
            if r.at.weight > exact and r.width > 1:
                open_nodes[r.node] = (start, start + r.width, before)
            else:
                cuts[r.node] = start if r.aim - before < r.at.upto - r.aim else start + r.width
    return cuts


def _split(rows: DataFrame, ends: dict[int, int], capacity: list[float], names: list[str], exact: float) -> DataFrame:
    """Halve every node that has several leaves, along its widest dimension.

    A node is named for its first leaf, and ``ends`` says where its leaves end.
    """
    extents = [f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]
    found = {r.node: r for r in rows.groupBy("node").agg(F.sum("weight").alias("weight"), *extents).collect()}
    whole = {
        n: max(r[f"max_{n}"] for r in found.values()) - min(r[f"min_{n}"] for r in found.values()) if found else 0.0
        for n in names
    }
    splits, aims = [], {}
    for node, end in list(ends.items()):
        if end - node == 1:
            continue
        middle = (node + end) // 2
        ends.update({node: middle, middle: end})
        if node not in found:
            continue
        own = found[node]
        name = max(names, key=lambda n: (own[f"max_{n}"] - own[f"min_{n}"]) / (whole[n] or 1.0))
        low = own[f"min_{name}"]
        extent = (own[f"max_{name}"] - low) or 1.0
        splits.append({"node": node, "middle": middle, "dimension": names.index(name), "least": low, "extent": extent})
        aims[node] = own.weight * sum(capacity[node:middle]) / (sum(capacity[node:end]) or 1.0)
    spark = rows.sparkSession
    table = _small_table(spark, splits, "node int, middle int, dimension int, least double, extent double")
    value = F.get(F.array(*names), F.col("dimension"))
    step = F.floor((value - F.col("least")) / F.col("extent") * (_LEVELS - 1)).cast("long")
    # Ties in the dimension are ordered by the text's hash.
    position = F.shiftleft(step, 32) + F.col("text_key").bitwiseAND(F.lit((1 << 32) - 1))
    placed = rows.join(F.broadcast(table), "node", "left").withColumn("position", position)
    cuts = _medians(placed.where("middle is not null").select("node", "position", "weight"), aims, exact)
    cut = _small_table(spark, [{"node": n, "cut": c} for n, c in cuts.items()], "node int, cut long")
    stored = fresh_location(spark, "tree-level")
    placed.join(F.broadcast(cut), "node", "left").withColumn(
        "node", F.when(F.col("position") >= F.col("cut"), F.col("middle")).otherwise(F.col("node"))
    ).select(rows.columns).write.parquet(stored)
    return spark.read.parquet(stored)


def kd_shards(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shards: int | None = 8,
    target_bytes: int = 1 << 30,
    block_rows: int = 10_000,
) -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and its ``slot`` there.

    ``size`` is the text's UTF-8 bytes plus 1.  There are ``shards`` leaves, or,
    if that is None, as many as ``target_bytes`` asks for.  Shards are near
    equal in size; equal texts share a shard, and a null text is an empty one.
    Slots count from 0 without gaps in every shard.  Repeated rows get slots of
    their own.  No rows give no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    stored = fresh_location(spark, "document-metadata")
    docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).select(
        "id",
        (F.octet_length(text) + 1).cast("long").alias("weight"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        *[c.cast("double").alias(n) for n, c in _dimensions(text).items()],
        F.lit(0).alias("node"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    names = [n for n in rows.columns if n.startswith("d_")]
    total, count = rows.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count(F.lit(1))).first()
    leaves = shards or max(1, -(-total // target_bytes))
    share = total / leaves
    # At most leaves / HEAVY texts can weigh that much.
    heavy = rows.groupBy("text_key").agg(F.sum("weight").alias("weight")).where(F.col("weight") > F.lit(HEAVY * share))
    where, capacity = _place_heavy([tuple(r) for r in heavy.collect()], leaves, total)
    fixed = F.broadcast(_small_table(spark, where, "text_key long, leaf int"))
    tree = rows.join(fixed, "text_key", "left_anti")
    ends = {0: leaves}
    while any(end - node > 1 for node, end in ends.items()):
        tree = _split(tree, ends, capacity, names, exact=share / 1000)
    placed = rows.join(fixed, "text_key").withColumn("node", F.col("leaf")).select(tree.columns).unionByName(tree)
    blocks = -(-count // block_rows) or 1
    sharded = placed.select("id", "weight", "text_crc32", F.col("node").alias("shard")).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(blocks))
    )
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        sharded.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_crc32"))
    return (
        sharded.withColumn("place", inside)
        .join(shifts, ["shard", "block"])
        .select(
            F.col("id").alias(id_column),
            F.col("weight").alias("size"),
            "text_crc32",
            "shard",
            (F.col("before") + F.col("place") - 1).alias("slot"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in eight shards of near equal bytes."""
    return kd_shards(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
