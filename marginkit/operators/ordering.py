"""Deterministic report orders, global positions and per-group top-k.

Reports sort by a measure descending with nulls last and break every tie by
their group keys ascending (binary text order, nulls last), so each report has
exactly one correct order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.session import storage_root

PART = "_mk_part"
LOCAL = "_mk_local"
OFFSET = "_mk_offset"
BUCKET = "_mk_bucket"


def measure_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending (nulls last), then each key ascending (nulls last)."""
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]


def _numbered(df: DataFrame, order: Sequence[Column], numbering, name: str) -> DataFrame:
    """Apply a window numbering over the whole frame without one big task.

    Rows are range-partitioned on the order (equal values land in the same
    partition), numbered inside each partition, and shifted by the row counts of
    the earlier partitions.  The offsets table has one row per partition, so
    broadcasting it is bounded by the partition count.  The numbered rows are
    checkpointed once, so the offsets and the rows they shift come from the
    same range partitioning.
    """
    storage_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id())
    local = ranged.withColumn(LOCAL, numbering.over(Window.partitionBy(PART).orderBy(*order))).checkpoint()
    offsets = (
        local.groupBy(PART)
        .agg(F.count(F.lit(1)).alias("_mk_size"))
        .select(
            PART,
            F.coalesce(
                F.sum("_mk_size").over(
                    Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias(OFFSET),
        )
    )
    return (
        local.join(F.broadcast(offsets), PART)
        .withColumn(name, F.col(OFFSET) + F.col(LOCAL))
        .drop(PART, LOCAL, OFFSET)
    )


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (ties must already be broken by the order)."""
    return _numbered(df, order, F.row_number(), name).withColumn(name, F.col(name).cast("int"))


def with_rank(df: DataFrame, order: Column, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole frame: 1 + the number of rows strictly before."""
    return _numbered(df, [order], F.rank(), name)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    spread: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    A group may be huge (one year of a skewed report), so ranking runs in two
    rounds: first within (group, hash bucket of ``spread`` columns), keeping k
    rows per bucket, then within the group over at most ``k * buckets``
    candidates.  The result is exact because a group's top k rows are each in
    their own bucket's top k.
    """
    frame = df
    if spread:
        frame = frame.withColumn(BUCKET, F.pmod(F.xxhash64(*spread), F.lit(buckets)))
        local = Window.partitionBy(*groups, BUCKET).orderBy(*order)
        frame = (
            frame.withColumn(name, F.row_number().over(local))
            .where(F.col(name) <= k)
            .drop(name, BUCKET)
        )
    final = Window.partitionBy(*groups).orderBy(*order)
    return frame.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k)
