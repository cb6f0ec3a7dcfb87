"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.session import storage_root


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 200) -> DataFrame:
    """One row (``node``, ``component``) per node of ``links``; a component is named by its smallest node.

    Each round every node takes the smallest label around it and then that
    label's own label, which halves the way still to go.  Labels are
    checkpointed each round, so lineage stays short.  Links with a null end
    are ignored; a link from a node to itself makes a component of one.
    """
    storage_root(links.sparkSession)
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    edges = ends.union(ends.select("other", "node")).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("label")).checkpoint()
    for _ in range(max_rounds):
        around = (
            edges.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("near"))
        )
        spread = labels.join(around, "node").select(
            "node", F.least("label", "near").alias("new"), F.col("label").alias("old")
        )
        parent = labels.select(F.col("node").alias("new"), F.col("label").alias("beyond"))
        moved = spread.join(parent, "new").select("node", F.least("new", "beyond").alias("label"), "old").checkpoint()
        labels = moved.drop("old")
        if moved.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
