"""Approximate nearest neighbours on pruned graphs, one graph per shard of vectors.

A shard is a directed graph.  Vectors enter it in growing batches: a greedy
search through the graph so far proposes neighbours, and pruning keeps the
nearest one and drops those that it leads to anyway, with some slack, so that
edges point in different directions.  Queries walk every shard's graph with a
beam of the best vectors seen, and the shards' answers are merged.

Nearness is the inner product.  One added coordinate gives all vectors of a
shard the same length, which makes the largest inner product the smallest
distance, so the graph is right for vectors of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.session import fresh_location
from marginkit.sources.tables import read_table

DEGREE = 32
BEAM = 64
SLACK = 1.2


class Graph:
    """Vectors (rows of ``points``, all of one length) and their out-edges, -1 where there is none."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.points, self.edges = points, edges

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best points met on a walk for each query, best first, and their products.

        All queries walk in step.  Only the first ``size`` points are known so far.
        """
        size = size or len(self.points)
        rows = np.arange(len(queries))
        beam = min(beam, size)
        best = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
        # Start at points spread over the shard, so that distant groups are reached.
        starts = np.unique(np.linspace(0, size - 1, min(8, size)).astype(int))
        best[:, : len(starts)] = starts
        near[:, : len(starts)] = queries @ self.points[starts].T
        met = np.zeros((len(queries), size), dtype=bool)
        met[:, starts] = True
        left = best >= 0
        while len(live := np.flatnonzero(left.any(axis=1))):
            at = np.where(left[live], near[live], -np.inf).argmax(axis=1)
            left[live, at] = False
            around = self.edges[best[live, at]]
            new = (around >= 0) & ~met[live[:, None], around]
            met[live[:, None], np.where(new, around, best[live, at][:, None])] = True
            product = np.einsum("qd,qkd->qk", queries[live], self.points[around])
            product[~new] = -np.inf
            all_near = np.concatenate([near[live], product], axis=1)
            order = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[live] = np.take_along_axis(all_near, order, 1)
            best[live] = np.take_along_axis(np.concatenate([best[live], around], axis=1), order, 1)
            left[live] = np.take_along_axis(np.concatenate([left[live], new], axis=1), order, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        return best[rows[:, None], order], near[rows[:, None], order]

    def pruned(self, nodes: np.ndarray, proposed: np.ndarray, degree: int, slack: float) -> np.ndarray:
        """Choose up to ``degree`` diverse neighbours of each node from its proposals (-1: none)."""
        length = float(self.points[0] @ self.points[0])
        vectors = self.points[proposed]
        distance = length - np.einsum("nd,ncd->nc", self.points[nodes], vectors)
        open_ = (proposed >= 0) & (proposed != nodes[:, None])
        chosen = np.full((len(nodes), degree), -1)
        rows = np.arange(len(nodes))
        for k in range(degree):
            pick = np.where(open_, distance, np.inf).argmin(axis=1)
            some = open_[rows, pick]
            if not some.any():
                break
            chosen[some, k] = proposed[rows, pick][some]
            between = length - np.einsum("nd,ncd->nc", vectors[rows, pick], vectors)
            # Squared distances, so the slack counts twice.
            open_ &= (slack * slack * between > distance) | ~some[:, None]
            open_[rows, pick] = False
        return chosen


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK) -> Graph:
    """Insert all points, in batches of up to a tenth of what the graph already holds."""
    count = len(points)
    graph = Graph(points, np.full((count, 2 * degree), -1))
    used = np.zeros(count, dtype=np.int64)
    done = min(count, degree)
    everyone = np.arange(done)
    for node in range(done):
        graph.edges[node, : done - 1] = everyone[everyone != node]
    used[:done] = done - 1
    while done < count:
        new = np.arange(done, min(count, done + min(1024, max(16, done // 10))))
        met, _ = graph.search(points[new], beam, done)
        out = graph.pruned(new, met, degree, slack)
        graph.edges[new, :degree] = out
        used[new] = (out >= 0).sum(axis=1)
        # Each edge also leads back; full lists are pruned anew.
        target, source = out.ravel(), np.repeat(new, degree)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        node, start, incoming = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(start, incoming)
        place = used[target] + rank
        fits = np.repeat(used[node] + incoming <= 2 * degree, incoming)
        graph.edges[target[fits], place[fits]] = source[fits]
        used[node] = np.minimum(used[node] + incoming, 2 * degree)
        full = ~fits
        if full.any():
            crowded = np.unique(target[full])
            width = int(rank[full].max()) + 1
            more = np.full((len(crowded), width), -1)
            more[np.searchsorted(crowded, target[full]), rank[full]] = source[full]
            for part in np.array_split(np.arange(len(crowded)), -(-len(crowded) * (width + 2 * degree) // 100_000)):
                own = crowded[part]
                kept = graph.pruned(own, np.concatenate([graph.edges[own], more[part]], axis=1), degree, slack)
                graph.edges[own] = -1
                graph.edges[own, :degree] = kept
                used[own] = (kept >= 0).sum(axis=1)
        done = new[-1] + 1
    return graph


def _vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable vectors with their length as ``size``; others take no part."""
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn(
        "size", F.size("vector")
    )


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def build_index(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
    copies: int = 21,
    degree: int = DEGREE,
    beam: int = BEAM,
) -> DataFrame:
    """Store one graph per shard in the shared folder; every usable vector is in one.

    Equal vectors are one point that lists its ``copies`` smallest ids, which is
    all that an answer of ``copies - 1`` neighbours can hold.  The index knows
    that number and refuses to be asked for more.
    """
    spark = table.sparkSession
    vectors = _vectors(table, id_column, vector_column)
    shards = -(-vectors.count() // shard_rows) or 1
    name = F.xxhash64("vector")
    # Thin out crowds of equal vectors in two steps, so none meets whole in one task.
    few = vectors.withColumn("name", name).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["name", "part"], ["name"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        few = few.withColumn("place", place).where(F.col("place") <= copies)

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("id")
        size = part.column("size")[0].as_py()
        own = _matrix(part.column("vector"), size) + 0.0
        distinct, same = np.unique(own, axis=0, return_inverse=True)
        ids = part.column("id").to_numpy()
        # Enter the graph in an order that has nothing to do with the values.
        shuffled = np.random.default_rng(0).permutation(len(distinct))
        rank = np.argsort(shuffled)[same.ravel()]
        order = np.lexsort((ids, rank))
        points = distinct[shuffled]
        norm = (points**2).sum(axis=1)
        lifted = np.hstack([points, np.sqrt(np.maximum(norm.max() - norm, 0))[:, None]]).astype(np.float32)
        graph = build_graph(lifted, degree, beam)
        return pa.table(
            {
                "size": pa.array([size], pa.int32()),
                "copies": pa.array([copies], pa.int32()),
                "points": [points.astype("<f8").tobytes()],
                "lifted": [lifted.astype("<f4").tobytes()],
                "edges": [graph.edges.astype("<i4").tobytes()],
                "ids": [ids[order].astype("<i8").tobytes()],
                "owned": [np.searchsorted(rank[order], np.arange(len(points) + 1)).astype("<i4").tobytes()],
            }
        )

    stored = fresh_location(spark, "vector-graphs")
    schema = "size int, copies int, points binary, lifted binary, edges binary, ids binary, owned binary"
    few.select("id", "vector", "size", F.pmod("name", F.lit(shards)).alias("shard")).groupBy(
        "size", "shard"
    ).applyInArrow(build, schema).write.parquet(stored)
    return spark.read.schema(schema).parquet(stored)


def nearest(
    index: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 128,
    block_rows: int = 20_000,
) -> DataFrame:
    """The nearest indexed vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are inner products of the original vectors in double precision, ties
    go to the smaller id, and a query never finds its own id.  Queries that are
    null, zero or not finite take no part, and vectors only meet others with as
    many components.  Queries travel to the shards in blocks of ``block_rows``.
    """
    spark = index.sparkSession
    copies = index.agg(F.min("copies")).first()[0]
    if copies is not None and neighbours >= copies:
        raise ValueError(f"this index answers at most {copies - 1} neighbours; build one with copies={neighbours + 1}")
    asked = _vectors(queries, id_column, vector_column)
    blocks = -(-asked.count() // block_rows) or 1
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        by_size = {}
        for size in set(own.column("size").to_pylist()):
            same = own.filter(pc.equal(own.column("size"), size))
            by_size[size] = (same.column("id").to_numpy(), _matrix(same.column("vector"), size))
        sent = spark.sparkContext.broadcast(by_size)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    size = shard["size"]
                    names, vectors = sent.value.get(size, (np.zeros(0, np.int64), np.zeros((0, size))))
                    points = np.frombuffer(shard["points"], "<f8").reshape(-1, size)
                    edges = np.frombuffer(shard["edges"], "<i4").reshape(len(points), -1)
                    graph = Graph(np.frombuffer(shard["lifted"], "<f4").reshape(len(points), -1), edges)
                    ids, owned = np.frombuffer(shard["ids"], "<i8"), np.frombuffer(shard["owned"], "<i4")
                    for low in range(0, len(names), 1024):
                        asked = vectors[low : low + 1024]
                        flat = np.hstack([asked, np.zeros((len(asked), 1))]).astype(np.float32)
                        met, _ = graph.search(flat, max(beam, neighbours + 1))
                        exact = np.einsum("qd,qkd->qk", asked, points[met])
                        exact[met < 0] = -np.inf
                        count = np.where(met >= 0, owned[met + 1] - owned[met], 0).ravel()
                        query = np.repeat(np.repeat(np.arange(len(asked)), met.shape[1]), count)
                        start = np.repeat(owned[met].ravel() - (np.cumsum(count) - count), count)
                        other = ids[np.arange(count.sum()) + start]
                        score = np.repeat(exact.ravel(), count)
                        keep = other != names[low + query]
                        query, other, score = query[keep], other[keep], score[keep]
                        order = np.lexsort((other, -score, query))
                        query, other, score = query[order], other[order], score[order]
                        top = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
                        yield pa.record_batch(
                            {"query_id": names[low + query[top]], "vec_id": other[top], "score": score[top]}
                        )

        part = index.mapInArrow(search, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest stored embeddings of every embedding whose id is divisible by 20."""
    table = read_table(spark, folder, "embeddings")
    return nearest(build_index(table), table.where(F.col("vec_id") % 20 == 0))
