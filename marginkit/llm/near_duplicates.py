"""Join near-duplicate documents through a MinHash LSH forest with exact verification.

Every document becomes the set of its five-word shingles.  A forest of tries
holds MinHash labels, one per tree; documents that share a label prefix are
candidates.  Full labels miss pairs, so prefixes are shortened until a pair at
the asked similarity meets in some tree with the target recall.  The tries are
never built as objects: sorting by prefix brings the leaves below one inner
node together, and a shuffle on the prefix does that across machines.

Documents with equal shingle sets are one node, whatever their number.  The
nodes below a prefix are compared exactly, set against set, in blocks of
bounded size; a block reports link counts and a spanning forest of its links,
so a crowd of similar texts costs rows in proportion to its members, not its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marginkit.llm.words import ALNUM, mixed, runs, split_words, text_slices
from marginkit.operators.components import connected_components
from marginkit.session import fresh_location
from marginkit.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 14
LABEL = 5
RECALL = 0.999
_SET_BITS = np.uint64(44)


def prefix_length(trees: int, label: int, similarity: float, recall: float) -> int:
    """Shorten full labels until pairs of ``similarity`` meet in some tree with chance ``recall``."""
    length = label
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 44-bit values, and where each text's begin."""
    hashes, first = runs(split_words(texts, ALNUM), size)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    both = np.unique((doc << _SET_BITS) | (hashes >> (np.uint64(64) - _SET_BITS)))
    return both & ((np.uint64(1) << _SET_BITS) - np.uint64(1)), np.searchsorted(
        both, np.arange(len(texts) + 1, dtype=np.uint64) << _SET_BITS
    )


def _keys(sets: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """A 16-byte name for each set, equal exactly for equal sets; none for an empty set."""
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return [None] * (len(first) - 1)
    halves = [np.add.reduceat(mixed(sets + np.uint64(k)), first[filled]) for k in (1 << 50, 1 << 51)]
    names = np.stack(halves, axis=1)
    out: list[bytes | None] = [None] * (len(first) - 1)
    for i, name in zip(filled, names, strict=True):
        out[i] = name.tobytes()
    return out


def _sign(size: int, functions: int):
    factors = mixed(np.arange(1, functions + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets, first = _shingle_sets(batch.column("text"), size)
            filled = np.flatnonzero(np.diff(first))
            least = np.zeros((batch.num_rows, functions), dtype="<u4")
            if len(filled):
                for k, factor in enumerate(factors):
                    values = ((sets + np.uint64(1)) * factor >> np.uint64(32)).astype(np.uint32)
                    least[filled, k] = np.minimum.reduceat(values, first[filled])
            yield pa.record_batch(
                {
                    "id": batch.column(0),
                    "key": pa.array(_keys(sets, first), pa.binary()),
                    "shingles": pa.array(np.diff(first)),
                    "label": pa.array([row.tobytes() for row in least], pa.binary()),
                }
            )

    return sign


def _sets(size: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets, first = _shingle_sets(batch.column("text"), size)
            yield pa.record_batch(
                {
                    "key": pa.array(_keys(sets, first), pa.binary()),
                    "set": pa.array([sets[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                }
            )

    return sets_of


def _shared(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """How many members each pair of sets has in common."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], dtype=np.float32)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [low, low + columns])
        part = np.zeros((len(sets), columns), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _verify(similarity: float):
    def verify(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_pylist()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("set")]
        copies = table.column("copies").to_numpy()
        part = table.column("part").to_numpy()
        tree, low, high = (table.column(n)[0].as_py() for n in ("tree", "low", "high"))
        size = np.array([len(s) for s in sets], dtype=np.float64)
        common = _shared(sets)
        near = common >= similarity * (size[:, None] + size[None] - common) - 1e-6
        np.fill_diagonal(near, False)
        if low != high:
            near &= part[:, None] != part[None]
        # A pair counts in the first tree where it meets.
        met = np.stack([np.frombuffer(b.as_buffer(), ">i8") for b in table.column("nodes")])
        for earlier in range(tree):
            near &= met[:, earlier][:, None] != met[:, earlier][None]
        root = np.arange(len(keys))
        while near.any():
            least = np.minimum(root, np.where(near, root[None], len(keys)).min(axis=1))
            if (least == root).all():
                break
            root = least
        linked = np.flatnonzero(near.any(axis=1))
        return pa.table(
            {
                "key": pa.array([keys[i] for i in linked], pa.binary()),
                "links": pa.array((near @ copies.astype(np.float64))[linked].astype(np.int64)),
                "root": pa.array([keys[root[i]] for i in linked], pa.binary()),
            }
        )

    return verify


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    trees: int = TREES,
    label: int = LABEL,
    recall: float = RECALL,
    block: int = 1024,
    block_shingles: int = 2_000_000,
    broadcast_nodes: int = 1_000_000,
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``similarity``.  ``class_id`` is the smallest id among the
    documents connected by links, ``n_links`` how many other documents a
    document is linked to, exact copies included.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
    read as a-z; a text of fewer than ``shingle_words`` words is one shingle.
    Null, empty and wordless texts are linked to nothing and are classes of
    their own.  Repeated rows count as copies of each other.  Other columns
    are ignored.  ``block`` and ``block_shingles`` bound what is compared in
    one go; they change no result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = StructType(
        [
            StructField("id", rows.schema["id"].dataType),
            StructField("key", BinaryType()),
            StructField("shingles", LongType()),
            StructField("label", BinaryType()),
        ]
    )
    stored = fresh_location(spark, "shingle-labels")
    rows.mapInArrow(_sign(shingle_words, trees * label), schema).write.parquet(stored)
    signed = spark.read.schema(schema).parquet(stored)
    prefix = prefix_length(trees, label, similarity, recall)
    nodes = (
        signed.where("key is not null")
        .groupBy("key")
        .agg(
            F.min("id").alias("id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("shingles").alias("shingles"),
            F.first("label").alias("label"),
        )
    )
    below = [
        F.xxhash64(F.lit(t), F.substring("label", 1 + 4 * label * t, 4 * prefix)) for t in range(trees)
    ]
    leaves = nodes.select("key", "id", "copies", "shingles", F.array(*below).alias("met")).select(
        "*", F.posexplode("met").alias("tree", "node")
    )
    # Inner nodes with several texts below; of those with the same texts, the
    # first tree's is enough, for every pair meets there first.
    shared = (
        leaves.groupBy("tree", "node")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("shingles").alias("weight"),
            F.bit_xor(F.xxhash64("key")).alias("who"),
            F.bit_xor(F.xxhash64("key", F.lit(1))).alias("also"),
        )
        .where("members > 1")
        .groupBy("who", "also", "members")
        .agg(F.min(F.struct("tree", "node", "weight")).alias("at"))
        .select("at.*", "members")
    )
    blocks = F.ceil(F.greatest(F.col("members") / block, F.col("weight") / block_shingles)).cast("int")
    met = F.array_join(F.transform("met", lambda x: F.lpad(F.hex(x), 16, "0")), "")
    candidates = (
        leaves.join(shared.withColumn("blocks", blocks), ["tree", "node"])
        .withColumn("part", F.pmod(F.xxhash64("key", F.lit(2)), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "key", "id", "copies", "tree", "node", "part", F.unhex(met).alias("nodes"),
            F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
        )
        .checkpoint()
    )
    wanted = candidates.select("id").distinct()
    if wanted.count() <= broadcast_nodes:
        wanted = F.broadcast(wanted)
    sets = (
        rows.join(wanted, "id", "left_semi")
        .select("text")
        .mapInArrow(_sets(shingle_words), "key binary, set binary")
        .dropDuplicates(["key"])
    )
    verified = (
        candidates.drop("id")
        .join(sets, "key")
        .groupBy("tree", "node", "low", "high")
        .applyInArrow(_verify(similarity), "key binary, links long, root binary")
        .checkpoint()
    )
    links = verified.groupBy("key").agg(F.sum("links").alias("links"))
    group = connected_components(verified, "key", "root").withColumnRenamed("node", "key")
    named = nodes.select("key", "id", "copies").join(links, "key", "left").join(group, "key", "left")
    named = named.withColumn("component", F.coalesce("component", "key"))
    classes = named.groupBy("component").agg(F.min("id").alias("class_id"))
    by_text = named.join(classes, "component").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        signed.select("id", "key")
        .join(by_text, "key", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all stored documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
