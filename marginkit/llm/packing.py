"""Pack tokenized documents into training sequences of several context sizes.

Documents are routed to the smallest context size that holds them, each size is
packed on its own, and the room left in a long window is filled with documents
of the shorter sizes; the last filler is cut so that the window is exactly
full.  Full windows need no padding, so padding is confined to one sequence per
task.  Sequences of one context size are then numbered through and dealt into
training steps that all hold the same number of tokens.

Tokenizing dominates the cost, so the tokenizer's definition is run by the
fastest encoder that gives the same ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from marginkit.llm.words import text_slices
from marginkit.session import fresh_location
from marginkit.sources.tables import read_table

CONTEXT_SIZES = (128, 256, 512, 1024)
STEP_TOKENS = 65_536
END_ID = 0


#: The pieces into which byte-level tokenizers of this family cut a text before merging.
PIECES = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


def byte_level_encoding(definition: str):
    """A fast encoder with exactly the ids of a byte-level tokenizer definition.

    Such files write each byte as one visible character: printable bytes as
    themselves, the others, in order, as the characters from 256 on.
    """
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    content = json.loads(definition)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class Packer:
    """Fills windows from pieces (document number, first token, tokens), longest sizes first."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes = sorted(sizes)
        self.tiers: dict[int, list[tuple[int, int, int]]] = {s: [] for s in self.sizes}

    def add(self, doc: int, start: int, length: int) -> None:
        if length:
            self.tiers[next(s for s in self.sizes if s >= length)].append((doc, start, length))

    def _filler(self, room: int) -> tuple[int, int, int] | None:
        """The longest waiting kind of piece that fits whole, or else the shortest kind, cut."""
        fits = [s for s in self.sizes if self.tiers[s] and self.tiers[s][-1][2] <= room]
        waiting = fits[-1:] or [s for s in self.sizes if self.tiers[s]][:1]
        if not waiting:
            return None
        doc, start, length = self.tiers[waiting[0]].pop()
        if length > room:
            self.add(doc, start + room, length - room)
        return doc, start, min(length, room)

    def windows(self) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Full windows with their pieces; at most one last window stays partly empty."""
        for size in reversed(self.sizes):
            while self.tiers[size]:
                pieces = [self.tiers[size].pop()]
                room = size - pieces[0][2]
                while room and (more := self._filler(room)):
                    pieces.append(more)
                    room -= more[2]
                yield size, pieces


def _pack_task(definition: str, sizes: Sequence[int], end_id: int, schema: pa.Schema, buffer_tokens: int):
    longest = max(sizes)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(definition)
        task = TaskContext.get().partitionId()
        numbers = dict.fromkeys(sizes, 0)
        sequence = task << 32
        ids: list = []
        tokens: list[bytes] = []
        lengths: list[int] = []
        shift: list[int] = []

        def drain(last: bool) -> Iterator[pa.RecordBatch]:
            """Pack what is buffered; the one unfilled window goes back unless this is the end."""
            nonlocal sequence, ids, tokens, lengths, shift
            packer, rows, kept = Packer(sizes), [], []
            full = []
            for d, data in enumerate(tokens):
                count = len(data) // 4
                whole = count - count % longest
                full += [(longest, [(d, s, longest)]) for s in range(0, whole, longest)]
                packer.add(d, whole, count - whole)
            for size, pieces in (w for group in (full, packer.windows()) for w in group):
                used = sum(p[2] for p in pieces)
                if used < size and not last:
                    kept += pieces
                    continue
                size = size if used == size else longest
                at = 0
                for d, s, n in pieces:
                    rows.append(
                        (ids[d], shift[d] + s, n, tokens[d][4 * s : 4 * (s + n)], lengths[d], sequence, at, size,
                         task, numbers[size])
                    )
                    at += n
                sequence += 1
                numbers[size] += 1
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            ids, tokens, lengths, shift = (
                [ids[d] for d, _, _ in kept],
                [tokens[d][4 * s : 4 * (s + n)] for d, s, n in kept],
                [lengths[d] for d, _, _ in kept],
                [shift[d] + s for d, s, _ in kept],
            )
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

        for batch in text_slices(batches, "text", most=2 << 20):
            found = [
                encoding.encode_to_numpy(t or "", allowed_special="all").astype("<u4").tobytes() + end
                for t in batch.column(1).to_pylist()
            ]
            ids += batch.column(0).to_pylist()
            tokens += found
            lengths += [len(x) // 4 for x in found]
            shift += [0] * len(found)
            if sum(map(len, tokens)) // 4 >= buffer_tokens:
                yield from drain(last=False)
        yield from drain(last=True)

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: Sequence[int] = CONTEXT_SIZES,
    step_tokens: int = STEP_TOKENS,
    end_id: int = END_ID,
    buffer_tokens: int = 2_000_000,
) -> DataFrame:
    """Cut and pack all documents; one row per piece of a document in a sequence.

    ``tokenizer`` is the path of a byte-level tokenizer definition, read where
    this function is called.  Each document is its token ids followed by
    ``end_id``.  Columns: the document's id, ``start`` (its ids before the
    piece), ``length``, ``tokens`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``window`` (the sequence's
    padded length) and ``step`` (steps of one window size hold ``step_tokens``
    tokens each, the last one fewer).

    Null and empty texts are a lone end id.  Repeated rows and ids are packed
    each on its own.  No rows give no sequences.  Other columns are ignored.
    The packed rows are stored once in the shared folder, so numbering reads
    the very sequences that are returned, also after an executor is lost.
    """
    spark = docs.sparkSession
    if sorted(sizes) != sorted({s for s in sizes if s & (s - 1) == 0}) or step_tokens % max(sizes):
        raise ValueError("sizes must be distinct powers of two that divide step_tokens")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    piece = StructType(
        [
            StructField("id", rows.schema["id"].dataType),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("tokens", BinaryType()),
            StructField("doc_tokens", LongType()),
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
            StructField("window", IntegerType()),
            StructField("task", LongType()),
            StructField("number", LongType()),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    stored = fresh_location(spark, "packed")
    pack = _pack_task(definition, tuple(sizes), end_id, to_arrow_schema(piece), buffer_tokens)
    rows.mapInArrow(pack, piece).write.option("compression", "zstd").parquet(stored)
    packed = spark.read.schema(piece).parquet(stored)
    # One row per task and window size, so small enough to broadcast: the
    # sequences of that size that earlier tasks made.
    before = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    made = packed.groupBy("window", "task").agg((F.max("number") + 1).alias("made"))
    shifts = made.select("window", "task", F.coalesce(F.sum("made").over(before), F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.col("number")
    return packed.join(F.broadcast(shifts), ["window", "task"]).select(
        F.col("id").alias(id_column),
        "start",
        "length",
        "tokens",
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        F.floor(number * F.col("window") / step_tokens).cast("long").alias("step"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the stored documents with the public 50k byte-level vocabulary; ids as checksums."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step",
    )
