"""Score texts with a two-word language model held in a Bloom filter.

The filter stores counts on a logarithmic scale: a word or word pair seen often
enough for level k is entered k times, once for each level, and its count is
read back by asking for level after level until one is missing.  Levels take a
few bits per entry, so the model of a sizeable corpus fits into every worker.
The filter is stored in ranges of hashes.  It is broadcast if its measured size
allows; a larger one stays where it is and the texts' words and pairs are sent
to the ranges instead, which gives the same levels.

A filter sometimes takes an absent pair for one seen once, and a word can be
followed by so many others that these mistakes would outweigh the pairs that are
really there.  How often the filter errs is measured when it is filled.  A pair
then raises a word's chance by no more than that error rate allows, and the
chances after each word are brought back to a sum of one (``Smoothing``).

The corpus is encoded once into blocks: a sorted dictionary of word hashes and
one number per word.  Counting, filling the filter and scoring all read these
blocks.  Exact word counts come back to each block, one packed row per block
and range of hashes, and give the plain baseline score beside the model's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm.words import SPACED, mixed, split_words, text_slices
from marginkit.session import fresh_location
from marginkit.sources.tables import read_table

END = np.uint64(0x454E44 << 8)
#: Bits of a word's name in a dictionary, and of a word's or pair's in the filter.
WORD_BITS, KEY_BITS = 56, 48
#: Room per filter entry.  Its four bits lie in one 64-bit cell, so that asking for
#: it reads memory once; one absent pair in fifty is taken for present.
ENTRY_BITS = 10
#: The cell with two of an entry's bits set, by the twelve hash bits that choose them.
TWO_BITS = np.array([1 << (i & 63) | 1 << (i >> 6) for i in range(1 << 12)], dtype=np.uint64)
#: Keys asked of each part of the filter to measure how often it errs.
PROBES = 1 << 15
#: Shares of the word model in the mixture; the best one is chosen by leaving each text's own counts out.
MIXTURES = (0.3, 0.5, 0.7, 0.85, 0.95, 0.99)


def _levels() -> np.ndarray:
    """Smallest count of each level: every count at first, then steps of a fifth."""
    out = [1]
    while out[-1] < 1 << 60:
        out.append(max(out[-1] + 1, int(out[-1] * 1.2)))
    return np.array(out, dtype=np.float64)


LEVELS = _levels()
#: The count that a level stands for: the middle of its range.
MIDDLES = np.concatenate(([0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2))


def _keys(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """48-bit names of words or word pairs."""
    pair = first + np.uint64(1) if second is None else first * np.uint64(0x9E3779B97F4A7C15) + second
    return mixed(pair) >> np.uint64(64 - KEY_BITS)


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """Whole numbers with their bytes of one rank together, which compress well."""
    return values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _numbers(data, width: int = 8) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(f"<u{width}").ravel()


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as the differences between them."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpack(data) -> np.ndarray:
    return np.cumsum(_numbers(data), dtype=np.uint64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches one at a time; binary values stay where they are."""
    for batch in batches:
        for i in range(batch.num_rows):
            values = {n: c[i] for n, c in zip(batch.schema.names, batch.columns, strict=True)}
            yield {n: v.as_buffer() if pa.types.is_binary(v.type) else v for n, v in values.items()}


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts, with their total counts."""
    every, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    opens = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else order
    return every[opens], np.add.reduceat(count, opens) if len(every) else count


class Filter(NamedTuple):
    """Bloom filters of all hash ranges end to end: their cells, and where each begins."""

    cells: np.ndarray
    begin: np.ndarray

    @classmethod
    def of(cls, parts: pa.Table, buckets: Iterable[int]) -> Filter:
        own = dict(zip(parts.column("bucket").to_pylist(), parts.column("cells"), strict=True))
        data = [np.frombuffer(own[b].as_buffer() if b in own else b"", "<u8") for b in buckets]
        return cls(np.concatenate(data), np.concatenate(([0], np.cumsum([len(d) for d in data]))))

    def level(self, keys: np.ndarray) -> np.ndarray:
        """How many levels in a row the filter holds of each key."""
        bucket = (keys * np.uint64(len(self.begin) - 1) >> np.uint64(KEY_BITS)).astype(np.int64)
        begin, size = self.begin[bucket], self.begin[bucket + 1] - self.begin[bucket]
        level = np.zeros(len(keys), dtype=np.int64)
        live = np.flatnonzero(size > 0)
        for k in range(1, len(LEVELS)):
            cell, first, second = _place(keys[live], k, size[live])
            wanted = TWO_BITS[first] | TWO_BITS[second]
            live = live[self.cells[begin[live] + cell] & wanted == wanted]
            if not len(live):
                break
            level[live] = k
        return level


def _place(keys: np.ndarray, level: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each key's entry for a level, and twice twelve bits that choose places in it."""
    name = mixed(keys << np.uint64(8) | np.uint64(level))
    cell = (name >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)
    return cell.astype(np.int64), name & np.uint64(4095), name >> np.uint64(12) & np.uint64(4095)


def encode_corpus(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store ``docs`` as blocks of numbered words and return them."""
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), held_out.alias("held_out")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", most=4 << 20):
            found = split_words(batch.column(1), SPACED)
            tokens = np.insert(found.hash, found.first[1:], END)
            first = found.first + np.arange(batch.num_rows + 1)
            words, number = np.unique(tokens >> np.uint64(64 - WORD_BITS), return_inverse=True)
            known = np.repeat(~batch.column(2).to_numpy(zero_copy_only=False), np.diff(first))
            yield pa.record_batch(
                {
                    "block": pa.array([block]),
                    "ids": pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                    "held_out": pa.ListArray.from_arrays([0, batch.num_rows], batch.column(2)),
                    "first": [first.astype("<i8").tobytes()],
                    "words": [_pack(words)],
                    "seen": [_planes(np.bincount(number[known], minlength=len(words)))],
                    "numbers": [_planes(number, 4)],
                    "n_tokens": pa.array([len(tokens)]),
                }
            )
            block += 1

    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"block long, ids array<{kind}>, held_out array<boolean>, first binary, words binary, seen binary, "
        "numbers binary, n_tokens long"
    )
    stored = fresh_location(spark, "encoded-corpus")
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(stored)
    return spark.read.schema(schema).parquet(stored)


def _edges(buckets: int, bits: int) -> np.ndarray:
    """Where each range of keys begins."""
    return np.array([-(-(b << bits) // buckets) for b in range(buckets + 1)], dtype=np.uint64)


def count_words(blocks: DataFrame, buckets: int) -> DataFrame:
    """Corpus counts of every block's words, packed by block and range of hashes.

    One more row per range has no block but the range's ``tokens`` and the number
    of its words at each level of counts.
    """
    edges = _edges(buckets, WORD_BITS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, seen = _unpack(row["words"]), _numbers(row["seen"])
            cut = np.searchsorted(words, edges)
            parts = [(b, _pack(words[i:j]), _planes(seen[i:j])) for b, (i, j) in enumerate(zip(cut, cut[1:])) if j > i]
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"], len(parts)),
                    "bucket": pa.array([p[0] for p in parts], pa.int32()),
                    "words": pa.array([p[1] for p in parts], pa.binary()),
                    "seen": pa.array([p[2] for p in parts], pa.binary()),
                }
            )

    def total(part: pa.Table) -> pa.Table:
        words = [_unpack(w.as_buffer()) for w in part.column("words")]
        seen = [_numbers(s.as_buffer()).astype(np.int64) for s in part.column("seen")]
        every, count = _summed(words, seen)
        totals = [_planes(count[np.searchsorted(every, w)]) for w in words]
        return pa.table(
            {
                "block": pa.array([*part.column("block").to_pylist(), None], pa.int64()),
                "bucket": pa.array([part.column("bucket")[0].as_py()] * (len(words) + 1), pa.int32()),
                "totals": pa.array([*totals, None], pa.binary()),
                "spectrum": pa.array(
                    [None] * len(words) + [np.bincount(np.searchsorted(LEVELS, count[count > 0], "right"))],
                    pa.list_(pa.int64()),
                ),
                "tokens": pa.array([None] * len(words) + [int(count.sum())], pa.int64()),
            }
        )

    dealt = blocks.select("block", "words", "seen").mapInArrow(deal, "block long, bucket int, words binary, seen binary")
    return dealt.groupBy("bucket").applyInArrow(
        total, "block long, bucket int, totals binary, spectrum array<long>, tokens long"
    )


class Block(NamedTuple):
    """Words of some texts as numbers into a dictionary; a text's first word follows an end."""

    words: np.ndarray
    number: np.ndarray
    before: np.ndarray
    first: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        words, number = _unpack(row["words"]), _numbers(row["numbers"], 4).view(np.int32)
        end = np.searchsorted(words, END >> np.uint64(64 - WORD_BITS))
        first = np.frombuffer(row["first"], "<i8")
        known = ~row["held_out"].values.to_numpy(zero_copy_only=False)
        return cls(words, number, np.append(np.int32(end), number[:-1]), first, np.repeat(known, np.diff(first)))

    def pairs(self) -> np.ndarray:
        """Key of each word with the one before it."""
        return _keys(self.words[self.before], self.words[self.number])

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All keys once, in order, and where those of the dictionary and of each pair stand."""
        keys, at = np.unique(np.concatenate([_keys(self.words), self.pairs()]), return_inverse=True)
        return keys, at[: len(self.words)], at[len(self.words) :]


def fill_filter(blocks: DataFrame, buckets: int) -> DataFrame:
    """Count words and pairs over the corpus and enter them all; each range of keys stores its own part."""
    edges = _edges(buckets, KEY_BITS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, seen = Block.of(row), _numbers(row["seen"])
            own = _keys(block.words[seen > 0])
            order = np.argsort(own)
            grams = [
                (1, own[order], seen[seen > 0][order]),
                (2, *np.unique(block.pairs()[block.known], return_counts=True)),
            ]
            for size, keys, count in grams:
                cut = np.searchsorted(keys, edges)
                parts = [(b, i, j) for b, (i, j) in enumerate(zip(cut, cut[1:])) if j > i]
                yield pa.record_batch(
                    {
                        "bucket": pa.array([b for b, _, _ in parts], pa.int32()),
                        "size": pa.array([size] * len(parts), pa.int32()),
                        "keys": pa.array([_pack(keys[i:j]) for _, i, j in parts], pa.binary()),
                        "count": pa.array([_planes(count[i:j]) for _, i, j in parts], pa.binary()),
                    }
                )

    def fill(part: pa.Table) -> pa.Table:
        entered = []
        for size in (1, 2):
            own = part.filter(pa.array(part.column("size").to_numpy() == size))
            if own.num_rows:
                counts = [_numbers(c.as_buffer()).astype(np.int64) for c in own.column("count")]
                keys, count = _summed([_unpack(k.as_buffer()) for k in own.column("keys")], counts)
                entered.append((keys, np.searchsorted(LEVELS, count, "right")))
        total = sum(int(level.sum()) for _, level in entered)
        size = total * ENTRY_BITS // 64 + 1
        bits = np.zeros(64 * size, dtype=bool)
        for keys, level in entered:
            for k in range(1, int(level.max(initial=0)) + 1):
                cell, *places = _place(keys[level >= k], k, size)
                for place in places:
                    for bit in (place & np.uint64(63), place >> np.uint64(6)):
                        bits[64 * cell + bit.astype(np.int64)] = True
        cells = np.packbits(bits, bitorder="little").view("<u8")
        # What the filter says about keys that nobody entered.
        level = Filter(cells, np.array([0, size])).level(_keys(np.arange(PROBES, dtype=np.uint64)))
        return pa.table(
            {
                "bucket": pa.array([part.column("bucket")[0].as_py()], pa.int32()),
                "cells": [cells.tobytes()],
                "false_rate": [float((level > 0).mean())],
                "false_count": [float(MIDDLES[level].mean())],
            }
        )

    dealt = blocks.mapInArrow(deal, "bucket int, size int, keys binary, count binary")
    stored = fresh_location(blocks.sparkSession, "count-filter")
    schema = "bucket int, cells binary, false_rate double, false_count double"
    dealt.groupBy("bucket").applyInArrow(fill, schema).write.parquet(stored)
    return blocks.sparkSession.read.schema(schema).parquet(stored)


def ask_filter(blocks: DataFrame, parts: DataFrame, buckets: int) -> DataFrame:
    """Levels of every block's distinct keys, looked up where each range of the filter lies."""
    edges = _edges(buckets, KEY_BITS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, _, _ = Block.of(row).distinct_keys()
            cut = np.searchsorted(keys, edges)
            asked = [(b, _pack(keys[i:j])) for b, (i, j) in enumerate(zip(cut, cut[1:])) if j > i]
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"], len(asked)),
                    "bucket": pa.array([b for b, _ in asked], pa.int32()),
                    "keys": pa.array([k for _, k in asked], pa.binary()),
                }
            )

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        own = Filter.of(part, part.column("bucket").to_pylist() or [0])
        levels = [own.level(_unpack(k.as_buffer())).astype(np.uint8).tobytes() for k in asked.column("keys")]
        return pa.table(
            {"block": asked.column("block"), "bucket": asked.column("bucket"), "levels": pa.array(levels, pa.binary())}
        )

    asked = blocks.mapInArrow(deal, "block long, bucket int, keys binary").groupBy("bucket")
    answered = asked.cogroup(parts.groupBy("bucket")).applyInArrow(answer, "block long, bucket int, levels binary")
    return answered.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "levels"))).alias("levels"))


class Smoothing(NamedTuple):
    """Chances of the next word from the filter's counts, made to add up to one.

    After a word seen c times, a pair seen k times should have a chance of k/c.
    But a filter that reports a share e of the absent pairs can't tell more about
    a word than 1/e times its plain chance; the smaller of the two counts.
    ``total`` is what that adds up to over all next words, by c: the pairs that
    are there, if next words are spread like words at large, and the mistakes.
    """

    false_rate: float
    total: np.ndarray

    @classmethod
    def of(cls, spectrum: dict[int, int], space: int, false_rate: float, false_count: float) -> Smoothing:
        """``spectrum`` counts the vocabulary's words at each level of counts."""
        rate = max(false_rate, 1e-9)
        levels = np.array(sorted(spectrum), dtype=np.int64)
        words = np.array([spectrum[k] for k in levels], dtype=np.float64)
        chance = (MIDDLES[levels] + 1) / space
        seen = np.maximum(MIDDLES[:, None], 1)
        each = np.minimum(chance / rate, 1 / seen)
        there = (words * chance * np.minimum(seen * chance / rate, 1)).sum(axis=1)
        return cls(rate, there + false_count * (words * each).sum(axis=1))

    def chances(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> Iterator[np.ndarray]:
        """Each word's chance after the one before it, for each share of the word model."""
        each = np.minimum(word / self.false_rate, 1 / np.maximum(context, 1))
        # After a word that was never seen, only the word model speaks.
        follows = np.where(context > 0, np.minimum(pair * each / np.interp(context, MIDDLES, self.total), 1), word)
        for share in MIXTURES:
            yield share * word + (1 - share) * follows


class Model(NamedTuple):
    """What was learned from the known texts: exact word counts, the filter, and how to read it."""

    tokens: int
    space: int
    buckets: int
    counted: DataFrame
    parts: DataFrame
    filled: int
    smoothing: Smoothing


def learn(blocks: DataFrame, tokens_per_bucket: int) -> Model:
    """Count the words of ``blocks`` and fill the filter, both in ranges of about ``tokens_per_bucket`` tokens."""
    spark = blocks.sparkSession
    size = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    buckets = -(-size // tokens_per_bucket) or 1
    stored = fresh_location(spark, "word-counts")
    count_words(blocks, buckets).write.parquet(stored)
    counted = spark.read.parquet(stored)
    tokens = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    levels = counted.select(F.posexplode("spectrum").alias("level", "words")).groupBy("level").agg(F.sum("words"))
    spectrum = {level: words for level, words in levels.collect() if words}
    space = tokens + sum(spectrum.values()) + 1
    parts = fill_filter(blocks, buckets)
    filled, *errors = parts.agg(F.sum(F.octet_length("cells")), F.avg("false_rate"), F.avg("false_count")).first()
    smoothing = Smoothing.of(spectrum, space, *[e or 0.0 for e in errors])
    return Model(tokens, space, buckets, counted, parts, filled or 0, smoothing)


def score_corpus(
    blocks: DataFrame, tokens_per_bucket: int = 1_500_000, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Score every encoded document; see ``language_model_scores`` for the columns.

    A filter of more than ``broadcast_bytes`` is not broadcast but asked range by range.
    """
    spark = blocks.sparkSession
    tokens, space, buckets, counted, parts, filled, smoothing = learn(blocks, tokens_per_bucket)
    small = filled <= broadcast_bytes
    sent = spark.sparkContext.broadcast(Filter.of(parts.toArrow(), range(buckets))) if small else None
    totals = counted.where("block is not null").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "totals"))).alias("totals")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.of(row)
            exact = np.concatenate([_numbers(t["totals"].as_buffer()) for t in row["totals"]])
            texts = len(block.first) - 1
            doc = np.repeat(np.arange(texts), np.diff(block.first))

            def add_up(values: np.ndarray, doc=doc, texts=texts) -> np.ndarray:
                return np.bincount(doc, weights=values, minlength=texts)

            def scores(own: np.ndarray, *counts: np.ndarray, add_up=add_up) -> np.ndarray:
                return np.stack([add_up(np.log10(c) * own) for c in smoothing.chances(*counts)], axis=1)

            keys, of_word, of_pair = block.distinct_keys()
            if sent:
                level = sent.value.level(keys)
            else:
                level = np.concatenate([np.frombuffer(x["levels"].as_buffer(), np.uint8) for x in row["levels"]])
            count = MIDDLES[level[of_word]]
            # A pair can't be known if one of its words isn't.
            context, word = count[block.before], count[block.number]
            pair = MIDDLES[level[of_pair]] * (context > 0) * (word > 0)
            del keys, level, of_pair
            full = scores(np.True_, pair, context, (word + 1) / space)
            # The same without the text's own share in the counts, for the texts learned from.
            own = block.known
            less = scores(
                own,
                np.maximum(pair - own, 0),
                np.maximum(context - own, 0),
                (np.maximum(word - own, 0) + 1) / space,
            )
            yield pa.record_batch(
                {
                    "id": row["ids"].values,
                    "held_out": row["held_out"].values,
                    "n_tokens": pa.array(np.diff(block.first)),
                    "n_known": pa.array(add_up(exact[block.number] > 0).astype(np.int64)),
                    "base_score": pa.array(add_up((np.log10(exact + 1.0) - np.log10(space))[block.number])),
                    "scores": pa.array(list(full), pa.list_(pa.float64())),
                    "unseen": pa.array(list(less), pa.list_(pa.float64())),
                }
            )

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    schema = (
        f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, scores array<double>, "
        "unseen array<double>"
    )
    scored_at = fresh_location(spark, "text-scores")
    known = blocks.drop("seen").join(totals, "block")
    if not small:
        known = known.join(ask_filter(blocks, parts, buckets), "block")
    known.mapInArrow(score, schema).write.parquet(scored_at)
    scored = spark.read.schema(schema).parquet(scored_at)
    likelihood = scored.agg(*[F.sum(F.col("unseen")[k]) for k in range(len(MIXTURES))]).first()
    best = max(range(len(MIXTURES)), key=lambda k: likelihood[k] or 0.0)
    return scored.select(
        "id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        F.col("scores")[best].alias("score"),
    )


def language_model_scores(
    docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document, scored by a model of the documents that aren't ``held_out``.

    ``n_tokens`` counts the words (runs of anything but ASCII white space, A-Z
    read as a-z) and one end; ``n_known`` those that the model's texts hold.
    ``base_score`` is the log10 probability under single-word counts with one
    added to each, ``score`` under the filter's mixture of word and pair counts.

    Null and empty texts are a lone end.  Repeated rows count and are scored
    each on its own.  With nothing to learn from, all words are equally
    unlikely.  Other columns are ignored.
    """
    return score_corpus(encode_corpus(docs, held_out, id_column, text_column)).withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all stored documents, learning from six sevenths of them by a checksum of the id."""
    left_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return language_model_scores(read_table(spark, folder, "documents"), left_out)
