"""Find benchmark passages in training documents through a positional inverted index.

``index_words`` stores the postings of every word of the corpus: documents are
indexed in segments, and a segment lists, word by word, the places where it
stands.  ``search_index`` looks benchmark items up: for each run of item words
it starts from the postings of the run's rarest word in the corpus, shifts them
to where the run would begin, and intersects with the equally shifted postings
of the next rarest words.  With no slack the intersection is an exact phrase;
with some slack each word may stand a few places off, which finds passages with
words inserted between their own.

Each segment is searched where it is stored, so no posting list of a frequent
word ever meets in one task, and an index can be searched again for new items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from marginkit.llm.words import ALNUM, split_words, text_slices
from marginkit.session import fresh_location
from marginkit.sources.tables import read_table

WINDOW = 10
SLACK = 3
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def index_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the positional index of ``docs`` in the shared folder and return it.

    One row per segment: its documents' ids and first words, its distinct words
    as sorted hashes, and each word's positions.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    binary = [StructField(n, BinaryType()) for n in ("first", "words", "owned", "positions")]
    schema = StructType(
        [StructField("segment", LongType()), StructField("ids", ArrayType(rows.schema["id"].dataType)), *binary]
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text"):
            found = split_words(batch.column(1), ALNUM)
            order = np.argsort(found.hash, kind="stable")
            in_order = found.hash[order]
            opens = np.flatnonzero(np.concatenate(([True], in_order[1:] != in_order[:-1]))) if len(order) else order
            yield pa.record_batch(
                {
                    "segment": pa.array([segment], pa.int64()),
                    "ids": pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                    "first": [found.first.astype("<i8").tobytes()],
                    "words": [in_order[opens].tobytes()],
                    "owned": [np.append(opens, len(order)).astype("<i4").tobytes()],
                    "positions": [order.astype("<i4").tobytes()],
                }
            )
            segment += 1

    stored = fresh_location(spark, "word-index")
    rows.mapInArrow(index, schema).write.option("compression", "zstd").parquet(stored)
    return spark.read.schema(schema).parquet(stored)


class Phrases(NamedTuple):
    """Distinct runs of item words: words as numbers into ``vocabulary``, rarest first."""

    vocabulary: np.ndarray
    word: np.ndarray
    place: np.ndarray
    length: np.ndarray
    items: np.ndarray
    first_item: np.ndarray


def _phrases(texts: pa.Array, size: int) -> Phrases:
    """All windows of ``size`` words of the items (of fewer, the whole item), each once."""
    found = split_words(texts, ALNUM)
    vocabulary, number = np.unique(found.hash, return_inverse=True)
    count = np.diff(found.first)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    item = np.repeat(np.arange(len(count)), made)
    begin = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made - found.first[:-1], made)
    length = np.minimum(count, size)[item]
    place = np.tile(np.arange(size), (len(item), 1))
    word = np.where(place < length[:, None], number[np.minimum(begin[:, None] + place, len(number) - 1)], -1)
    distinct, same = np.unique(word, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([same.ravel(), item], axis=1), axis=0)
    return Phrases(
        vocabulary,
        distinct,
        np.tile(np.arange(size), (len(distinct), 1)),
        (distinct >= 0).sum(axis=1),
        pairs[:, 1],
        np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)),
    )


def _rarest_first(phrases: Phrases, frequency: np.ndarray) -> Phrases:
    """Order each phrase's words by how often the corpus has them; unused places stay last."""
    rank = np.where(phrases.word >= 0, frequency[phrases.word], np.iinfo(np.int64).max)
    order = np.argsort(rank, axis=1, kind="stable")
    return phrases._replace(
        word=np.take_along_axis(phrases.word, order, 1), place=np.take_along_axis(phrases.place, order, 1)
    )


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start[i] .. start[i] + count[i] - 1 of all i, end to end."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


class Segment:
    """The postings of one indexed segment, restricted to the words of the items."""

    def __init__(self, row: dict, vocabulary: np.ndarray):
        self.first = np.frombuffer(row["first"], "<i8")
        words, owned = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["owned"], "<i4").astype(np.int64)
        at = np.minimum(np.searchsorted(words, vocabulary), max(len(words) - 1, 0))
        known = words[at] == vocabulary if len(words) else np.zeros(len(vocabulary), dtype=bool)
        begin = np.where(known, owned[at], 0)
        self.count = np.where(known, owned[np.minimum(at + 1, len(owned) - 1)] - begin, 0)
        self.position = np.frombuffer(row["positions"], "<i4")[_ranges(begin, self.count)].astype(np.int64)
        self.owned = np.cumsum(self.count) - self.count
        # Sorted by word, then position: one search tells whether a word stands in a range.
        self.key = (np.repeat(np.arange(len(vocabulary)), self.count) << 32) | self.position

    def matches(self, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Phrase numbers, first words, documents and exactness of all matches, from rare words to frequent."""
        present = ((phrases.word < 0) | (self.count[phrases.word] > 0)).all(axis=1)
        phrase = np.flatnonzero(present)
        anchor = phrases.word[phrase, 0]
        postings = self.position[_ranges(self.owned[anchor], self.count[anchor])]
        phrase = np.repeat(phrase, self.count[anchor])
        begin = postings - phrases.place[phrase, 0]
        doc = np.searchsorted(self.first, postings, "right") - 1
        exact = np.ones(len(begin), dtype=bool)
        for k in range(1, phrases.word.shape[1]):
            word, wanted = phrases.word[phrase, k], begin + phrases.place[phrase, k]
            low = np.maximum(wanted - slack, self.first[doc])
            high = np.minimum(wanted + slack, self.first[doc + 1] - 1)
            fits, same = self._stands(word, low, high), self._stands(word, wanted, np.minimum(wanted, high))
            keep = fits | (word < 0)
            exact = (exact & (same | (word < 0)) & ((word < 0) | (wanted >= self.first[doc])))[keep]
            phrase, begin, doc = phrase[keep], begin[keep], doc[keep]
        inside = begin >= self.first[doc]
        return phrase, begin, doc, exact & inside

    def _stands(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if not len(self.key):
            return np.zeros(len(word), dtype=bool)
        at = np.searchsorted(self.key, (word << 32) | np.maximum(low, 0))
        return (low <= high) & (at < len(self.key)) & (
            self.key[np.minimum(at, len(self.key) - 1)] <= ((word << 32) | np.maximum(high, 0))
        )


def _lists(owner: np.ndarray, values: pa.Array, owners: int) -> pa.Array:
    """One list per owner from values sorted by owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(owners + 1)), pa.int32()), values)


def _search_segment(row: dict, phrases: Phrases, items: pa.Array, slack: int) -> dict:
    segment = Segment(row, phrases.vocabulary)
    docs, total = len(segment.first) - 1, int(segment.first[-1])
    phrase, begin, home, exact = segment.matches(phrases, slack)
    edge = np.zeros(total + 1, dtype=np.int64)
    np.add.at(edge, begin[exact], 1)
    np.add.at(edge, begin[exact] + phrases.length[phrase[exact]], -1)
    hit = np.cumsum(edge[:-1]) > 0
    # Neighbouring hits of two documents are two spans.
    starts, ends = hit.copy(), hit.copy()
    starts[1:] &= ~hit[:-1]
    ends[:-1] &= ~hit[1:]
    borders = segment.first[(segment.first > 0) & (segment.first < total)]
    starts[borders], ends[borders - 1] = hit[borders], hit[borders - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    doc = np.searchsorted(segment.first, start, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(start - segment.first[doc]), pa.array(end - segment.first[doc])], ["start", "end"]
    )

    def of_docs(chosen: np.ndarray) -> pa.Array:
        pairs = np.unique(np.stack([home[chosen], phrase[chosen]], axis=1), axis=0)
        count = phrases.first_item[pairs[:, 1] + 1] - phrases.first_item[pairs[:, 1]]
        found = phrases.items[_ranges(phrases.first_item[pairs[:, 1]], count)]
        owned = np.unique(np.stack([np.repeat(pairs[:, 0], count), found], axis=1), axis=0)
        return _lists(owned[:, 0], items.take(pa.array(owned[:, 1])), docs)

    return {
        "n_words": pa.array(np.diff(segment.first)),
        "spans": _lists(doc, spans, docs),
        "items": of_docs(exact),
        "near_items": of_docs(np.ones(len(exact), dtype=bool)),
    }


def search_index(
    index: DataFrame,
    items: DataFrame,
    item_column: str = "item_id",
    text_column: str = "text",
    id_column: str = "doc_id",
    window: int = WINDOW,
    slack: int = SLACK,
    most_item_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per indexed document with what it shares with the items.

    ``n_words``; ``spans``, the merged word ranges covered by exact matches of
    ``window`` neighbouring item words (of a shorter item, all its words);
    ``items``, the items matched so; ``near_items``, the items with a window
    whose words all stand within ``slack`` words of their places, exact matches
    included.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
    read as a-z.  Null and empty texts, documents or items, have no words and
    match nothing.  Items are looked up in portions of about
    ``most_item_bytes``, so only that much is ever sent to every task.
    """
    spark = index.sparkSession
    asked = items.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    portions = -(-size // most_item_bytes) or 1
    kind = index.schema["ids"].dataType.elementType
    item_list = ArrayType(asked.schema["item"].dataType)
    schema = (
        StructType([StructField("segment", LongType()), StructField("row", LongType()), StructField("id", kind)])
        .add("n_words", LongType())
        .add("spans", SPANS)
        .add("items", item_list)
        .add("near_items", item_list)
    )
    parts = []
    for portion in range(portions):
        own = asked.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == portion).toArrow().combine_chunks()
        names, texts = (
            x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (own.column(0), own.column(1))
        )
        phrases = _phrases(texts, window)
        phrases = _rarest_first(phrases, _frequencies(index, phrases.vocabulary))
        sent = spark.sparkContext.broadcast((phrases, names))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            phrases, names = sent.value
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {n: batch.column(n)[i].as_buffer() for n in ("first", "words", "owned", "positions")}
                    ids = batch.column("ids")[i].values
                    found = _search_segment(row, phrases, names, slack)
                    yield pa.record_batch(
                        {
                            "segment": pa.repeat(batch.column("segment")[i], len(ids)),
                            "row": pa.array(np.arange(len(ids))),
                            "id": ids,
                        }
                        | found
                    )

        parts.append(index.mapInArrow(search, schema))
    found = parts[0]
    if portions > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("segment", "row").agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            _merged_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
            *[F.array_distinct(F.flatten(F.collect_list(n))).alias(n) for n in ("items", "near_items")],
        )
    return found.select(F.col("id").alias(id_column), "n_words", "spans", "items", "near_items")


def _merged_spans(spans):
    """Join ranges that touch or overlap."""

    def grow(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), grow)


def _frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often the whole corpus has each of the items' words, from the index alone."""
    sent = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), dtype=np.int64)
        for batch in batches:
            for words, owned in zip(batch.column(0), batch.column(1), strict=True):
                words = np.frombuffer(words.as_buffer(), np.uint64)
                each = np.diff(np.frombuffer(owned.as_buffer(), "<i4"))
                at = np.searchsorted(words, sent.value)
                known = np.flatnonzero(at < len(words))
                known = known[words[at[known]] == sent.value[known]]
                total[known] += each[at[known]]
        seen = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(seen), "n": pa.array(total[seen])})

    out = np.zeros(len(vocabulary), dtype=np.int64)
    counted = index.select("words", "owned").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    for word, n in counted.collect():
        out[word] = n
    return out


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each stored document repeats benchmark items, and which ones."""
    index = index_words(read_table(spark, folder, "documents"))
    found = search_index(index, read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.array_distinct(F.transform("items", lambda x: x.cast("string"))))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
