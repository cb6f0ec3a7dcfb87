"""Grade documents by ordinal regression on hashed text.

Ratings are ordered grades, so one set of text weights gives every document a
single score, and ordered thresholds cut the score into grades: the chance of a
grade up to k is the logistic function of threshold k minus the score.  From
that follow the expected grade and the chance of reaching the wanted grade.

Features are the distinct words of the whole text and a few coarse measures of
its form (capitals, marks, repetition, length), all hashed into one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm.words import ALNUM, mixed, split_words, text_bytes, text_slices
from marginkit.sources.tables import read_table

BITS = 18
DEVIATIONS = 4.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts end to end, and where each text's begin."""
    texts = texts.fill_null("")
    words, (body, at) = split_words(texts, ALNUM), text_bytes(texts)
    count, size = np.diff(words.first), np.maximum(np.diff(at), 1)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), count)
    pairs = np.unique((doc << np.uint64(BITS)) | (words.hash >> np.uint64(64 - BITS)))
    distinct = np.diff(np.searchsorted(pairs, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS)))
    capital = (body >= 65) & (body <= 90)
    mark = (body > 32) & (body < 128) & ~ALNUM.in_word[body]

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[at]) / size

    measures = [share(capital) * 20, share(mark) * 25, distinct / np.maximum(count, 1) * 10, np.log2(count + 1)]
    form = np.stack([mixed(np.minimum(m, 30).astype(np.uint64) + np.uint64(100 * k)) for k, m in enumerate(measures)])
    own = (np.arange(len(texts), dtype=np.uint64)[None] << np.uint64(BITS)) | (form >> np.uint64(64 - BITS))
    pairs = np.unique(np.concatenate([pairs, own.ravel()]))
    first = np.searchsorted(pairs, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (pairs & np.uint64((1 << BITS) - 1)).astype(np.int64), first


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class GradeModel(NamedTuple):
    """Text weights and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, feature: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per text, the chance of a grade above each threshold."""
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        score = np.bincount(doc, weights=self.weights[feature], minlength=len(first) - 1)
        return _logistic(score[:, None] - self.thresholds[None])


def fit_grades(
    feature: np.ndarray, first: np.ndarray, grade: np.ndarray, grades: int, steps: int = 200, rate: float = 0.1
) -> GradeModel:
    """Maximise the likelihood, every grade counting alike, with a penalty on large weights (Adam steps)."""
    doc = np.repeat(np.arange(len(grade)), np.diff(first))
    # Keep features that some grade has far more or less often than chance
    # allows; the rest says more about single texts than about grades.
    texts = np.bincount(feature, minlength=1 << BITS)
    telling = np.zeros(1 << BITS, dtype=bool)
    for g in range(grades):
        usual = texts * np.mean(grade == g)
        own = np.bincount(feature, weights=grade[doc] == g, minlength=1 << BITS)
        telling |= np.abs(own - usual) > DEVIATIONS * np.sqrt(usual + 1)
    feature, doc = feature[telling[feature]], doc[telling[feature]]
    share = (1 / np.maximum(np.bincount(grade, minlength=grades), 1) / grades)[grade]
    values = np.zeros((1 << BITS) + grades - 1)
    values[1 << BITS :] = [-1.0, *[0.5] * (grades - 2)]
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, free = values[: 1 << BITS], values[1 << BITS :]
        # The first threshold is free, the others lie a positive gap further on.
        gaps = np.exp(free[1:])
        ends = np.concatenate(([-np.inf], free[0] + np.concatenate(([0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(doc, weights=weights[feature], minlength=len(grade))
        upper, lower = _logistic(ends[grade + 1] - score), _logistic(ends[grade] - score)
        lower[grade == 0], upper[grade == grades - 1] = 0, 1
        slope = (upper + lower - 1) * share
        chance = np.maximum(upper - lower, 1e-12)
        moved = np.bincount(grade, weights=upper * (1 - upper) / chance * share, minlength=grades)[:-1]
        moved = moved - np.bincount(grade, weights=lower * (1 - lower) / chance * share, minlength=grades)[1:]
        later = np.cumsum(moved[::-1])[::-1]
        gradient = np.concatenate(
            [np.bincount(feature, weights=slope[doc], minlength=1 << BITS) - 1e-3 * weights, later[:1], later[1:] * gaps]
        )
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    free = values[1 << BITS :]
    return GradeModel(
        values[: 1 << BITS], free[0] + np.concatenate(([0], np.cumsum(np.exp(free[1:]))))
    )


def _key(text: str = "text") -> Column:
    """Number of a text that all its copies share."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def _drawn(keyed: DataFrame, grades: int, most_rows: int) -> DataFrame | None:
    """Rows of ``keyed`` (columns ``key`` and ``grade``) to learn from: all copies of a text or none."""
    usable = keyed.withColumn("grade", F.col("grade").cast("int")).where(F.col("grade").between(0, grades - 1))
    counts = {r.grade: r.texts for r in usable.groupBy("grade").agg(F.approx_count_distinct("key", 0.02).alias("texts")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for g, n in counts.items() for x in (g, min(1.0, most_rows / grades / n))])
    return usable.where(F.pmod("key", F.lit(1_000_000)) < share[F.col("grade")] * 1_000_000)


def _fit_texts(drawn: DataFrame, grades: int) -> GradeModel:
    """Fit on the distinct texts drawn (columns ``text`` and ``grade``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            feature, first = _features(batch.column(0))
            lists = [feature[a:b].astype("<i4").tobytes() for a, b in zip(first, first[1:])]
            yield pa.record_batch({"grade": batch.column(1), "features": pa.array(lists, pa.binary())})

    texts = drawn.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "grade").distinct()
    rows = sorted(
        (r.grade, bytes(r.features)) for r in texts.mapInArrow(measure, "grade int, features binary").collect()
    )
    parts = [np.frombuffer(f, "<i4") for _, f in rows]
    first = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    return fit_grades(np.concatenate(parts).astype(np.int64), first, np.array([g for g, _ in rows]), grades)


def train_grades(rated: DataFrame, grades: int = 3, most_rows: int = 20_000) -> GradeModel | None:
    """Fit on about ``most_rows`` rated whole texts (columns ``text`` and ``grade``, from 0).

    Each grade may fill its part of that number.  Copies count once, so that a
    text with many of them neither fills the sample nor keeps a grade out of it.
    Rows without a grade are not used; without any rated row there is no model.
    """
    drawn = _drawn(rated.select("text", "grade", _key().alias("key")), grades, most_rows)
    return None if drawn is None else _fit_texts(drawn, grades)


def train_on_labels(docs: DataFrame, labels: DataFrame, grades: int = 3, most_rows: int = 20_000) -> GradeModel | None:
    """``train_grades`` on the labelled documents, without moving any text that isn't learned from.

    Ids and text numbers meet the labels; the few documents drawn are then
    looked up where their texts lie.
    """
    keyed = docs.select("doc_id", _key().alias("key"))
    drawn = _drawn(keyed.join(document_grades(labels), "doc_id"), grades, most_rows)
    if drawn is None:
        return None
    chosen = drawn.groupBy("grade", "key").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text", _key().alias("key")).join(F.broadcast(chosen), ["doc_id", "key"])
    return _fit_texts(texts, grades)


def grade_documents(
    docs: DataFrame, model: GradeModel | None, wanted: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``expected_grade`` and ``tail_probability`` of grade ``wanted`` or better.

    Null, empty and wordless texts are graded by their form alone.  Without a
    model both values are null.  Repeated rows are graded one by one; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            expected = tail = pa.nulls(batch.num_rows, pa.float64())
            if sent.value is not None:
                above = sent.value.above(*_features(batch.column(1)))
                expected, tail = pa.array(above.sum(axis=1)), pa.array(above[:, wanted - 1])
            yield pa.record_batch({"id": batch.column(0), "expected_grade": expected, "tail_probability": tail})

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(grade, f"id {kind}, expected_grade double, tail_probability double")
    return found.withColumnRenamed("id", id_column)


def document_grades(labels: DataFrame) -> DataFrame:
    """One grade per label: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their grade."""
    return docs.select("doc_id", "text").join(document_grades(labels), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of all stored documents, and whether each is good enough to train on."""
    docs = read_table(spark, folder, "documents")
    model = train_on_labels(docs, read_table(spark, folder, "labels"))
    found = grade_documents(docs, model, wanted=2)
    return found.withColumn("selected", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True)))
