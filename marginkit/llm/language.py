"""Identify languages in two steps: the family first, then the language within it.

Texts are profiles of hashed byte trigrams.  A softmax over families decides
where a text belongs; inside a family, whose languages share much of their
spelling, one linear support vector machine per pair of languages votes, so
each boundary only has to separate two relatives.  Models are a few dense
matrices, fitted on a bounded sample of labelled rows and sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm.words import text_bytes, text_slices
from marginkit.sources.tables import read_table

#: Codes of languages that are told apart within one family; others form families of their own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "sr", "hr", "sl", "mk", "pl", "cs", "sk"],
}
BINS = 2048
UNDETERMINED = "und"


def _fold_table() -> np.ndarray:
    """Lower-case letters as themselves, capitals folded, all other ASCII as a space."""
    table = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).copy()
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


_FOLD = _fold_table()


def profiles(texts: pa.Array, bins: int = BINS) -> np.ndarray:
    """One unit vector per text: square roots of its hashed trigram shares."""
    body, at = text_bytes(texts)
    x = _FOLD[body]
    # Capitals of the Latin-1 range, 32 below their small letters, in UTF-8.
    after = np.flatnonzero(x[:-1] == 0xC3) + 1
    x[after] += np.where((x[after] >= 0x80) & (x[after] <= 0x9E), 32, 0).astype(np.uint8)
    x = x.astype(np.uint32)
    gram = (x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(12)
    length = np.diff(at)
    doc = np.repeat(np.arange(len(texts)), length)[: len(gram)]
    whole = np.ones(len(gram), dtype=bool)
    for back in (1, 2):
        last = at[1:] - back
        whole[last[(last >= 0) & (last < len(gram))]] = False
    place = (doc * bins + gram % np.uint32(bins))[whole]
    counts = np.sqrt(np.bincount(place, minlength=len(texts) * bins).reshape(len(texts), bins).astype(np.float32))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _descend(gradient, shape: tuple[int, ...], steps: int, rate: float) -> np.ndarray:
    """Minimise a smooth convex loss by gradient descent with momentum."""
    weights = ahead = np.zeros(shape, dtype=np.float32)
    for step in range(steps):
        moved = ahead - rate * gradient(ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def fit_softmax(x: np.ndarray, label: np.ndarray, classes: int, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a multinomial logistic regression in which every class counts alike."""
    wanted = np.eye(classes, dtype=np.float32)[label]
    share = (1 / np.maximum(wanted.sum(axis=0), 1) / classes)[label][:, None]

    def gradient(w: np.ndarray) -> np.ndarray:
        odds = np.exp((z := x @ w) - z.max(axis=1, keepdims=True))
        return x.T @ ((odds / odds.sum(axis=1, keepdims=True) - wanted) * share) + penalty * w

    return _descend(gradient, (x.shape[1], classes), steps, 1.5)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, both sides counting alike."""
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)

    def gradient(w: np.ndarray) -> np.ndarray:
        return -2 * x.T @ (np.maximum(0, 1 - sign * (x @ w)) * sign * share) + penalty * w

    return _descend(gradient, (x.shape[1],), steps, 0.4)


class LanguageModel(NamedTuple):
    """Family weights, and per family its languages and the weights of each pair of them."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each profile, and a confidence from 0 to 1."""
        odds = np.exp((z := 3 * x @ self.family_weights) - z.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        family = odds.argmax(axis=1)
        names = np.empty(len(x), dtype=object)
        score = odds.max(axis=1).astype(np.float64)
        for f, languages in enumerate(self.families):
            own = np.flatnonzero(family == f)
            sure = np.ones((len(own), len(languages)))
            votes = np.zeros((len(own), len(languages)))
            for (a, b), w in zip(combinations(range(len(languages)), 2), self.pair_weights[f], strict=True):
                first = 1 / (1 + np.exp(-4 * (x[own] @ w)))
                votes[:, a] += first > 0.5
                votes[:, b] += first <= 0.5
                sure[:, a] = np.minimum(sure[:, a], first)
                sure[:, b] = np.minimum(sure[:, b], 1 - first)
            best = (votes + sure).argmax(axis=1)
            names[own] = np.array(languages, dtype=object)[best]
            score[own] *= sure[np.arange(len(own)), best]
        return names, score


def _padded(text: str) -> Column:
    """Spaces around a text, so that its first and last letters have trigrams of their own."""
    return F.concat(F.lit(" "), F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(" ")).alias("text")


def _row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", most=2 << 20):
        for row in range(0, batch.num_rows, 1000):
            yield batch.slice(row, 1000)


def train_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    rows_per_language: int = 1500,
    families: Mapping[str, list[str]] = FAMILIES,
) -> LanguageModel | None:
    """Fit on a sample of about ``rows_per_language`` different whole texts of each labelled language.

    The sample is drawn by a hash of the text, so a rerun draws the same one.
    Copies count once, so that a text with many of them neither fills the sample
    nor keeps a language out of it.  Rows without a language or without letters are not used; with no usable
    row there is no model.
    """
    usable = labelled.select(F.col(language_column).cast("string").alias("lang"), _padded(text_column)).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02)
    counts = {r["lang"]: r["texts"] for r in usable.groupBy("lang").agg(texts.alias("texts")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _row_slices(batches):
            x = profiles(batch.column(1)).astype("<f2")
            yield pa.record_batch({"lang": batch.column(0), "x": pa.array([v.tobytes() for v in x], pa.binary())})

    sample = usable.where(drawn).distinct().mapInArrow(measure, "lang string, x binary").toArrow()
    names = np.array(sample.column("lang").to_pylist(), dtype=object)
    x = np.frombuffer(b"".join(sample.column("x").to_pylist()), "<f2").reshape(len(names), BINS).astype(np.float32)
    family_of = {language: family for family, members in families.items() for language in members}
    grouped: dict[str, list[str]] = {}
    for language in sorted(set(names)):
        grouped.setdefault(family_of.get(language, language), []).append(language)
    groups = list(grouped.values())
    number = {language: f for f, members in enumerate(groups) for language in members}
    pairs = []
    for members in groups:
        fitted = []
        for a, b in combinations(members, 2):
            own = (names == a) | (names == b)
            fitted.append(fit_svm(x[own], names[own] == a))
        pairs.append(np.array(fitted, dtype=np.float32))
    weights = fit_softmax(x, np.array([number[n] for n in names]), len(groups))
    return LanguageModel(groups, weights, pairs)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score`` (0 to 1), from its whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if there is no model.  Repeated rows are judged one by one, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), _padded(text_column)).withColumn(
        "letters", F.col("text").rlike(r"\p{L}")
    )
    sent = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _row_slices(batches):
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            names = np.full(batch.num_rows, UNDETERMINED, dtype=object)
            score = np.zeros(batch.num_rows)
            if sent.value is not None:
                found, sure = sent.value.predict(profiles(batch.column(1)))
                names, score = np.where(letters, found, names), np.where(letters, sure, score)
            yield pa.record_batch(
                {"id": batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": pa.array(score)}
            )

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, that no model learns from."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(3)) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all stored documents, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
