"""Find and mask personal data: fixed patterns first, then a conditional random field.

Patterns catch e-mail addresses, IP addresses, payment cards and phone numbers
in their usual forms.  A linear-chain conditional random field over word shapes
adds what they miss, such as phone numbers without a country code.  It learns
from a small labelled table and is decoded by Viterbi over whole batches.

Only words with a digit or an ``@`` can belong to such data.  Every other word
has the label "none" for certain, so the chain falls apart there, and decoding
the stretches in between gives exactly the best labels of the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm.words import text_slices
from marginkit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # Starting only where a number begins keeps long runs of digits cheap.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
FEATURES = 1 << 13
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_BREAK = "\n"
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a match can be what its pattern stands for."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = [p.lstrip("0") for p in text.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _email_spans(text: str) -> Iterator[Span]:
    """Matches of the e-mail pattern, found from each ``@`` outwards.

    Long runs of letters, such as encoded images, would take the pattern itself
    time in proportion to the square of their length.
    """
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches, by kind and then by place; kinds may overlap each other."""
    found = list(_email_spans(text))
    for kind in KINDS[1:]:
        if kind != "phone" or "+" in text:
            found += [
                (kind, m.start(), m.end()) for m in PATTERNS[kind].finditer(text) if plausible(kind, m.group())
            ]
    return found


def _shape(word: str) -> str:
    shape = re.sub(r"[^\W\d_]", "a", word[:40])
    return re.sub(r"\d", "9", shape)


class Stretch(NamedTuple):
    """Neighbouring telling words of one text, with the numbers of their features."""

    text: int
    words: list[tuple[int, int]]
    features: np.ndarray


def _stretches(number: int, text: str) -> list[Stretch]:
    """Cut a text at every word without a digit or ``@``."""
    found: list[Stretch] = []
    run: list[re.Match] = []

    def close() -> None:
        if run:
            shapes = ["<", *(_shape(m.group()) for m in run), ">"]
            rows = []
            for k, m in enumerate(run, 1):
                short = re.sub(r"(.)\1+", r"\1", shapes[k])
                digits = sum(c.isdigit() for c in m.group())
                facts = (
                    "any", f"s{shapes[k]}", f"c{short}", f"d{min(digits, 20)}", f"@{'@' in m.group()}",
                    f"b{shapes[k - 1]}", f"f{shapes[k + 1]}", f"p{short}{shapes[k - 1][:1]}{shapes[k + 1][:1]}",
                )
                rows.append([zlib.crc32(f.encode()) % FEATURES for f in facts])
            found.append(Stretch(number, [m.span() for m in run], np.array(rows)))
            run.clear()

    end = 0
    for telling in _TELLING.finditer(text):
        if telling.start() < end:
            continue
        start = telling.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        if run and not text[end:start].isspace():
            close()
        match = _WORD.match(text, start)
        run.append(match)
        end = match.end()
    close()
    return found


class Field(NamedTuple):
    """Weights of the labels (none first, then the kinds) by feature, and of label pairs."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, stretches: Sequence[Stretch]) -> list[np.ndarray]:
        """The best labels of every stretch, all stretches of a batch in step."""
        if not stretches:
            return []
        length = np.array([len(s.words) for s in stretches])
        order = np.argsort(-length, kind="stable")
        first = np.cumsum(length) - length
        scores = self.emission[np.concatenate([s.features for s in stretches])].sum(axis=1)
        back = np.zeros((len(scores), scores.shape[1]), dtype=np.int8)
        best = scores[first[order]]
        last = np.empty((len(stretches), scores.shape[1]))
        last[order] = best
        for k in range(1, length.max()):
            live = order[: np.searchsorted(-length[order], -k)]
            step = last[live][:, :, None] + self.transition[None]
            back[first[live] + k] = step.argmax(axis=1)
            last[live] = step.max(axis=1) + scores[first[live] + k]
        labels = np.zeros(len(scores), dtype=np.int8)
        now = last.argmax(axis=1)
        for k in range(length.max() - 1, -1, -1):
            live = order[: np.searchsorted(-length[order], -k)]
            labels[first[live] + k] = now[live]
            now[live] = back[first[live] + k, now[live]]
        return np.split(labels, first[1:])


def fit_field(stretches: Sequence[Stretch], labels: Sequence[np.ndarray], steps: int = 150, rate: float = 0.2) -> Field:
    """Maximise the likelihood of labelled stretches with a penalty on large weights (Adam steps)."""
    kinds = len(KINDS) + 1
    longest = max((len(x) for x in labels), default=1)
    features = np.full((len(labels), longest, 8), FEATURES)
    wanted = np.full((len(labels), longest), -1)
    for i, (stretch, own) in enumerate(zip(stretches, labels, strict=True)):
        features[i, : len(own)], wanted[i, : len(own)] = stretch.features, own
    live = wanted >= 0
    truth = np.eye(kinds)[np.maximum(wanted, 0)] * live[..., None]
    pair_truth = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    weights = [np.zeros((FEATURES + 1, kinds)), np.zeros((kinds, kinds))]
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    total = max(len(labels), 1)
    for step in range(1, steps + 1):
        emission, transition = weights
        score = emission[features].sum(axis=2)
        link = np.exp(transition)
        odds = np.exp(score - score.max(axis=2, keepdims=True))
        ahead, behind = odds.copy(), np.ones_like(odds)
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            ahead[:, t] *= ahead[:, t - 1] @ link
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            onward = (behind[:, t + 1] * odds[:, t + 1]) @ link.T
            behind[:, t] = np.where(live[:, t + 1, None], onward / onward.sum(axis=1, keepdims=True), 1)
        chance = ahead * behind
        chance *= live[..., None] / chance.sum(axis=2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * link * (odds * behind)[:, 1:, None, :]
        pairs *= live[:, 1:, None, None] / pairs.sum(axis=(2, 3), keepdims=True)
        slope = np.zeros_like(emission)
        np.add.at(slope, features.reshape(-1, 8), np.repeat((chance - truth).reshape(-1, 1, kinds), 8, axis=1))
        slope[FEATURES] = 0
        slopes = [slope / total + 1e-4 * emission, (pairs.sum(axis=(0, 1)) - pair_truth) / total + 1e-4 * transition]
        for k, g in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6
            )
    return Field(*weights)


def train_field(labelled: Sequence[tuple[str, Sequence[Span]]]) -> Field | None:
    """Learn from texts with their labelled spans; without any telling word there is no model."""
    stretches, labels = [], []
    for number, (text, spans) in enumerate(labelled):
        for stretch in _stretches(number, text):
            own = [
                next((1 + KINDS.index(k) for k, a, b in spans if a < end and start < b), 0)
                for start, end in stretch.words
            ]
            stretches.append(stretch)
            labels.append(np.array(own))
    return fit_field(stretches, labels) if stretches else None


def _line(text: str, words: Sequence[tuple[int, int]], k: int) -> str:
    """What stands between a word and the one before it, with every line break written alike."""
    return text[words[k - 1][1] : words[k][0]].replace("\r", _BREAK)


def _trimmed(kind: str, text: str, start: int, end: int) -> Span | None:
    """A stretch without punctuation around it, if it can be data of this kind."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    body = text[start:end]
    fits = PATTERNS[kind].fullmatch(body) if kind in ("email", "ip") else not re.search("[^\\W\\d]", body)
    return (kind, start, end) if fits and plausible(kind, body) else None


def _split(kind: str, text: str, words: Sequence[tuple[int, int]]) -> Iterator[Span]:
    """The data in neighbouring words of one kind: all words together, or else one piece after the other."""
    if whole := _trimmed(kind, text, words[0][0], words[-1][1]):
        yield whole
        return
    k = 0
    while k < len(words):
        # No piece has more words than the longest number has digits.
        ends = range(k, min(k + 19, len(words)))
        piece, last = next(((s, j) for j in ends if (s := _trimmed(kind, text, words[k][0], words[j][1]))), (None, k))
        if piece:
            yield piece
        k = last + 1


def find_spans(texts: Sequence[str], field: Field | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans and the spans that only the model found."""
    found: list[tuple[list[Span], list[Span]]] = [([], []) for _ in texts]
    stretches = []
    for number, text in enumerate(texts):
        if _TELLING.search(text):
            found[number][0].extend(pattern_spans(text))
            if field is not None:
                stretches += _stretches(number, text)
    for stretch, labels in zip(stretches, field.decode(stretches) if field else [], strict=True):
        text, (known, added) = texts[stretch.text], found[stretch.text]
        free = [not any(a < end and start < b for _, a, b in known) for start, end in stretch.words]
        k = 0
        while k < len(labels):
            j = k + 1
            while j < len(labels) and labels[j] == labels[k] and free[j] and _BREAK not in _line(text, stretch.words, j):
                j += 1
            if labels[k] and free[k]:
                added += _split(KINDS[labels[k] - 1], text, stretch.words[k:j])
            k = j
    return found


def label_sample(docs: DataFrame, text_column: str = "text", most_rows: int = 1500) -> list[tuple[str, list[Span]]]:
    """A small labelled table from about ``most_rows`` texts with a digit or ``@``.

    Patterns give the labels.  Every phone number and card is also shown in forms
    that the patterns don't know (without the country code, as one number, with
    spaces or dots between the groups), so that the model learns shapes and not
    the rule.
    """
    telling = docs.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = most_rows / max(telling.count(), 1)
    drawn = telling.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    table = []
    for text in sorted(r.text for r in drawn.toLocalIterator()):
        spans = pattern_spans(text)
        table.append((text, spans))
        for kind, start, end in spans:
            if kind not in ("phone", "card"):
                continue
            body, groups = text[start:end], re.findall(r"\d{1,4}", text[start:end])
            local = re.sub(r"^\+\d+[ .-]*", "", body)
            parts = re.findall(r"\d+", local)
            others = [local, "".join(parts), " ".join(parts), ".".join(parts)] if kind == "phone" else [".".join(groups)]
            before, after = text[max(0, start - 60) : start], text[end : end + 60]
            if not _TELLING.search(before + after):
                for other in sorted({o for o in others if o != body and plausible(kind, o)}):
                    table.append((before + other + after, [(kind, len(before), len(before) + len(other))]))
    return table


def personal_data(
    docs: DataFrame, field: Field | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``known`` (pattern spans) and ``added`` (the model's).

    A span is (kind, start, end) in characters, end exclusive.  Known spans
    come by kind, then place; added ones overlap none of them.  Null, empty and
    wordless texts have no spans; repeated rows are read one by one; other
    columns are ignored.  Without a model only patterns count.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = find_spans([t or "" for t in batch.column(1).to_pylist()], sent.value)
            named = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in pair] for pair in found]
            yield pa.record_batch(
                {
                    "id": batch.column(0),
                    "known": pa.array([k for k, _ in named], span),
                    "added": pa.array([a for _, a in named], span),
                }
            )

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, known {kind}, added {kind}")
    return found.withColumnRenamed("id", id_column)


def mask_personal_data(docs: DataFrame, field: Field | None, text_column: str = "text") -> DataFrame:
    """The same rows with each stretch of personal data replaced by its kind, such as ``<email>``."""
    sent = docs.sparkSession.sparkContext.broadcast(field)
    at = docs.columns.index(text_column)

    def masked(text: str | None, spans: list[Span]) -> str | None:
        end, parts = 0, []
        for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
            if a >= end:
                parts += [text[end:a], f"<{kind}>"]
            end = max(end, b)
        return "".join([*parts, text[end:]]) if spans else text

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            texts = batch.column(at).to_pylist()
            found = find_spans([t or "" for t in texts], sent.value)
            new = pa.array([masked(t, a + b) for t, (a, b) in zip(texts, found, strict=True)], batch.schema[at].type)
            columns = [new if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all stored documents: pattern counts, their checksum and all spans as text."""
    docs = read_table(spark, folder, "documents")
    found = personal_data(docs, train_field(label_sample(docs)))
    place = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)])

    def written(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(place[s["kind"]], s["start"], s["end"], s["kind"])))
        return F.array_join(
            F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.concat("known", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
