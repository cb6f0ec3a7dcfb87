"""Words of a whole Arrow text column at once, as byte spans and 64-bit hashes.

Tasks that read every word of a corpus spend their time in per-word Python
objects.  This module works on the UTF-8 bytes of an Arrow batch instead: one
lookup table says which bytes belong to words, so starts, ends and hashes come
out of a few numpy passes.  Every byte of a multi-byte character is at least
0x80, so a byte table states any rule that only names ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPAN = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits of the result vary."""
    out = values.astype(np.uint64)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


class Alphabet(NamedTuple):
    """Which bytes form words, and the value each byte adds to a word's hash."""

    in_word: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes) -> Alphabet:
    """Words are runs of bytes outside ``separators``; A-Z count as a-z."""
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    folded = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
    return Alphabet(in_word, mixed(np.arange(1, 257, dtype=np.uint64))[folded])


#: Runs of anything but ASCII white space, as bytes and as a pattern for Spark.
SPACED = alphabet(b" \t\n\x0b\x0c\r")
WORD_PATTERN = r"[^\x20\x09-\x0D]++"
#: Runs of ASCII letters, digits and non-ASCII characters.
ALNUM = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """The words of a batch in order; text ``i`` owns ``first[i]:first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each text begins (nulls are empty)."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return body, at - at[0]


def split_words(texts: pa.Array, letters: Alphabet) -> Words:
    """Find and hash all words of ``texts``; a word never crosses into the next text."""
    if texts.null_count:
        texts = texts.fill_null("")
    body, at = text_bytes(texts)
    inside = letters.in_word[body]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(body))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(np.searchsorted(start, at), start, end, _hashed(body, start, end, letters.value))


def _hashed(body: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from running sums over stretches of the bytes."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    power = back = np.ones(0, dtype=np.uint64)
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _SPAN, "right")))
        low, high = start[i], end[j - 1]
        if len(power) < high - low + 1:
            size = max(_SPAN, int(high - low)) + 1
            power = np.cumprod(np.full(size, _MULTIPLIER, dtype=np.uint64))
            back = np.cumprod(np.full(size, _INVERSE, dtype=np.uint64))
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(value[body[low:high]] * power[: high - low], out=total[1:])
        out[i:j] = (total[end[i:j] - low] - total[start[i:j] - low]) * back[start[i:j] - low]
        i = j
    return mixed(out)


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring words of a text, and where each text's begin.

    A text with fewer words, but not none, has one run of all its words.
    """
    count = np.diff(words.first)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate(([0], np.cumsum(made)))
    # The word at which each run starts, and how many words it spans.
    begin = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], made)
    length = np.repeat(np.minimum(count, size), made)
    out = np.zeros(len(begin), dtype=np.uint64)
    for k in range(size):
        live = length > k
        step = words.hash[np.minimum(begin + k, max(len(words.hash) - 1, 0))] if len(begin) else out
        out = np.where(live, out * np.uint64(_MULTIPLIER) + step, out)
    return mixed(out), first


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part's ``column`` holds about ``most`` bytes, whole rows only."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            stop = min(stop, batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop
