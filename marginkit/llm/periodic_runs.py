"""Find stretches of text that repeat themselves, and drop the repetitions.

Picture a table with a row for each word and a column for each lag: a cell says
how many words up to this one equal the words that stand a lag earlier.  Along
a diagonal the count grows by one with every word while the text repeats; where
it ends, a stretch of sufficient length is a run.

Almost all cells are useless, so only a few are kept.  A word's earlier
occurrence opens a lag only if the words before it recur as well: for lags from
2^k/2 up to 2^k, the last 2^k words must have stood a lag earlier, and only
their latest occurrence counts.  In a run of at least three periods that lag
is exactly the run's smallest period, so no run is missed and every word has at
most one live lag per k.  All texts of a batch advance together, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marginkit.llm.words import SPACED, Words, mixed, split_words, text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3

#: Runs of anything but ASCII white space, upper and lower case apart.
EXACT = SPACED._replace(value=mixed(np.arange(1, 257, dtype=np.uint64)))
_STEP = np.uint64(0x9E3779B97F4A7C15)

RUNS = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))


def _recurring(at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose key occurs several times, in order, and how far back it last occurred (0: never)."""
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    lag = np.zeros(len(at), dtype=np.int64)
    lag[order[1:][same]] = (at[order[1:]] - at[order[:-1]])[same]
    again = lag > 0
    again[order[:-1][same]] = True
    return again, lag


def find_runs(words: Words, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs as rows (first word, length, period), by first word and period; words count through the batch."""
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text))
    key = mixed(words.hash ^ mixed(text.astype(np.uint64)))
    again, _ = _recurring(at, key)
    at, key = at[again], key[again]
    found = []
    half = 1
    while len(at):
        # Join each stretch of ``half`` words to the one that ends where it begins.
        before = np.searchsorted(at, at - half)
        before[before == len(at)] = 0
        whole = (at[before] == at - half) & (text[at[before]] == text[at])
        key = mixed(key[before[whole]] * _STEP + key[whole])
        at = at[whole]
        if not len(at):
            break
        again, lag = _recurring(at, key)
        width = 2 * half
        live = (lag >= half) & (lag < width)
        cell, step = at[live], lag[live]
        if len(cell):
            opens = np.flatnonzero(np.concatenate(([True], (np.diff(cell) != 1) | (np.diff(step) != 0))))
            cells = np.diff(np.append(opens, len(cell)))
            period = step[opens]
            length = cells + width - 1 + period
            enough = length >= np.maximum(least_words, LEAST_PERIODS * period)
            start = cell[opens] - (width - 1) - period
            found.append(np.stack([start, length, period], axis=1)[enough])
        at, key = at[again], key[again]
        half = width
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(least_words: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            words = split_words(texts, EXACT)
            runs = find_runs(words, least_words)
            # +1 where a run's second period begins, -1 where the run ends.
            edge = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(edge) == 0
            owned = np.searchsorted(runs[:, 0], words.first)
            runs[:, 0] -= np.repeat(words.first[:-1], np.diff(owned))
            kept = []
            for i, text in enumerate(texts.to_pylist()):
                # Splitting bytes knows ASCII white space alone.
                spans = (text or "").encode().split()
                if owned[i] < owned[i + 1]:
                    stays = keep[words.first[i] : words.first[i + 1]]
                    spans = [w for w, k in zip(spans, stays.tolist(), strict=True) if k]
                kept.append(b" ".join(spans).decode())
            parts = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_words": pa.array(np.diff(words.first)),
                    "runs": pa.ListArray.from_arrays(pa.array(owned.astype(np.int32)), parts),
                    "collapsed": pa.array(kept, pa.string()),
                }
            )

    return collapse


def collapse_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are runs of anything but ASCII white space, numbered from 0.  A run
    is a stretch with a smallest period of q words, at least ``least_words`` and
    three periods long, that no neighbouring word continues; ``runs`` lists
    (start, length, period) by start, then period.  The collapsed text keeps
    the first period of each run, and every word outside runs, joined by single
    spaces.  A word goes if any run repeats it.

    Null, empty and blank texts have no words, no runs and an empty collapsed
    text.  Repeated rows are each handled alone.  Other columns are ignored.  A
    task holds about 8 MB of text at a time, or one longer text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = StructType(
        [
            StructField("id", rows.schema["id"].dataType),
            StructField("n_words", LongType()),
            StructField("runs", RUNS),
            StructField("collapsed", StringType()),
        ]
    )
    return rows.mapInArrow(_collapse(least_words), schema).withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, the run that repeats most often, and checksums of runs and collapsed text.

    Ties between runs go to the smallest start, then period; without a run the
    four columns of the strongest one are null.
    """
    found = collapse_runs(docs)
    strength = F.transform(
        "runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"])
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(strength).alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).selectExpr(
        "doc_id",
        "n_runs",
        "-best.col2 AS start",
        "best.length AS length",
        "-best.col3 AS period",
        "1000 * best.length DIV -best.col3 AS exponent_milli",
        "runs_sha256",
        "collapsed_sha256",
    )
