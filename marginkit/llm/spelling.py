"""Group the spelling variants of a corpus: rare words that are one letter away from a far more frequent one.

A trie of all words numbers every prefix, a trie of the reversed words every
suffix.  Cut a word anywhere, and the pair (prefix node, suffix node) names the
word and the cut.  Skip the letter at the cut, and the pair is what is left of
the word around the gap.  So two words that meet in a pair

* both across a gap differ in the skipped letter only,
* one across a gap, the other without one, differ by that inserted letter.

Equal pairs are found by a shuffle on two integers, and the match is exact.  At
most one word per letter of the alphabet meets in a pair, and even those are
only counted and compared with the most frequent of them, not listed in pairs.

Each task numbers the nodes below its own range of four-letter beginnings while
it reads the words in order, so no trie is ever held as a whole: a word adds
nodes for the letters that it doesn't share with the word before.  Numbers of
whole words therefore follow the order of the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.llm.words import text_slices
from marginkit.session import fresh_location, storage_root

LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES = 10
#: Letters of Western European words, after A-Z have become a-z.
LETTERS = "a-zÀ-ÿ"

#: Words are dealt to tasks by this many first letters, a byte each.
BEGINNING = 4

_WHOLE, _SKIP, _SKIP_LAST = 0, 1, 2


def _count_words(least_letters: int, most_words: int = 200_000):
    pattern = re.compile(f"[{LETTERS}]+")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = {w: n for w, n in seen.items() if len(w) >= least_letters}
            return pa.record_batch({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

        for batch in text_slices(batches, "text", most=1 << 20):
            for text in pc.ascii_lower(batch.column("text")).to_pylist():
                seen.update(pattern.findall(text or ""))
            if len(seen) > most_words:
                yield counted()
                seen.clear()
        yield counted()

    return count


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Each distinct ``word`` of at least ``least_letters`` letters and its number of occurrences ``n``.

    Words are unbroken runs of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z read as a-z.  Null texts have none.
    """
    counts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(
        _count_words(least_letters), "word string, n long"
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words in order, the trie nodes on each word's path; the root is 0.

    Nodes of up to ``BEGINNING`` letters may be on several tasks' paths and are
    numbered by their letters.  All others belong to one task, which counts them
    through.
    """
    following = (TaskContext.get().partitionId() + 1) << 40
    before, path = "", [0]
    for batch in batches:
        paths, turns = [], []
        for word in batch.column("word").to_pylist():
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del path[shared + 1 :]
            while len(path) <= BEGINNING:
                path.append(int.from_bytes(word[: len(path)].encode("latin-1")))
            fresh = len(word) + 1 - len(path)
            path.extend(range(following, following + fresh))
            following += fresh
            before = word
            paths.append(path.copy())
            # Skipping any of several equal letters leaves the same word; only the last one counts.
            turns.append([_SKIP if a == b else _SKIP_LAST for a, b in zip(word, word[1:])] + [_SKIP_LAST])
        yield pa.record_batch(
            {
                "word": batch.column("word"),
                "n": batch.column("n"),
                "path": pa.array(paths, pa.list_(pa.int64())),
                "skips": pa.array(turns, pa.list_(pa.int32())),
            }
        )


def _with_paths(words: DataFrame) -> DataFrame:
    ranged = words.repartitionByRange(F.substring("word", 1, BEGINNING)).sortWithinPartitions("word")
    return ranged.mapInArrow(_number_nodes, "word string, n long, path array<long>, skips array<int>")


def _neighbours(numbered: DataFrame) -> DataFrame:
    """For each word number with near words: how many (``n_near``) and the most frequent of them (``near``).

    ``near`` counts down from zero, so that the smallest (-n, number) is the
    most frequent word and ties go to the first in order.  It may be the word
    itself where no near word is more frequent.
    """
    size = F.size("skips")
    pairs = F.arrays_zip(
        F.concat("prefix", F.slice("prefix", F.lit(1), size)).alias("prefix"),
        F.concat("suffix", F.slice("suffix", F.lit(2), size)).alias("suffix"),
        F.concat(F.array_repeat(F.lit(_WHOLE), size + 1), "skips").alias("cut"),
    )
    met = numbered.select(F.struct((-F.col("n")).alias("n"), "number").alias("who"), F.explode(pairs).alias("at")).select(
        "who", "at.prefix", "at.suffix", "at.cut"
    )
    pair = Window.partitionBy("prefix", "suffix")
    whole, skip, last = F.col("cut") == _WHOLE, F.col("cut") != _WHOLE, F.col("cut") == _SKIP_LAST
    joined = met.select(
        "who",
        "cut",
        F.min(F.when(whole, F.col("who"))).over(pair).alias("whole"),
        F.min(F.when(skip, F.col("who"))).over(pair).alias("replaced"),
        F.min(F.when(last, F.col("who"))).over(pair).alias("longer"),
        F.count(F.when(skip, 1)).over(pair).alias("n_replaced"),
        F.count(F.when(last, 1)).over(pair).alias("n_longer"),
    )
    shorter = F.when(last, F.col("whole"))
    return (
        joined.select(
            F.col("who.number").alias("number"),
            F.when(whole, F.col("n_longer"))
            .otherwise(F.col("n_replaced") - 1 + shorter.isNotNull().cast("int"))
            .alias("n_near"),
            F.when(whole, F.col("longer")).otherwise(F.least("replaced", shorter)).alias("near"),
        )
        .where("n_near > 0")
        .groupBy("number")
        .agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``number`` to the last one; every round doubles the steps taken.

    A form is several times as frequent as its word, so the rounds are few.
    """
    ends = forms.select("number", F.col("form").alias("root")).checkpoint()
    while True:
        beyond = ends.select(F.col("number").alias("root"), F.col("root").alias("beyond"))
        moved = ends.join(beyond, "root", "left").checkpoint()
        ends = moved.select("number", F.coalesce("beyond", "root").alias("root"))
        if moved.where("beyond is not null").isEmpty():
            return ends


def spelling_variants(
    docs: DataFrame,
    text_column: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    times: int = TIMES,
) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are those of ``word_counts`` that occur at least ``least_count`` times
    (``n``).  Two words are near if one letter inserted, deleted or replaced
    turns one into the other; ``n_near`` counts a word's near words.  Its
    ``form`` is the most frequent of them (of equals, the first in code-point
    order), if that occurs at least ``times`` as often as the word; else null.
    ``root`` is where following forms ends, the word itself without a form.

    Null and empty texts add nothing; repeated rows count each time.  No words
    give no rows.  Other columns are ignored.
    """
    if least_letters <= BEGINNING or times < 2:
        raise ValueError(f"least_letters must be more than {BEGINNING} and times at least 2")
    spark = docs.sparkSession
    storage_root(spark)
    stored = fresh_location(spark, "spelling")
    word_counts(docs, text_column, least_letters).where(F.col("n") >= least_count).write.parquet(f"{stored}/words")
    words = spark.read.parquet(f"{stored}/words")
    backward = _with_paths(words.select(F.reverse("word").alias("word"), "n"))
    backward = backward.select(F.reverse("word").alias("word"), F.reverse("path").alias("suffix"))
    forward = _with_paths(words).withColumnRenamed("path", "prefix").withColumn("number", F.element_at("prefix", -1))
    forward.join(backward, "word").write.parquet(f"{stored}/numbered")
    numbered = spark.read.parquet(f"{stored}/numbered")

    named = numbered.select("word", "n", "number")
    near = named.join(_neighbours(numbered), "number", "left")
    much_more = -F.col("near.n") >= times * F.col("n")
    formed = near.select(
        "number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much_more, F.col("near")).alias("near")
    ).checkpoint()
    forms = formed.where("near is not null").select("number", F.col("near.number").alias("form"))

    def words_of(name: str) -> DataFrame:
        return named.select(F.col("number").alias(name), F.col("word").alias(f"{name}_word"))

    found = (
        _roots(forms)
        .join(forms, "number")
        .join(words_of("form"), "form")
        .join(words_of("root"), "root")
        .select("number", "form_word", "root_word")
    )
    return formed.join(found, "number", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        "n_near",
        (-F.col("near.n")).alias("form_n"),
    )
