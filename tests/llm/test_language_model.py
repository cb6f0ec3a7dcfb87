import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marginkit.llm.language_model import (
    MIDDLES,
    MIXTURES,
    Block,
    Filter,
    _keys,
    _rows,
    encode_corpus,
    language_model_scores,
    learn,
    score_corpus,
)


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), "</s>"]


def test_baseline_is_exact_and_the_model_is_better_on_unseen_texts(spark):
    rng = np.random.default_rng(3)
    follow = {w: rng.choice(60, 3) for w in range(60)}

    def text(n):
        out = [int(rng.integers(60))]
        while len(out) < n:
            out.append(int(rng.choice(follow[out[-1]])))
        return " ".join(f"W{w}" for w in out)

    rows = [(i, text(80), i % 5 == 2) for i in range(300)]
    rows += [(900, None, False), (901, "", True), (902, " \n", False), (903, "never seen, é", True), (5, "w1 W1", False)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, held boolean, ids int").repartition(4)
    learned = Counter(t for _, x, held in rows if not held for t in tokens(x))
    n, v = sum(learned.values()), len(learned)
    blocks = encode_corpus(docs, F.col("held"))
    whole, ranges, asked = (
        sorted(scored.withColumnRenamed("id", "doc_id").collect(), key=lambda r: (r.doc_id, r.n_tokens))
        for scored in (
            language_model_scores(docs, F.col("held")),
            score_corpus(blocks, 3000),
            score_corpus(blocks, 3000, broadcast_bytes=0),
        )
    )
    # A filter that is asked where it lies gives the scores of a broadcast one.
    assert ranges == asked
    for found in (whole, ranges):
        for r, (_, x, held) in zip(found, sorted(rows, key=lambda r: (r[0], len(tokens(r[1])))), strict=True):
            own = tokens(x)
            assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(own), n)
            assert r.n_known == sum(learned[t] > 0 for t in own)
            assert math.isclose(r.base_score, sum(math.log10((learned[t] + 1) / (n + v + 1)) for t in own), abs_tol=1e-6)
        unseen = [r for r in found if r.held_out and r.n_tokens > 50]
        assert sum(r.score for r in unseen) > 0.75 * sum(r.base_score for r in unseen)
        assert all(r.score <= 0 for r in found)


def test_a_passage_known_from_one_text_beats_its_words_in_another_order(spark):
    words = [f"w{i}" for i in range(60)]
    passage, shuffled = " ".join(words), " ".join(words[::2] + words[1::2])
    rows = [(1, passage, False), (2, passage, True), (3, shuffled, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    blocks = encode_corpus(docs, F.col("held"))
    for size in (1 << 20, 0):
        score = {r.id: r.score for r in score_corpus(blocks, broadcast_bytes=size).collect()}
        assert score[2] > score[3] + 3


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model_scores(none, F.lit(False)).count() == 0
    blocks = encode_corpus(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True))
    for size in (1 << 20, -1):
        only = score_corpus(blocks, broadcast_bytes=size).collect()
        assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in only] == [(3, 0, 0, 0.0, 0.0)]


def test_chances_of_all_next_words_add_up_to_one(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    blocks = encode_corpus(docs, F.lit(False))
    model = learn(blocks, 1_500_000)
    known = Filter.of(model.parts.toArrow(), range(model.buckets))
    found = [Block.of(r) for r in _rows(iter(blocks.select("words", "numbers", "first", "held_out").toArrow().to_batches()))]
    words, count = np.unique(np.concatenate([b.words[b.number] for b in found]), return_counts=True)
    chance = (count + 1) / model.space
    level = MIDDLES[known.level(_keys(words))]
    rng = np.random.default_rng(1)
    for low, high in ((1, 1), (2, 5), (50, 200), (1000, 10**9)):
        sums = []
        for at in rng.permutation(np.flatnonzero((count >= low) & (count <= high)))[:150]:
            pair = MIDDLES[known.level(_keys(np.full_like(words, words[at]), words))]
            chances = model.smoothing.chances(pair, np.full(len(words), level[at]), chance)
            sums.append([c.sum() for c in chances])
        assert np.abs(np.mean(sums, axis=0) - 1).max() < 0.2, (low, np.mean(sums, axis=0))
        # Single words differ by whether common or rare ones follow them.
        assert np.max(sums) < 2.5 and np.min(sums) > 0.6, (low, np.min(sums), np.max(sums))
    assert len(MIXTURES) == len(sums[0])
