import random
from collections import Counter, defaultdict

import pytest

from marginkit.llm.mixing import fill_level, mix_sources


def targets(sizes, weights, words, epochs):
    """Fill one source after the other until none is over its limit."""
    full, given = {}, 0.0
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in full)
        aims = {s: w * (words - given) / open_weight for s, w in weights.items() if s not in full}
        over = [s for s, aim in aims.items() if aim > epochs * sizes[s]]
        if not over:
            return aims | full
        full |= {s: float(epochs * sizes[s]) for s in over}
        given = sum(full.values())
        if len(full) == len(weights):
            return full


def corpus(seed=1):
    rng = random.Random(seed)
    rows, sources = [], ["big"] * 30 + ["b", "c", "c", "c", "é", None, None, "rare"]
    for i in range(3000):
        source = rng.choice(sources)
        size = 1 if source == "rare" else int(rng.paretovariate(1.3) * 9)
        rows.append((i, " \tword" * size, source, 5))
    return rows


WEIGHTS = {"big": 1.0, "b": 9.0, "c": 2.0, "é": 4.0, None: 0.5, "rare": 30.0}


def test_targets_and_taken_words(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")
    mixed = mix_sources(docs.repartition(5), weights, seed=3, block_rows=200).collect()
    source_of, sizes, taken, longest = {r[0]: r[2] for r in rows}, Counter(), Counter(), Counter()
    aims, seen = {}, defaultdict(set)
    for r in mixed:
        s = source_of[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        longest[s] = max(longest[s], r.size)
        aims[s] = r.target
        seen[s].add(r.copies)
        assert r.taken == r.size * r.copies and r.copies <= 3
    assert len(mixed) == len(rows) and all(r.source_size == sizes[source_of[r.doc_id]] for r in mixed)
    assert aims == pytest.approx(targets(sizes, WEIGHTS, sum(sizes.values()), 3))
    assert aims["rare"] == 3 * sizes["rare"] and seen["rare"] == {3}
    for s in WEIGHTS:
        assert max(seen[s]) - min(seen[s]) <= 1
        assert abs(taken[s] - aims[s]) <= max(longest[s] / 2, sizes[s] / 64)
    again = mix_sources(docs.repartition(2, "text"), weights, seed=3, block_rows=200).collect()
    assert sorted(again) == sorted(mixed)
    other = mix_sources(docs, weights, seed=4).collect()
    assert {(r.doc_id, r.copies) for r in other} != {(r.doc_id, r.copies) for r in mixed}


def test_more_words_than_allowed_repetitions_give(spark):
    sources = spark.createDataFrame([(10, 1.0), (20, 5.0)], "source_size long, weight double")
    assert fill_level(sources, 61, 2) == float("inf")
    assert fill_level(sources, 36, 2) == pytest.approx(6.0)
    assert fill_level(sources, 55, 2) == pytest.approx(15.0)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "one two", "b"), (3, "one two", "b"), (4, "x", "unlisted"), (None, "y z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0), (None, 1.0), ("gone", 1.0)], "source string, weight double")
    found = sorted((r.doc_id or 0, r.size, r.source_size, r.copies) for r in mix_sources(docs, weights, words=6).collect())
    assert found[1:3] == [(1, 0, 0, 0), (2, 0, 0, 0)] and found[5] == (4, 1, 1, 0)
    assert [f[:3] for f in found if f[0] in (0, 3)] == [(0, 2, 2), (3, 2, 4), (3, 2, 4)]
    # Three words are wanted of b and of the null source, whose documents have two each.
    assert sum(f[1] * f[3] for f in found if f[0] == 3) in (2, 4) and found[0][3] in (1, 2)
    assert mix_sources(docs.limit(0), weights).count() == 0
