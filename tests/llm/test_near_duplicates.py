import random
import re

import pytest

from marginkit.llm.near_duplicates import near_duplicates, prefix_length


def shingles(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def made_up():
    """Texts in families: each member changes a few words of its family's base text."""
    rng = random.Random(7)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    rows = []
    for size in [40, 6, 5, 2, 2, 1, 1, 1]:
        base = words(rng.randint(60, 260))
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randint(0, len(base) // 40)):
                text[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
            rows.append(" ".join(text))
    rows += [rows[0], rows[0].upper(), rows[50], None, "", " ?! ", None, "two words", "two, words", "other words"]
    return [(100 + i, t) for i, t in enumerate(rng.sample(rows, len(rows)))]


def by_brute_force(rows, similarity):
    sets = {i: shingles(t) for i, t in rows}
    near = {
        i: {j for j, b in sets.items() if j != i and a and b and len(a & b) / len(a | b) >= similarity}
        for i, a in sets.items()
    }
    out = {}
    for i in sorted(sets):
        stack, seen = [i], {i}
        while stack:
            for j in near[stack.pop()] - seen:
                seen.add(j)
                stack.append(j)
        out[i] = (min(seen), len(near[i]))
    return out


@pytest.mark.parametrize("limits", [{}, {"block": 8, "broadcast_nodes": 0}])
def test_classes_and_links_equal_brute_force(spark, limits):
    rows = made_up()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, key int").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, recall=0.99999, **limits).collect()}
    assert got == by_brute_force(rows, 0.8)


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_length(14, 5, 0.8, 0.99) == 5
    assert prefix_length(14, 5, 0.8, 0.999) == 4
    assert prefix_length(1, 5, 0.8, 0.999) == 1


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
