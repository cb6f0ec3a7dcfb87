import random
from collections import Counter

from marginkit.llm.spelling import spelling_variants


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, times):
    near = {w: [u for u in counts if is_near(w, u)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda u: (-counts[u], u), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    counts = Counter()
    while len(counts) < 700:
        word = "".join(rng.choice("abÿ") for _ in range(rng.randint(4, 9)))
        counts[word] = rng.choice([1, 2, 2, 3, 5, 7, 20, 20, 60, 200])
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [(i, " 7".join(words[i::40]).replace("a", "A", i)) for i in range(40)]
    docs = spark.createDataFrame(texts, "n long, text string").repartition(4)
    found = spelling_variants(docs, least_letters=5, times=3).collect()
    expected = variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}, 3)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(form and form != root for _, form, root, *_ in expected)


def test_odd_rows(spark):
    # Made-up words: one of 50,000 letters, one with letters outside A-Z, and one cut by a digit.
    long = "lang" * 12_500
    texts = [None, "", long, long, long[:-1], long[:-1], "Überaus überaus Überaus", "half7half half7half", "seventy" * 2]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        long: (None, long, 2, 1, None),
        long[:-1]: (None, long[:-1], 2, 1, None),
        "Überaus": (None, "Überaus", 2, 0, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0
