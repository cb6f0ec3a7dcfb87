import random

from marginkit.llm.periodic_runs import collapse_runs


def runs_of(words):
    """Every maximal stretch with its smallest period, lag by lag."""
    found = []
    for lag in range(1, len(words) // 3 + 1):
        i = lag
        while i < len(words):
            start = i - lag
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            size = i - start
            shorter = (all(words[k] == words[k - d] for k in range(start + d, i)) for d in range(1, lag))
            if size >= max(24, 3 * lag) and not any(shorter):
                found.append((start, size, lag))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept_of(words, runs):
    gone = {k for start, size, lag in runs for k in range(start + lag, start + size)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for i in range(400):
        words = []
        while len(words) < rng.randint(1, 160):
            piece = [rng.choice("abAé") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 16, 17]))]
            words += piece * rng.choice([1, 1, 2, 4, 13]) + piece[: rng.randint(0, len(piece))]
        texts.append((i, rng.choice([" ", "\n\t", " \r"]).join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert sum(len(r.runs) for r in rows.values()) > 200
    for i, text in texts:
        expected = runs_of(text.split())
        assert [tuple(r) for r in rows[i].runs] == expected
        assert rows[i].collapsed == kept_of(text.split(), expected)


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, " \t\n"), (4, "no\u00a0break " * 30), (4, "no\u00a0break " * 30), (None, "x " * 23)]
    docs = spark.createDataFrame([(*t, 7) for t in texts], "doc_id long, text string, runs int")
    rows = collapse_runs(docs).collect()
    found = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows)
    once = (4, 30, [(0, 30, 1)], "no\u00a0break")
    assert found == [(0, 23, [], " ".join("x" * 23)), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), once, once]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_very_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "again " * 400_000 + "end")], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 400_000, 1)] and row.collapsed == "again end"
