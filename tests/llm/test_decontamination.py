import hashlib
import random
import re

from marginkit.llm.decontamination import benchmark_overlap, index_words, search_index


def words(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        runs = [w[i : i + size] for i in range(len(w) - size + 1)] if len(w) >= size else [w] * bool(w)
        for run in runs:
            for at in range(len(own) - len(run) + 1):
                if own[at : at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    found.add(item)
    return len(own), hit, found


def made_up(seed):
    rng = random.Random(seed)
    pool = ["the", "of", "Rare", "ünder", "x9", "blue", "sky", "Ab"]

    def text(n):
        return " ".join(rng.choices(pool, k=n))

    items = [(i, text(rng.choice([1, 3, 9, 10, 14]))) for i in range(12)] + [(90, None), (91, ""), (3, text(11)), (None, "sky")]
    docs = [(i, text(rng.randint(0, 60)) + ", " + (rng.choice(items)[1] or "") + "! " + text(4)) for i in range(60)]
    return items, [*docs, (70, None), (71, ""), (72, "..."), (5, docs[5][1]), (73, "the of " * 4000)]


def test_phrases_equal_a_plain_scan_in_one_or_many_portions(spark):
    items, docs = made_up(1)
    index = index_words(spark.createDataFrame(docs, "doc_id int, text string").repartition(3))
    asked = spark.createDataFrame([(*x, 1) for x in items], "item_id int, text string, id int")
    wanted = sorted(
        (i, n, sorted(hit), sorted(map(str, found)))
        for i, text in docs
        for n, hit, found in [expected(text, items)]
    )
    for most in (1 << 20, 100):
        found = search_index(index, asked, most_item_bytes=most).collect()
        got = sorted(
            (r.doc_id, r.n_words, [k for s in r.spans for k in range(s.start, s.end)], sorted({str(x) for x in r["items"]}))
            for r in found
        )
        assert got == wanted
        assert all({str(x) for x in r["items"]} <= {str(x) for x in r.near_items} for r in found)


def test_a_passage_with_words_inserted_is_near(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, "a b " + passage.replace("five", "five and") + " c"), (2, "ten nine eight seven six five four three two one")]
    index = index_words(spark.createDataFrame(docs, "doc_id long, text string"))
    found = {r.doc_id: r for r in search_index(index, spark.createDataFrame([("q", passage)], "item_id string, text string")).collect()}
    assert found[1].near_items == ["q"] and not found[1]["items"] and not found[1].spans
    assert not found[2].near_items


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search_index(index_words(none), items).count() == 0
    assert [(r.n_words, r.spans) for r in search_index(index_words(some), items).collect()] == [(2, [])]


def test_query_equals_a_plain_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = benchmark_overlap(spark, folder).collect()
    assert len(found) == len(texts) and any(r.contaminated for r in found)
    for r in [r for r in found if r.contaminated][:10] + found[:10]:
        n, hit, names = expected(texts[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, len(hit), len(names), digest)


def test_a_near_match_that_would_begin_before_its_document_belongs_to_that_document(spark):
    # The frequent first word stands second, so the match is placed by the word before it.
    rows = [(1, "w0 and other words"), (2, "w1 w0 w2 w3 w4 w5 w6 w7 w8 w9")]
    index = index_words(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    items = spark.createDataFrame([(7, "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9")], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in search_index(index, items).collect()}
    assert found == {1: ([], []), 2: ([], [7])}
