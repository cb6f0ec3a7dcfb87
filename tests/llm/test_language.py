from marginkit.llm.language import document_languages, identify_languages, train_languages

# Made-up sentences with the letters typical of each language.
SAMPLES = {
    "en": "the thing that they wished with all of their strength was there",
    "de": "die einheit und der schöne zug über den fluß verschwand nicht",
    "fr": "les élèves étaient à la fenêtre avec leurs beaux cadeaux",
    "es": "la canción del niño que llegó mañana con los años",
    "xx": "zzk qqv zzk vvq kqz zqk",
}


def rows(times):
    words = {lang: text.split() for lang, text in SAMPLES.items()}
    return [
        (f"{lang}{i}", " ".join(w[(i * k) % len(w)] for k in range(1, 9)), lang) for lang, w in words.items() for i in range(1, times)
    ]


def test_texts_get_their_language_whatever_stands_beside_them(spark):
    known = spark.createDataFrame([*rows(40), ("n", "no label", None), ("m", None, "en")], "doc_id string, text string, lang string")
    model = train_languages(known)
    asked = [*SAMPLES.items(), ("null", None), ("empty", ""), ("digits", "12 - 34"), ("letter", "é"), ("en", SAMPLES["en"] * 900)]
    table = spark.createDataFrame([(*a, 1.0) for a in asked], "doc_id string, text string, score double")
    for parts in (1, 4):
        found = sorted((r.doc_id, r.lang_pred, round(r.score, 6)) for r in identify_languages(table.repartition(parts), model).collect())
        assert all(0 <= s <= 1 for _, _, s in found)
        assert [(i, p) for i, p, _ in found if i in SAMPLES] == sorted([(k, k) for k in SAMPLES] + [("en", "en")])
        assert {i: p for i, p, _ in found if i in ("null", "empty", "digits")} == dict.fromkeys(("null", "empty", "digits"), "und")
        assert next(p for i, p, _ in found if i == "letter") != "und"


def test_copies_neither_fill_the_sample_nor_hide_a_language(spark):
    copied = [("c", SAMPLES["de"], "de")] * 6000
    known = spark.createDataFrame(copied + [r for r in rows(200) if r[2] == "en"], "doc_id string, text string, lang string")
    model = train_languages(known, rows_per_language=100)
    asked = spark.createDataFrame([("de", SAMPLES["de"]), ("en", SAMPLES["en"])], "doc_id string, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()} == {"de": "de", "en": "en"}


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert train_languages(none) is None
    some = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(some, None).collect()] == [(1, "und", 0.0)]
    assert identify_languages(none, None).count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    held = found.where("held_out and lang is not null").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert held > 0.97
