import numpy as np
from pyspark.sql import functions as F

from marginkit.llm import quality
from marginkit.llm.quality import grade_documents, rated_documents, train_grades, train_on_labels


def test_grades_follow_telling_words(spark):
    rows = [(f"w{i} w{i * 7 % 90} and then {['awful', 'dull', 'fine'][i % 3]} w{i * 3 % 50}", i % 3) for i in range(300)]
    model = train_grades(spark.createDataFrame([*rows, ("none", None), (None, 2)], "text string, grade int"))
    asked = [(1, "so awful w3"), (2, "so dull w3"), (3, "so fine w3"), (4, None), (5, ""), (3, "so fine w3"), (6, "fine " * 99_999)]
    table = spark.createDataFrame([(*a, 0) for a in asked], "doc_id long, text string, grade int")
    found = {r.doc_id: r for r in grade_documents(table, model, wanted=2).collect()}
    assert [round(found[i].expected_grade) for i in (1, 2, 3)] == [0, 1, 2]
    assert found[3].tail_probability > 0.5 > found[2].tail_probability
    assert all(0 <= r.expected_grade <= 2 for r in found.values())


def test_without_ratings_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, grade int")
    assert train_grades(none) is None
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [tuple(r) for r in grade_documents(some, None, 2).collect()] == [(1, None, None)]
    assert grade_documents(none, None, 2).count() == 0


def test_copies_neither_fill_the_sample_nor_hide_a_grade(spark):
    rows = [("awful thing", 0)] * 6000
    rows += [(f"{word} w{i} and w{i * 7 % 90}", grade) for word, grade in (("awful", 0), ("fine", 2)) for i in range(90)]
    model = train_grades(spark.createDataFrame(rows, "text string, grade int"), most_rows=150)
    asked = spark.createDataFrame([(1, "awful thing"), (2, "fine w3 and w21")], "doc_id long, text string")
    found = {r.doc_id: r.expected_grade for r in grade_documents(asked, model, wanted=2).collect()}
    assert found[1] + 0.3 < found[2]


def test_learning_from_labels_moves_no_texts(spark, monkeypatch):
    rows = [(i, f"{['awful', 'dull', 'fine'][i % 3]} w{i // 6}") for i in range(300)] + [(300, None), (301, "unrated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rated = [(i, int(i % 3 == 2), int(i % 3 == 0)) for i in range(300)]
    labels = spark.createDataFrame(rated, "doc_id long, quality int, toxic int")
    drawn = []
    fit = quality._fit_texts
    monkeypatch.setattr(quality, "_fit_texts", lambda texts, grades: drawn.append(texts) or fit(texts, grades))
    model, known = train_on_labels(docs, labels), train_grades(rated_documents(docs, labels))
    assert np.array_equal(model.weights, known.weights) and np.array_equal(model.thresholds, known.thresholds)
    plan = drawn[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan and drawn[0].count() == 150


def test_grades_of_texts_not_learned_from(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rated = rated_documents(docs, labels).withColumn("held", F.xxhash64("text") % 4 == 0)
    model = train_grades(rated.where("not held"))
    found = grade_documents(rated.where("held"), model, wanted=2).join(labels, "doc_id")
    selected = F.avg((F.col("tail_probability") >= 0.5).cast("int"))
    assert found.where("quality = 1 and toxic = 0").select(selected).first()[0] > 0.93
    assert found.where("quality = 0 or toxic = 1").select(selected).first()[0] < 0.1
