"""All stages of the corpus pipeline on a small made-up corpus, with the documents each should keep."""

import os
import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the house of a small river with green trees and old stones where people walk in the morning light".split(),
    "de": "das haus an einem kleinen fluss mit grünen bäumen und alten steinen wo leute am morgen gehen".split(),
}
BENCHMARK = "which planet turns around its own axis faster than every other one known to astronomers today"


def sentence(rng, lang, words):
    # A number after every few words keeps random texts from sharing shingles.
    return " ".join(w if i % 4 else f"{w}{rng.randrange(10**6)}" for i, w in enumerate(rng.choices(WORDS[lang], k=words)))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Documents before the first stage and after each one."""
    rng = random.Random(4)
    docs = [(i, sentence(rng, "en" if i % 2 else "de", 60), "en" if i % 2 else "de") for i in range(60)]
    first = docs[7][1].split()
    docs += [
        (100, None, "en"),
        (101, "", "en"),
        (102, "12 34 56", "en"),
        (103, docs[7][1], "en"),
        (104, " ".join([*first[:-1], "changed"]), None),
        (105, sentence(rng, "en", 30) + " " + BENCHMARK + " " + sentence(rng, "en", 30), "en"),
        (106, sentence(rng, "en", 30) + " write to made.up@example.com today", "en"),
        (107, sentence(rng, "de", 20_000), "de"),
        (1, docs[1][1], "en"),
    ]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, lang, "web", None if t is None else len(t)) for i, t, lang in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", BENCHMARK), ("q2", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    found = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stored = f"{folder}/{name}"
        stage(spark, found[-1], folder).write.parquet(stored)
        found.append(spark.read.parquet(stored))
    return found


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_each_stage_keeps_what_it_should(stages):
    docs, known, distinct, clean, masked, packed = stages
    everything = sorted([*range(60), 1])
    assert ids(known) == everything + [103, 104, 105, 106, 107]
    assert ids(distinct) == everything + [105, 106, 107]
    assert ids(clean) == ids(masked) == everything + [106, 107]
    assert all(stage.columns == docs.columns for stage in (known, distinct, clean, masked))
    assert set(ids(packed)) == set(ids(masked))


def test_masking_changes_only_personal_data(stages):
    before = {r.doc_id: r.text for r in stages[3].collect()}
    after = {r.doc_id: r for r in stages[4].collect()}
    assert "example.com" not in after[106].text and after[106].text.endswith(" today")
    assert all(after[i].text == before[i] for i in before if i != 106)
    assert all(r.n_chars == len(r.text) for r in after.values())


def test_packing_holds_every_token_once(stages):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = sum(len(encoder.encode(r.text, add_special_tokens=False).ids) + 1 for r in stages[4].collect())
    assert stages[5].groupBy().sum("length").first()[0] == tokens


def test_empty_tables(spark, stages, tmp_path):
    folder = str(tmp_path)
    stages[0].limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
