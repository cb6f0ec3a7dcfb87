import random
import zlib
from collections import defaultdict

import pytest

from marginkit.llm.sharding import document_shards, kd_shards


def check(rows, texts, shards, slack):
    size = defaultdict(int)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shard_of[r.text_crc32, r.size].add(r.shard)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts
    )
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    mean = sum(size.values()) / shards
    assert set(size) == set(range(shards)) and max(abs(s - mean) for s in size.values()) <= slack * mean


@pytest.mark.parametrize("shards", [8, 3])
def test_shards_are_level_and_keep_copies_together(spark, shards):
    rng = random.Random(2)
    texts = [(i, "ab\n é"[i % 5] * rng.randint(0, 900)) for i in range(3000)]
    texts += [(4000 + i, "copied text " * 9) for i in range(900)] + [(7000, None), (7001, ""), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, shard int").repartition(4)
    check(kd_shards(docs, shards=shards, block_rows=500).collect(), texts, shards, 0.03)


def test_leaves_follow_the_target_bytes(spark):
    docs = spark.createDataFrame([(i, "x" * 99 + str(i)) for i in range(400)], "doc_id long, text string")
    assert {r.shard for r in kd_shards(docs, shards=None, target_bytes=8_000).collect()} == set(range(6))


def test_no_rows(spark):
    assert kd_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    check(document_shards(spark, f"{data_dir}/sf0.01").collect(), [tuple(r) for r in docs], 8, 0.03)


def test_a_thousand_leaves(spark):
    rng = random.Random(3)
    texts = [(i, "a b\n" * rng.randint(1, 60) + str(i)) for i in range(60_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    total = sum(len(t) + 1 for _, t in texts)
    check(kd_shards(docs, shards=None, target_bytes=-(-total // 1000)).collect(), texts, 1000, 0.1)
