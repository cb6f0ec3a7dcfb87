import os
import random
import zlib

import numpy as np
import pytest

from marginkit.llm.packing import byte_level_encoding, pack_documents, packed_pieces


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole_ids(definition, texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(definition).encode_batch(texts, add_special_tokens=False)]


def test_fast_encoding_gives_the_tokenizers_own_ids(definition):
    rng = random.Random(5)
    parts = ["a", "Word", " ", "  ", "\n", "\t", " \n", "don't", "42", "é", "中文", "<|endoftext|>", "!?", "\x1c", " ", "x" * 90]
    texts = ["", " ", "  lead", "trail ", "a  b", "a \n b", "tab\t x"] + [
        "".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)
    ]
    with open(definition, encoding="utf-8") as file:
        encoding = byte_level_encoding(file.read())
    got = [encoding.encode_to_numpy(t, allowed_special="all").tolist() for t in texts]
    assert got == whole_ids(definition, texts)


def test_every_id_lies_in_one_piece_and_sequences_are_gapless(spark, definition):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "be", "gamma.", "12"], k=rng.randint(0, 900))) for _ in range(120)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", "same", "same"])] + [(1, "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    pieces = pack_documents(docs, definition, step_tokens=4096, buffer_tokens=5_000).collect()
    wanted = {}
    for (i, t, _), ids in zip(rows, whole_ids(definition, [t or "" for _, t, _ in rows]), strict=True):
        wanted.setdefault(i, []).append([*ids, 0])
    for i, docs_ids in wanted.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: (p.doc_tokens, p.start))
        if len(docs_ids) == 1:
            joined = b"".join(bytes(p.tokens) for p in own)
            assert np.frombuffer(joined, "<u4").tolist() == docs_ids[0]
            assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        else:
            assert sum(p.length for p in own) == sum(map(len, docs_ids))
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append(p)
    padding, steps = 0, {}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        used = 0
        for p in own:
            assert p.offset == used
            used += p.length
        assert used <= own[0].window in (128, 256, 512, 1024) and (used == own[0].window or own[0].window == 1024)
        padding += own[0].window - used
        steps[own[0].window, own[0].step] = steps.get((own[0].window, own[0].step), 0) + own[0].window
    assert padding < 3 * 1024
    assert max(steps.values()) == 4096
    assert all(v == 4096 or (w, s + 1) not in steps for (w, s), v in steps.items())


def test_no_rows_make_no_sequences(spark, definition):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0


def test_query_checksums_the_ids(spark, data_dir):
    rows = packed_pieces(spark, f"{data_dir}/sf0.001").where("start = 0 and length = doc_tokens").limit(5).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for r in rows:
        ids = [*whole_ids(path, [texts[r.doc_id]])[0], 0]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
