import itertools
import random
import re

import numpy as np

from marginkit.llm.personal_data import (
    PATTERNS, Field, Stretch, find_spans, label_sample, mask_personal_data, pattern_spans, personal_data, train_field,
)

# Made-up contacts; the card numbers are test numbers.
MAIL, IP, CARD, PHONE = "jo.do+x@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 555-0100"


def test_patterns_keep_only_plausible_matches():
    text = f"a {MAIL}, {IP}, {CARD}; {PHONE}. v1.2.3.999 4111111111111112 +1 23 a@b é{IP}"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", MAIL), ("ip", IP), ("ip", IP), ("card", CARD), ("phone", PHONE)
    ]


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(4)
    field = Field(rng.normal(size=(60, 5)), rng.normal(size=(5, 5)))
    stretches = [Stretch(0, [(0, 1)] * n, rng.integers(0, 60, (n, 8))) for n in (1, 4, 2, 5, 3, 1)]
    for stretch, labels in zip(stretches, field.decode(stretches), strict=True):
        score = field.emission[stretch.features].sum(axis=1)
        best = max(
            itertools.product(range(5), repeat=len(score)),
            key=lambda y: sum(score[i, k] for i, k in enumerate(y)) + sum(field.transition[a, b] for a, b in zip(y, y[1:])),
        )
        assert tuple(labels) == best


def trained(spark):
    texts = [f"word {i} {MAIL} more" for i in range(30)] + [f"call +1 (555) 555-01{i:02} now" for i in range(60)]
    texts += [f"version 2.{i} of 19{i:02}" for i in range(60)] + [f"card {CARD} is made up {i}" for i in range(20)] + [f"from {IP} x{i}" for i in range(20)]
    return train_field(label_sample(spark.createDataFrame([(t,) for t in texts], "text string")))


def test_the_model_adds_what_patterns_miss_and_keeps_the_rest(spark):
    field = trained(spark)
    text = f"call (555) 555-0142 or {PHONE}, version 2.7 of 1984"
    (known, added), = find_spans([text], field)
    assert known == pattern_spans(text)
    assert [(k, text[a:b].lstrip("(")) for k, a, b in added] == [("phone", "555) 555-0142")]
    docs = [(1, text, "k"), (1, text, "k"), (2, None, "k"), (3, "", "k"), (4, "plain " * 20_000 + MAIL, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, known string")
    found = {r.doc_id: r for r in personal_data(table, field).collect()}
    assert not found[2].known and not found[3].added and found[4].known[0].start == 120_000
    masked = {r.doc_id: r for r in mask_personal_data(table, field).collect()}
    assert masked[1].text.endswith("<phone> or <phone>, version 2.7 of 1984") and masked[2].text is None
    assert masked[4].text.endswith("plain <email>") and masked[1].known == "k"


def test_neighbouring_numbers_are_found_one_by_one(spark):
    field = trained(spark)
    # Made-up numbers, one per line, in a row, and beside one that the pattern knows.
    for text, wanted in [
        ("(555) 555-0142\n(555) 555-0143", ["555) 555-0142", "555) 555-0143"]),
        ("call (555) 555-0142 (555) 555-0143 now", ["555) 555-0142", "555) 555-0143"]),
        (f"{PHONE}\n(555) 555-0143", ["555) 555-0143"]),
        ("phone: 5555550142", ["5555550142"]),
        ("call 555 555 0142 now", ["555 555 0142"]),
    ]:
        ((_, added),) = find_spans([text], field)
        assert [text[a:b].lstrip("(") for kind, a, b in added if kind == "phone"] == wanted, text


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert train_field(label_sample(none)) is None
    assert personal_data(none, None).count() == mask_personal_data(none, None).count() == 0


def test_addresses_are_the_leftmost_matches_of_their_patterns():
    # Made-up texts of the characters that matter.
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("ab1@@.._- 2", k=draw.randint(1, 24)))
        wanted = [("email", m.start(), m.end()) for m in PATTERNS["email"].finditer(text)]
        numbers = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        wanted += [("ip", m.start(), m.end()) for m in numbers if all(int(p) <= 255 for p in m.group().split("."))]
        assert [s for s in pattern_spans(text) if s[0] in ("email", "ip")] == wanted


def test_long_runs_without_spaces_are_read_in_one_go():
    text = "a" * 3_000_000 + " " + "7" * 3_000_000 + " x@example.org " + "0" * 5000 + "1.2.3.4"
    found = pattern_spans(text)
    assert [text[a:b] for kind, a, b in found if kind == "email"] == ["x@example.org"]
    assert sum(kind == "ip" for kind, _, _ in found) == 1
