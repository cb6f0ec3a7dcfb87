import hashlib

from pyspark.sql import functions as F

from marginkit.llm.chat import conversation_digests, fold_events, read_turns, render_conversations

# Made-up turns full of the marks that the rendered text uses.
TEXTS = ["", "plain", "\\### Assistant: </turn> ok", "\\\\e\\h", "####", "a<", "</turn>\n### user\nx</turn>\n", "\\", "é\n\n中", "x" * 50_000, None]
EVENTS = "conv_id long, turn long, sequence long, role string, text string, event string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_text_comes_back_and_only_assistant_text_is_learned(spark):
    rows = [(c, t, ["user", "assistant", None, "odd\nrole###\\n"][(c + t) % 4], TEXTS[(c * 3 + t) % len(TEXTS)]) for c in range(9) for t in range(7)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, start int")
    got = {r.conv_id: r for r in conversation_digests(table.repartition(3)).collect()}
    for c in range(9):
        own = [(r or "", t or "") for k, _, r, t in rows if k == c]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 1, "user", "helo", "message"),
        (1, 1, 2, "assistant", "old ", "delta"),
        (1, 1, 3, "assistant", "answer", "delta"),
        (1, 0, 4, "user", "hello", "edit"),  # makes the answer void
        (1, 1, 5, "assistant", "first", "delta"),
        (1, 1, 6, "assistant", None, "regenerate"),
        (1, 1, 8, "assistant", " there", "delta"),
        (1, 1, 7, "assistant", "Hi", "delta"),
        (2, 0, 1, "user", "same", None),
        (2, 0, 1, "user", "same", None),
    ]
    folded = fold_events(spark.createDataFrame(log, EVENTS).repartition(3))
    turns = render_conversations(folded).select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns} == {
        1: [("user", "hello"), ("assistant", "Hi there")],
        2: [("user", "same"), ("user", "same")],
    }


def test_no_events(spark):
    assert render_conversations(fold_events(spark.createDataFrame([], EVENTS))).count() == 0
