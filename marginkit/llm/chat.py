"""Rebuild conversations from their event logs and render them for training.

A log row says what happened to a turn: a whole ``message``, a streamed
``delta``, an ``edit`` that rewrites the turn and makes later turns void, or a
``regenerate`` that discards the turn's text before new deltas arrive.  Rows
are folded in log order into final messages, and messages into one text per
conversation, all in column expressions.

Turns are written as ``### role``, a line break, the text and ``</turn>``.
Inside texts these marks are escaped with a backslash, so the output can be
split at the marks and gives every text back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
#: Strings that mean something in the output, and how texts write them.
ESCAPES = {"###": "\\h", "</turn>": "\\e"}
#: A role must also stay on its line.
ROLE_ESCAPES = ESCAPES | {"\n": "\\n"}


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark, written in escapes.items():
        out = F.replace(out, F.lit(mark), F.lit(written))
    return out


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    def restore(part: Column) -> Column:
        for mark, written in escapes.items():
            part = F.replace(part, F.lit(written), F.lit(mark))
        return part

    # Escaped backslashes come in pairs; between the pairs only marks are escaped.
    return F.array_join(F.transform(F.split(text, r"\\\\"), restore), "\\")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``turn``, ``sequence``, ``role``, ``text``) of event logs.

    ``events`` has those columns and ``event``.  Rows of one turn count from its
    last edit or regeneration on; rows of a turn are void if an earlier turn was
    edited after them.  Deltas since then are joined in log order.  Null texts
    are empty; an unknown or null event is a message.  Several messages for one
    turn all stay.
    """
    own = Window.partitionBy("conv_id", "turn")
    before = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    event = F.coalesce("event", F.lit("message"))
    valid = (
        events.select("conv_id", "turn", "sequence", "role", F.coalesce("text", F.lit("")).alias("text"), event.alias("event"))
        .withColumn("restart", F.max(F.when(F.col("event").isin("edit", "regenerate"), F.col("sequence"))).over(own))
        .withColumn("voided", F.max(F.when(F.col("event") == "edit", F.col("sequence"))).over(before))
        .where("(restart is null or sequence >= restart) and (voided is null or sequence > voided)")
    )
    streamed = F.col("event").isin("delta", "edit", "regenerate")
    parts = F.array_sort(F.collect_list(F.struct("sequence", F.when(F.col("event") != "regenerate", F.col("text")).alias("text"))))
    joined = (
        valid.where(streamed)
        .groupBy("conv_id", "turn")
        .agg(F.min("sequence").alias("sequence"), F.max("role").alias("role"), parts.alias("parts"))
        .withColumn("text", F.array_join("parts.text", ""))
    )
    columns = ["conv_id", "turn", "sequence", "role", "text"]
    return valid.where(~streamed).select(columns).unionByName(joined.select(columns))


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans`` to train on.

    Messages come in order of turn, then sequence, role and text.  Loss spans
    (start, end, in characters) cover the escaped text of every assistant
    message.  A null role is an empty one.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(OPEN), escape(role, ROLE_ESCAPES), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    order = Window.partitionBy("conv_id").orderBy("turn", "sequence", "role", "text")
    size = F.length("head") + F.length("body") + len(CLOSE)
    placed = (
        messages.withColumns({"head": head, "body": body})
        .withColumn("number", F.row_number().over(order))
        .withColumn("start", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size + F.length("head"))
    )
    span = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    pieces = F.struct("number", F.concat("head", "body", F.lit(CLOSE)).alias("piece"), F.when(role == "assistant", span).alias("span"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(pieces)).alias("turns")).select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a rendered conversation holds."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len(OPEN) + 1)), ROLE_ESCAPES).alias("role"),
            unescape(F.substr(piece, F.length(head) + 2)).alias("text"),
        )

    return F.transform(pieces, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Render stored conversations and describe each from what its rendered text gives back."""
    events = conversations.select(
        "conv_id", "turn", F.col("turn").alias("sequence"), "role", "text", F.lit("message").alias("event")
    )
    rendered = render_conversations(fold_events(events)).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))
    )
    return rendered.withColumn("loss", F.array_join(learned, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
