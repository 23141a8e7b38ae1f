"""Conversations as one training text, which reads back turn by turn.

The template marks each turn with a pair of control strings::

    <<SYS>> be brief <</SYS>>[INST] hello [/INST]<s> hi </s>

A turn is written as it is and read again by the template's grammar.  If that
gives anything but the turn itself, its text holds control strings (or what
looks like escaped ones), and these are escaped with a backslash.  A text that
would still read back differently is an error, never a silent change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The control strings before and after the text of each role.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
# Those of any other role, whose name stands in the first one.
OTHER_OPEN, OTHER_NAME_END, OTHER_CLOSE = "[ROLE=", "]", "[/ROLE]"
LEARNT_ROLE = "assistant"

# A control string without its first character, which the escaping backslashes follow.
_CONTROL_REST = r"(</?SYS>>|/?INST\]|/?s>|ROLE=|/ROLE\])"
_CONTROL = rf"([<\[])(\\*){_CONTROL_REST}"
_ESCAPED = rf"([<\[])\\(\\*){_CONTROL_REST}"
# A turn: its opening mark with the role's name if it is another one, its text, and its closing mark.
TURN = (r"(?s)(<<SYS>>|\[INST\]|<s>|\[ROLE=([^\]]*)\]) (.*?) (?:<</SYS>>|\[/INST\]|</s>|\[/ROLE\])")


def escape(text: Column) -> Column:
    """Control strings with one more backslash behind their first character."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _marks(role: Column) -> tuple[Column, Column]:
    opening = F.concat(F.lit(OTHER_OPEN), F.url_encode(role), F.lit(OTHER_NAME_END))
    closing = F.lit(OTHER_CLOSE)
    for name, (before, after) in MARKS.items():
        opening, closing = F.when(role == name, before).otherwise(opening), F.when(role == name, after).otherwise(closing)
    return F.concat(opening, F.lit(" ")), F.concat(F.lit(" "), closing)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of structs ``role``, ``text``."""
    def turn(found: Column) -> Column:
        mark = F.regexp_extract(found, TURN, 1)
        role = F.url_decode(F.regexp_extract(found, TURN, 2))
        for name, (before, _) in MARKS.items():
            role = F.when(mark == before, name).otherwise(role)
        return F.struct(role.alias("role"), unescape(F.regexp_extract(found, TURN, 3)).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def _written(role: Column, text: Column) -> Column:
    """``text`` as it stands between the marks of ``role``: escaped only if it doesn't read back otherwise."""
    before, after = _marks(role)
    same = F.array(F.struct(role.alias("role"), text.alias("text")))

    def reads_back(written: Column) -> Column:
        return read_turns(F.concat(before, written, after)) == same

    return F.when(reads_back(text), text).when(reads_back(escape(text)), escape(text)).otherwise(
        F.raise_error(F.lit("a turn doesn't read back from the chat template")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``: ``conv_id`` and ``segments``.

    The ``text`` of all segments joined is the conversation, which
    :func:`read_turns` reads back; ``learnt`` marks those the loss is taken on,
    the assistant's texts.  Turns follow ``turn``, those without one first,
    ties by role and text.  A null role or text counts as an empty one, turns
    without a ``conv_id`` make up one conversation, and repeated rows are
    repeated turns.  Other columns are ignored; no rows give no rows.

    Texts are written and checked turn by turn, wherever their rows lie; what
    meets in one task is the finished conversation.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    written = turns.select("conv_id", F.struct("turn", role.alias("role"), _written(role, text).alias("text")).alias("turn"))

    def segments(turn: Column) -> Column:
        before, after = _marks(turn["role"])
        pieces = [(before, F.lit(False)), (turn["text"], turn["role"] == LEARNT_ROLE), (after, F.lit(False))]
        return F.array(*[F.struct(piece.alias("text"), learnt.alias("learnt")) for piece, learnt in pieces])

    in_order = F.sort_array(F.collect_list("turn"))
    return written.groupBy("conv_id").agg(in_order.alias("turns")) \
        .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(chats: DataFrame) -> DataFrame:
    """Sizes and digests of the turns and of the learnt text, read from the ``segments`` of formatted conversations.

    ``turns_sha256`` is taken over role, line break, text and line break of each
    turn, and ``loss_sha256`` over the learnt texts with nothing between them.
    """
    def joined(texts: Column) -> Column:
        return F.array_join(texts, "")

    learnt = F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: unescape(s["text"]))
    texts = chats.select("conv_id", joined(F.col("segments.text")).alias("formatted"), joined(learnt).alias("learnt"))
    turns = texts.select("*", read_turns(F.col("formatted")).alias("turns"))
    lines = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
