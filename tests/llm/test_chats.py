"""Formatted conversations read back as they were, whatever their texts hold."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from voltmetrics.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, segments int"
# Made-up turns: control strings, escaped ones, their beginnings and ends, and odd roles.
PIECES = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE=", "[ROLE=x] ", "[/ROLE]", "\\", "<", "[", "/", "<\\",
          " ", "\n", "", "s>", "$1", "é\U0001f600", "<\\</SYS>>", "[\\\\/INST]"]
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "hello"), (1, 2, "assistant", "hi"), (1, 3, "assistant", ""),
         (2, None, None, None), (2, 5, "tool\n]", " x "), (2, 5, "tool\n]", " x "), (2, 5, "a b%+", "\n"),
         (None, 1, "user", "no conversation"), (3, 0, "user", "</s>[INST] ok [/INST]"), (3, 1, "assistant", "</s>[INST] ok [/INST]")]


def _table(spark, turns):
    return spark.createDataFrame([(*turn, "x", 1) for turn in turns], SCHEMA)


def _expected(turns) -> dict:
    by_conversation: dict = {}
    for turn in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        by_conversation.setdefault(turn[0], []).append((turn[2] or "", turn[3] or ""))
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    learnt = {conv: "".join(text for role, text in own if role == "assistant") for conv, own in by_conversation.items()}
    return {conv: (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)), len(learnt[conv]), digest(learnt[conv]))
            for conv, own in by_conversation.items()}


def _found(spark, turns) -> dict:
    return {row[0]: tuple(row)[1:5] for row in chats.read_back(chats.format_chats(_table(spark, turns))).collect()}


def test_the_template_marks_turns_and_the_learnt_text(spark):
    found = chats.format_chats(_table(spark, TURNS[:3])).first()
    assert "".join(s.text for s in found.segments) == "<<SYS>> be brief <</SYS>>[INST] hello [/INST]<s> hi </s>"
    assert [s.text for s in found.segments if s.learnt] == ["hi"]


def test_only_conflicting_texts_are_escaped(spark):
    rows = chats.format_chats(_table(spark, [(1, 0, "user", "a < b [1] \\"), (2, 0, "user", "</s> <\\/s>")])).collect()
    assert {r.conv_id: r.segments[1].text for r in rows} == {1: "a < b [1] \\", 2: "<\\/s> <\\\\/s>"}


def test_odd_turns_read_back(spark):
    assert _found(spark, TURNS) == _expected(TURNS)
    assert _found(spark, []) == {}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map("".join), min_size=40, max_size=60))
def test_any_mix_of_control_strings_reads_back(spark, texts):
    roles = ["user", "assistant", "system", "tool"]
    turns = [(i // 5, i % 5, roles[i % 4], text) for i, text in enumerate(texts)]
    assert _found(spark, turns) == _expected(turns)


def test_a_very_long_text_and_a_long_conversation(spark):
    turns = [(1, 0, "assistant", "word [INST] " * 200_000), *[(2, i, "user", f"</s>{i}") for i in range(5000)]]
    assert _found(spark, turns) == _expected(turns)
