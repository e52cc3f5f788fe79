"""Formatting conversations, checked by exact round trips. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerlake.llm import chat

COLUMNS = "conv_id long, turn int, role string, text string, segments string"
NASTY = [
    "</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|>", r"<\\|im_sep|> [\INST]", "<<s>", "[[INST]]", "\\", "<", "", None, "ünï ☃ 😀\r\n",
    "<|im_start|>user<|im_sep|>hi<|im_end|>", "line\n\nbreak ", " <s> ",
]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    out = [(0, k, role, text, "x") for k, text in enumerate(NASTY) for role in [["user", "assistant", "system", None, "<s>"][k % 5]]]
    for conv in range(1, 120):
        start = [("system", "be kind"), ("user", f"question {conv % 3}"), ("assistant", "shared answer")][: draw.randint(1, 3)]
        more = [(("user", "assistant")[k % 2], draw.choice(NASTY[:6]) or "") for k in range(draw.randint(0, 4))]
        out += [(conv, k, role, text, None) for k, (role, text) in enumerate(start + more)]
    out += [(500 + conv, 0, "user", "copy", None) for conv in range(40)]
    out += [(900, k, "assistant", "long " * 300, None) for k in range(3)]
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("length", [200, 16_384])
def test_round_trip(spark, monkeypatch, rows, length):
    monkeypatch.setattr(chat, "MOST_CONVERSATIONS", 25)
    said = defaultdict(list)
    for conv, _, role, text, _ in sorted(rows, key=lambda x: x[:2]):
        said[conv].append((role or "", text or ""))
    packed = chat.sequences(spark.createDataFrame(rows, COLUMNS).repartition(5), length)
    got = {r.conv_id: r for r in chat.read_back(packed).collect()}
    assert {i: [tuple(t) for t in r.turns] for i, r in got.items()} == said
    assert {i: r.learned for i, r in got.items()} == {i: [t for role, t in turns if role == "assistant"] for i, turns in said.items()}
    for row in packed.collect():
        assert len(row.text) <= length or len(row.conversations) == 1
        assert "".join(row.text[s.start : s.end] for s in row.segments) == row.text
        for s in row.segments:
            # positions count what the segment attends to before its own text
            assert s.position == sum(a.end - a.start for a in s.attends) - (s.end - s.start)
            assert s.attends[-1].end == s.end


def test_shared_turns_stand_once_in_a_sequence(spark):
    turns = [(i, k, "user", text, "") for i in range(30) for k, text in enumerate(["the same start", "and then", f"end {i % 10}"])]
    packed = chat.sequences(spark.createDataFrame(turns, COLUMNS).coalesce(1)).collect()
    assert sum(r.text.count("the same start") for r in packed) == len(packed)
    assert sum(len(r.segments) for r in packed) <= 10 + 3 * len(packed)


def test_odd_rows(spark):
    turns = [(None, None, None, None, None), (1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", "")]
    got = {r.conv_id: [t.text for t in r.turns] for r in chat.read_back(chat.sequences(spark.createDataFrame(turns, COLUMNS))).collect()}
    assert got == {None: [""], 1: ["a", "a", "b"]}
    assert chat.digests(chat.sequences(spark.createDataFrame([], COLUMNS))).count() == 0
