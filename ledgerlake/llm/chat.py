"""Format conversations for training as prefix trees, so that shared beginnings are learned once.

Conversations that begin with the same turns share a path from the root of a tree. A training
sequence is such a tree written depth-first: each turn's text stands there once, with the position
its first character has in a conversation, and the stretches of the sequence that it may attend to.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat vocabularies read as control tokens.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(x[1:]) for x in CONTROL)
_BEGUN = r"(?<=[<\[])"
MOST_CONVERSATIONS = 10_000  # of one sequence; copies add no text to it
SORTED_TURNS = 8  # turns that decide which task a conversation goes to
INT = pa.int32()
SPANS = pa.list_(pa.struct([("start", INT), ("end", INT)]))
SEQUENCES = pa.schema([
    ("text", pa.string()),
    ("segments", pa.list_(pa.struct([("start", INT), ("end", INT), ("position", INT), ("attends", SPANS)]))),
    ("learned", SPANS),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", INT)]))),
])
READ = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(pa.string()))])


def escaped(text: Column) -> Column:
    """A backslash after the first character of each control string, and one more where it already
    has some, so that no text holds a control string and ``unescaped`` restores every text."""
    return F.regexp_replace(text, rf"{_BEGUN}(?=\\*(?:{_REST}))", r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_BEGUN}\\(?=\\*(?:{_REST}))", "")


def _formatted(turns: DataFrame, learned: Sequence[str]) -> DataFrame:
    """``conv_id``, ``turns`` (the marked ``text`` of each, and whether it is ``learned``) and
    ``path``, a hash of each turn."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    marked = F.concat(F.lit(START), escaped(role), F.lit(MIDDLE), escaped(text), F.lit(END))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", marked.alias("text"), role.isin(*learned).alias("learned"))
    together = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "text", "learned"))).alias("turns"))
    return together.withColumn("path", F.transform("turns", lambda x: F.xxhash64(x["text"])))


class _Tree:
    """One sequence in the making; conversations must come in the order of their paths."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.segments: list[dict] = []
        self.learned: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []
        self.size = 0

    def shared(self, turns: list[dict]) -> int:
        """How many first turns the latest conversation has in common with these."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.texts[self.path[n]] == turns[n]["text"]:
            n += 1
        return n

    def add(self, conversation: int | None, turns: list[dict]) -> None:
        del self.path[self.shared(turns) :]
        for turn in turns[len(self.path) :]:
            above = self.segments[self.path[-1]] if self.path else {"start": 0, "end": 0, "position": 0, "attends": []}
            text, start, attends = turn["text"], self.size, list(above["attends"])
            self.size += len(text)
            if attends and attends[-1]["end"] == start:
                attends[-1] = {"start": attends[-1]["start"], "end": self.size}
            else:
                attends.append({"start": start, "end": self.size})
            if turn["learned"]:
                self.learned.append({"start": start + text.index(MIDDLE) + len(MIDDLE), "end": self.size - len(END)})
            self.path.append(len(self.segments))
            self.texts.append(text)
            position = above["position"] + above["end"] - above["start"]
            self.segments.append({"start": start, "end": self.size, "position": position, "attends": attends})
        self.conversations.append({"conv_id": conversation, "segment": self.path[-1]})

    def written(self) -> pa.RecordBatch:
        columns = {"segments": self.segments, "learned": self.learned, "conversations": self.conversations}
        return pa.RecordBatch.from_pylist([{"text": "".join(self.texts), **columns}], SEQUENCES)


def sequences(turns: DataFrame, length: int = 16_384, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """Training sequences of up to ``length`` characters that hold every conversation of ``turns``.

    ``text`` is the sequence. Each of its ``segments`` is a turn from ``start`` to ``end``, at
    ``position`` in its conversations; a character attends to those before it in the stretches
    ``attends``, which are the turns above and its own. The loss covers the stretches ``learned``:
    the texts of turns with a role in ``learned``. ``conversations`` names each one's last segment.

    A conversation's rows are ordered by ``turn``; ties and turns without a number by their text.
    Null texts and roles are empty; rows without ``conv_id`` form one conversation; repeated rows
    are repeated turns. A longer conversation is a sequence of its own, whole. Where a tree is
    larger than a sequence, the next one begins with the turns that it still needs. Other columns
    are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _Tree()
        for batch in batches:
            for conversation, said in zip(batch.column(0), batch.column(1)):
                said = said.as_py()
                more = sum(len(x["text"]) for x in said[tree.shared(said) :])
                if tree.conversations and (tree.size + more > length or len(tree.conversations) == MOST_CONVERSATIONS):
                    yield tree.written()
                    tree = _Tree()
                tree.add(conversation.as_py(), said)
        if tree.conversations:
            yield tree.written()

    # neighbours in this order share the most turns; the id parts copies that would fill a task
    dealt = _formatted(turns, learned).repartitionByRange(F.slice("path", 1, SORTED_TURNS), "conv_id")
    return dealt.sortWithinPartitions("path", "conv_id").select("conv_id", "turns").mapInArrow(pack, from_arrow_schema(SEQUENCES))


def read_back(packed: DataFrame) -> DataFrame:
    """The conversations in sequences: ``conv_id``, the ``formatted`` text, its ``turns`` (``role``
    and ``text``) and the texts that are ``learned``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, segments, learned, conversations = (column[row].as_py() for column in batch.columns)
                starts, out = [x["start"] for x in learned], []
                for conversation in conversations:
                    seen = segments[conversation["segment"]]["attends"]
                    spans = [x for s in seen for x in learned[bisect_left(starts, s["start"]) : bisect_left(starts, s["end"])]]
                    cut = lambda spans: [text[x["start"] : x["end"]] for x in spans]
                    out.append({"conv_id": conversation["conv_id"], "formatted": "".join(cut(seen)), "learned": cut(spans)})
                    if len(out) == 100:
                        yield pa.RecordBatch.from_pylist(out, READ)
                        out = []
                yield pa.RecordBatch.from_pylist(out, READ)

    rows = packed.mapInArrow(split, from_arrow_schema(READ))
    parts = lambda turn: F.split(turn, f"{re.escape(MIDDLE)}|{re.escape(END)}")
    turns = F.transform(
        F.filter(F.split("formatted", re.escape(START)), lambda turn: turn != ""),
        lambda turn: F.struct(unescaped(parts(turn)[0]).alias("role"), unescaped(parts(turn)[1]).alias("text")),
    )
    return rows.select("conv_id", "formatted", turns.alias("turns"), F.transform("learned", unescaped).alias("learned"))


def digests(packed: DataFrame) -> DataFrame:
    """Digests of what sequences hold, to compare with the conversations they were made from."""
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(packed).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
