"""Find passages of benchmark items in documents with a generalised suffix automaton.

The automaton holds every run of words of every item. Reading a document word by word, it always
knows the longest run that ends at the current word and occurs in an item, and so which items'
windows end there. The benchmark is dealt over automata of bounded size, which read the documents in turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import text
from ledgerlake.llm.storage import saved

WINDOW = 13
# Letters and digits, and everything beyond ASCII, make words; the rest separates them.
WORD, SEPARATORS = (rf"[{sign}\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]" for sign in ("^", ""))
MOST_WORDS = 500_000  # of one automaton, which a task holds in memory
Item = tuple[str, np.ndarray]  # an id and hashes of words
SPANS = "array<struct<start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Automaton:
    """The runs of words of all items, and at which state which windows end.

    ``ends[state]`` lists (length, items) of the windows that end at the state; ``marked[state]``
    is the nearest state on its suffix path, itself included, that has any (0: none).
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        ends: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            size, state, seen = min(window, len(words)), 0, 0
            for word in words:
                state, seen = self.next[state][word], seen + 1
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if seen >= size:
                    ends[state][size].add(item)
                seen = min(seen, self.length[state])
        self.ends = {state: list(x.items()) for state, x in ends.items()}
        self.marked = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.ends else self.marked[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run that ``state`` followed by ``word`` stands for, set apart from the
        longer runs that share its node."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = 0 if state < 0 else self._split(state, word)
        return new

    def occurrences(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of every window that occurs in these words."""
        state = seen = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                seen = self.length[state]
            if word in self.next[state]:
                state, seen = self.next[state][word], seen + 1
            found = self.marked[state]
            while found:
                for size, items in self.ends[found]:
                    if size <= seen:
                        yield at - size, at, items
                found = self.marked[self.link[found]]


def _normalised(column: pa.Array) -> Iterator[tuple[int, int, text.Words, np.ndarray]]:
    for start, end, data, offsets in text.slices(column):
        words = text.words(text.LOWER[data], offsets, text.NOT_ALNUM)
        yield start, end, words, text.hashes(words)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _parts(benchmark: DataFrame, window: int) -> list[list[Item]]:
    """The items in parts of at most ``MOST_WORDS`` words; there is one part at least. A longer
    item is cut into pieces that overlap, so that each of its windows is whole in one of them."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text")).dropna().toArrow()
    parts: list[list[Item]] = [[]]
    held, step = 0, max(MOST_WORDS - window + 1, 1)
    for start, _, words, hashes in _normalised(rows.column(1)):
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            if a == b:
                continue
            item = rows.column(0)[start + i].as_py()
            for at in range(a, max(b - window + 1, a + 1), step):
                piece = hashes[at : min(at + step + window - 1, b)]
                if held and held + len(piece) > MOST_WORDS:
                    parts.append([])
                    held = 0
                parts[-1].append((item, piece))
                held += len(piece)
    return parts


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with the benchmark's passages in its text.

    Words are runs of letters and digits, A-Z in lower case; any character beyond ASCII counts as a
    letter. A window is ``window`` consecutive words of an item, or all of a shorter item. Adds
    ``n_words``, ``spans`` (word positions that occurrences of windows cover, merged) and
    ``items`` (the ids whose windows occur, as sorted strings). Null and empty texts have no
    words; items without id or words are ignored.
    """
    none = {"n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")}
    found = docs.select(F.struct("*").alias("doc")).withColumns(none)
    for turn, part in enumerate(_parts(benchmark, window)):
        # stored between two turns, so that no executor holds two automata at a time
        found = _searched(saved(found, "searched-documents") if turn else found, part, window)
    return found


def _searched(found: DataFrame, items: list[Item], window: int) -> DataFrame:
    """``found`` with what one automaton of ``items`` finds in ``doc.text`` added to its columns."""
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *[x for _, x in items]]))
    numbered = [(item, np.searchsorted(vocabulary, x).tolist()) for item, x in items]
    shortest = min([window, *[len(x) for _, x in items]])
    shared = found.sparkSession.sparkContext.broadcast((vocabulary, numbered))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, numbered = shared.value
        automaton = Automaton(numbered, window)
        for batch in batches:
            n_words: list[np.ndarray] = []
            where = [[(x["start"], x["end"]) for x in spans] for spans in batch.column(2).to_pylist()]
            which = [set(x) for x in batch.column(3).to_pylist()]
            for first, _, words, hashes in _normalised(batch.column(0).field("text")):
                n_words.append(np.diff(words.first))
                if len(vocabulary) and len(hashes):
                    ids = np.searchsorted(vocabulary, hashes)
                    known = vocabulary[np.minimum(ids, len(vocabulary) - 1)] == hashes
                    # stretches of words that items have, within a document and long enough
                    breaks = np.ones(len(ids) + 1, bool)
                    breaks[1:-1] = known[1:] != known[:-1]
                    breaks[words.first] = True
                    edges = np.flatnonzero(breaks)
                    long = (np.diff(edges) >= shortest) & known[edges[:-1]]
                    for a, b in zip(edges[:-1][long], edges[1:][long]):
                        doc = int(np.searchsorted(words.first, a, "right")) - 1
                        shift = int(a - words.first[doc])
                        for start, end, hit in automaton.occurrences(ids[a:b].tolist()):
                            where[first + doc].append((start + shift, end + shift))
                            which[first + doc] |= hit
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.concatenate([np.empty(0, np.int64), *n_words]), pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in _merged(x)] for x in where], ARROW_SPANS),
                    pa.array([sorted(x) for x in which], pa.list_(pa.string())),
                ],
                ["doc", "n_words", "spans", "items"],
            )

    return found.mapInArrow(search, found.schema)


def n_hit() -> Column:
    """Words that the passages cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def contaminated() -> Column:
    """Whether passages cover any word, and at least a twentieth of all."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    sorted ids joined by commas), ``contaminated`` and the ``spans`` themselves. Repeated rows each
    keep a row; other columns are ignored."""
    return passages(docs.select("doc_id", "text"), benchmark).select(
        "doc.doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans",
    )


def without_spans(content: Column) -> Column:
    """``content`` without the words of ``spans``, each with the separators before it."""
    # each search starts where a word ends, so that long runs of separators are read once
    words = F.regexp_extract_all(content, F.lit(rf"\G{SEPARATORS}*+{WORD}++"), F.lit(0))
    inside = lambda at: F.exists("spans", lambda span: (at >= span["start"]) & (at < span["end"]))
    left = F.filter(words, lambda word, at: ~inside(at))
    return F.concat(F.array_join(left, ""), F.regexp_extract(content, rf"(?<={WORD}){SEPARATORS}*+\z", 0))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the benchmark's passages, with their own columns.

    Contaminated documents go. In the others, the words that passages cover are cut out; texts without any
    stay as they are, null and empty ones too. Repeated rows are treated alike; without items, all
    documents stay.
    """
    clean = F.when(F.size("spans") > 0, without_spans(F.col("doc.text"))).otherwise(F.col("doc.text"))
    kept = passages(docs, benchmark).filter(~contaminated())
    return kept.select(*[clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
