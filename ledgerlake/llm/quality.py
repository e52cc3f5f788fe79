"""Score document quality by co-training two classifiers that see different sides of a document.

One reads the text: its words, and how much of it is capitals, symbols or repetition. The other sees
the page around it: source, language, length and layout. Both start from labelled documents. In each
round, either one labels further documents that it is sure of, and the other learns from them. A last
regression, on labelled documents that neither has seen, weighs the two views' log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import text

NAMES = ["doc", "score", "content_score", "page_score"]
TAUGHT = 10_000  # labelled documents to learn from at most, and further ones to label on the way
ROUNDS = 2
SURE = 0.98
KEEP = 0.5
WORDS = 2**16  # slots that words are hashed into
STEPS = 20  # steps that each measure is cut into
EPOCHS, BATCH, RATE = 8, 64, 0.2
CAPITAL = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
LETTER = CAPITAL | np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyz"])
DIGIT = np.isin(np.arange(256), [*b"0123456789"])
SYMBOL = np.isin(np.arange(256), [*b"!#$%&*+/<=>@[\\]^_`{|}~"])


class View(NamedTuple):
    """What a classifier sees of some documents: each has the ``slots`` from its ``first`` to the
    next one's, which count by ``values``."""

    first: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def rows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots and values of the chosen documents, and which of these each belongs to."""
        size = np.diff(self.first)[which]
        at = np.arange(size.sum()) + np.repeat(self.first[which] - np.cumsum(size) + size, size)
        return self.slots[at], self.values[at], np.repeat(np.arange(len(which)), size)

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """Log-odds that each document is good."""
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return np.clip(np.bincount(owner, weights[self.slots] * self.values, len(self.first) - 1), -30, 30)


def _steps(measures: list[np.ndarray]) -> np.ndarray:
    """A slot for each document and measure; measures run from 0 to 1, larger ones count as 1."""
    steps = np.minimum(np.column_stack(measures) * STEPS, STEPS - 1).astype(np.int64)
    return WORDS + steps + STEPS * np.arange(len(measures))


def _content(words: text.Words, offsets: np.ndarray) -> View:
    hashes, n = text.hashes(words._replace(data=text.LOWER[words.data])), np.diff(words.first)
    doc = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    slots = np.unique(doc * WORDS + (hashes >> np.uint64(48)).astype(np.int64))
    owner, slots = slots // WORDS, slots % WORDS
    distinct = np.bincount(owner, minlength=len(n))

    def among(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[words.data])])[offsets])

    size, many = np.diff(offsets), np.maximum(n, 1)
    measures = _steps([
        among(CAPITAL) / np.maximum(among(LETTER), 1), among(SYMBOL) / many, 5 * among(DIGIT) / np.maximum(size, 1),
        5 * np.bincount(doc, again, len(n)) / many, distinct / many, size / many / 20,
    ])
    owners = np.concatenate([owner, np.repeat(np.arange(len(n)), measures.shape[1])])
    values = np.concatenate([1 / np.sqrt(distinct[owner]), np.ones(measures.size)])
    order = np.argsort(owners, kind="stable")
    first = np.searchsorted(owners[order], np.arange(len(n) + 1))
    return View(first, np.concatenate([slots, measures.ravel()])[order], values[order])


def _page(words: text.Words, offsets: np.ndarray, origin: np.ndarray) -> View:
    size = np.diff(offsets)
    lines = np.diff(np.concatenate([[0], np.cumsum(words.data == 0x0A)])[offsets]) + (size > 0)
    layout = _steps([np.log1p(size) / 15, np.log1p(lines) / 10, np.log1p(size / np.maximum(lines, 1)) / 15])
    slots = np.column_stack([origin, layout])
    return View(np.arange(0, slots.size + 1, slots.shape[1]), slots.ravel(), np.ones(slots.size))


def _views(texts: pa.Array, source: pa.Array, lang: pa.Array) -> Iterator[tuple[View, View]]:
    """Both views of a batch of texts, by slices. Source and language are given as slots."""
    origin = np.column_stack([source.to_numpy(), lang.to_numpy()])
    for start, end, data, offsets in text.slices(texts):
        words = text.words(data, offsets)
        yield _content(words, offsets), _page(words, offsets, origin[start:end])


def _stacked(views: Sequence[View]) -> View:
    sizes, slots, values = zip(*[(np.diff(v.first), v.slots, v.values) for v in views])
    return View(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), np.concatenate(slots), np.concatenate(values))


def _learned(view: View, label: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on the documents whose label isn't NaN."""
    weights, squares, draw = np.zeros(WORDS + 6 * STEPS), np.full(WORDS + 6 * STEPS, 1e-2), np.random.default_rng(7)
    known = np.flatnonzero(~np.isnan(label))
    for _ in range(EPOCHS):
        for batch in np.array_split(draw.permutation(known), len(known) // BATCH + 1):
            slots, values, owner = view.rows(batch)
            error = 1 / (1 + np.exp(-np.bincount(owner, weights[slots] * values, len(batch)))) - label[batch]
            slope = np.bincount(slots, error[owner] * values, len(weights))
            squares += slope**2
            weights -= RATE * slope / np.sqrt(squares)
    return weights


def _weighed(odds: np.ndarray, label: np.ndarray) -> np.ndarray:
    """What to multiply each view's log-odds with, and what to add, by Newton's method."""
    x, out = np.column_stack([odds, np.ones(len(odds))]), np.zeros(odds.shape[1] + 1)
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(out))
        out -= np.linalg.solve(curve, x.T @ (chance - label) + 0.1 * out)
    return out


def _taught(content: View, page: View, label: np.ndarray, checks: np.ndarray) -> list[np.ndarray]:
    """Weights of both views and of their sum. Documents in ``checks`` only weigh the views."""
    known = np.where(checks, np.nan, label)
    sure = lambda odds: np.where(np.abs(odds) >= np.log(SURE / (1 - SURE)), (odds > 0) * 1.0, np.nan)
    filled = lambda odds: np.where(np.isnan(label), sure(odds), known)
    weights = _learned(content, known), _learned(page, known)
    for _ in range(ROUNDS):
        weights = _learned(content, filled(page.odds(weights[1]))), _learned(page, filled(content.odds(weights[0])))
    last = checks & ~np.isnan(label)
    odds = np.column_stack([content.odds(weights[0]), page.odds(weights[1])])
    return [*weights, _weighed(odds[last], label[last])]


def _drawn(limit: int, rows: int, seed: int) -> Column:
    """Whether a document is among about ``limit`` of ``rows``, by its id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**31)) < int(2**31 * min(1, limit / max(rows, 1)))


def _fitted(seen: DataFrame, labels: DataFrame) -> list[np.ndarray] | None:
    """The weights that ``labels`` teach, or ``None`` if no document has a label."""
    label = F.col("quality").cast("double")
    known = labels.groupBy("doc_id").agg(F.min(label).alias("quality"), F.max(label).alias("other"))
    known = known.filter("doc_id IS NOT NULL AND quality = other").drop("other")
    # about TAUGHT rows each, whatever the tables' sizes
    taught = seen.join(F.broadcast(known.filter(_drawn(TAUGHT, known.count(), 1))), "doc_id")
    others = seen.filter(_drawn(TAUGHT, seen.count(), 2)).withColumn("quality", F.lit(None).cast("double"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views, rows = [], []
        for batch in batches:
            views += _views(*batch.columns[:3])
            rows.append(np.column_stack([x.to_numpy(zero_copy_only=False) for x in batch.columns[3:5]]))
        if rows and not np.isnan((numbers := np.concatenate(rows).astype(float))[:, 0]).all():
            weights = _taught(*map(_stacked, zip(*views)), numbers[:, 0], numbers[:, 1] > 0)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in weights])], ["weights"])

    columns = ["text", "source", "lang", "quality", "checks", "doc_id"]
    rows = taught.withColumn("checks", _drawn(1, 4, 3).cast("int")).select(columns)
    rows = rows.union(others.withColumn("checks", F.lit(0)).select(columns))
    found = rows.repartition(1).sortWithinPartitions("checks", "quality", "doc_id", "text").mapInArrow(learn, "weights binary").toArrow()
    return [np.frombuffer(x.as_py(), float) for x in found.column(0)] or None


def scored(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: the struct ``doc`` of its columns ``keep``, ``score`` (the chance that it is good),
    ``content_score`` and ``page_score`` (each view alone) and ``kept`` (``score`` is ``KEEP`` or more).

    The classifiers learn from about ``TAUGHT`` labelled documents and as many others, drawn by id;
    every document is scored, on its whole text. Null texts are empty, null sources and languages
    are a source and a language of their own. An id whose labels differ teaches nothing; repeated
    labels count once. Without any label, every score is a half. Repeated rows each keep a row.
    """
    named = lambda name: F.xxhash64(F.lit(name), F.coalesce(F.col(name).cast("string"), F.lit(""))).bitwiseAND(WORDS - 1)
    seen = docs.select("doc_id", "text", named("source").alias("source"), named("lang").alias("lang"))
    weights = _fitted(seen, labels)
    chance = lambda odds: pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.empty((0, 2))]
            for content, page in _views(*batch.columns[1:]):
                odds.append(np.column_stack([content.odds(weights[0]), page.odds(weights[1])]) if weights else np.zeros((len(page.first) - 1, 2)))
            both = np.concatenate(odds)
            total = both @ weights[2][:2] + weights[2][2] if weights else both[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), chance(total), *map(chance, both.T)], NAMES)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), "text", named("source").alias("source"), named("lang").alias("lang"))
    schema = rows.select("doc", *[F.lit(0.0).alias(name) for name in NAMES[1:]]).schema
    return rows.mapInArrow(score, schema).withColumn("kept", F.col("score") >= KEEP)


def scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``scored`` with ``doc_id`` in place of ``doc``."""
    return scored(docs, labels).select("doc.doc_id", *NAMES[1:], "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with their own columns. Nulls, repeated rows and empty
    tables are treated as in ``scored``."""
    return scored(docs, labels, docs.columns).filter("kept").select("doc.*")
