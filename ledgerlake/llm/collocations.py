"""Find phrases whose words occur together far more often than apart.

Phrases are counted in stripes: each prefix has one associative counter of the words that follow
it. A stripe's entries are the prefix's extensions, the largest of them says how much of the prefix
a longer phrase takes up, and the prefix's own total is an entry of a shorter stripe. Tasks build
stripes of the texts they read; stripes of equal prefixes are then merged element by element.

Stripes grow one word at a time, and only over phrases that are frequent themselves, since a phrase
is never more frequent than a part of it. Two arrays of flags of fixed size tell tasks which phrases
those are, and which are so common that their stripes are dealt over many groups. Flags may hold
false alarms, which only cost some work, and never miss a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import text
from ledgerlake.llm.storage import saved

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
FLAGS = 2**26
GATHERED = 1_000_000  # occurrences that a task merges before it passes them on
PARTS = 64
GROUP = 1_000_000  # occurrences per group of stripes


def _extended(prefixes: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """The id of each prefix followed by its next word."""
    return text.mix(prefixes * np.uint64(text.BASE) + nexts)


def _flags(ids: DataFrame) -> np.ndarray:
    """One bit for each value that the ids take modulo ``FLAGS``, whatever their number."""
    slot = F.col("id").bitwiseAND(F.lit(FLAGS - 1))
    bits = ids.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, int(id & 63))").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FLAGS // 64, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def _flagged(flags: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return (flags[(ids & np.uint64(FLAGS - 1)) >> np.uint64(6)] >> (ids & np.uint64(63)) & np.uint64(1)).astype(bool)


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, text.Words, np.ndarray]]:
    """Words of a batch of (hash of the language, text) with ids that tell languages apart, by
    slices that start at a row of the batch."""
    languages = batch.column(0).to_numpy().view(np.uint64)
    for start, end, data, offsets in text.slices(batch.column(1)):
        words = text.words(text.LOWER[data], offsets, SEPARATORS)
        yield start, words, text.mix(text.hashes(words) ^ np.repeat(languages[start:end], np.diff(words.first)))


def _vocabulary(docs: DataFrame) -> DataFrame:
    """The stripe of the empty prefix: ``lang``, ``id``, ``words`` (just one) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, words, ids in _read(batch):
                found, which, n = np.unique(ids, return_index=True, return_counts=True)
                rows = start + np.searchsorted(words.first, which, "right") - 1
                spelled, at = text.joined(text.Words(words.data, words.start[which], words.end[which], words.first))
                strings = pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(at), pa.py_buffer(spelled))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).take(pa.array(rows)), pa.array(found.view(np.int64)), strings.cast(pa.string()), pa.array(n)],
                    ["lang", "id", "word", "n"],
                )

    counted = docs.mapInArrow(count, "lang string, id long, word string, n long").groupBy("lang", "id")
    return counted.agg(F.array(F.rtrim(F.min("word"))).alias("words"), F.sum("n").alias("n"))


def _stripes(docs: DataFrame, size: int, frequent: np.ndarray, common: np.ndarray, groups: int) -> DataFrame:
    """Stripes of phrases of ``size`` words, packed by the group they go to: prefixes, how many
    words follow each, those words, and their counts."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, common))

    def packed(prefixes: np.ndarray, nexts: np.ndarray) -> pa.RecordBatch:
        phrases = _extended(prefixes, nexts)
        # the stripe of a common prefix is dealt word by word
        route = np.where(_flagged(shared.value[1], prefixes), phrases, prefixes)
        order = np.lexsort((phrases, route))
        phrases, route = phrases[order], route[order]
        first = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]]))
        counts = np.diff(first, append=len(phrases)).astype(np.uint32)
        prefixes, nexts = prefixes[order][first], nexts[order][first]
        group = ((route[first] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        opens = np.flatnonzero(np.concatenate([[True], (prefixes[1:] != prefixes[:-1]) | (group[1:] != group[:-1])]))
        widths = np.diff(opens, append=len(first)).astype(np.uint32)
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        stripes, entries = np.append(np.searchsorted(opens, starts), len(opens)), np.append(starts, len(first))
        cut = lambda values, at: pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(group[starts]), cut(prefixes[opens], stripes), cut(widths, stripes), cut(nexts, entries), cut(counts, entries)],
            ["bucket", "prefixes", "widths", "nexts", "counts"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, words, ids in _read(batch):
                if len(ids) < size:
                    continue
                breaks = np.concatenate([[0], np.cumsum(PIECE_ENDS[words.data])])[words.start]
                piece = breaks + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                parts = reduce(lambda x, n: _extended(x[:-1], ids[n:]), range(1, size - 1), ids)
                known = _flagged(shared.value[0], parts)
                kept = known[:-1] & known[1:] & (piece[size - 1 :] == piece[: len(piece) - size + 1])
                held.append((parts[:-1][kept], ids[size - 1 :][kept]))
                if sum(len(x) for x, _ in held) >= GATHERED:
                    yield packed(*map(np.concatenate, zip(*held)))
                    held = []
        if sum(len(x) for x, _ in held):
            yield packed(*map(np.concatenate, zip(*held)))

    return docs.mapInArrow(build, "bucket long, prefixes binary, widths binary, nexts binary, counts binary")


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """Stripes of equal prefixes as one: ``prefix``, ``next``, the phrase's ``id`` and ``n``, from
    ``least`` upwards."""

    def merge(group: pa.Table) -> pa.Table:
        values = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        prefixes = np.repeat(values("prefixes", np.uint64), values("widths", np.uint32))
        nexts = values("nexts", np.uint64)
        phrases, which, at = np.unique(_extended(prefixes, nexts), return_index=True, return_inverse=True)
        n = np.bincount(at, values("counts", np.uint32)).astype(np.int64)
        kept = n >= least
        columns = [x[kept].view(np.int64) for x in (prefixes[which], nexts[which], phrases, n)]
        return pa.table(columns, ["prefix", "next", "id", "n"])

    return stripes.groupBy("bucket").applyInArrow(merge, "prefix long, next long, id long, n long")


def phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``words`` and ``n`` of every phrase of up to ``longest`` words that occurs
    ``least`` times or more, and each language's number of words as ``lang`` and ``total``."""
    language = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.xxhash64(language).alias("hash"), F.coalesce("text", F.lit("")).alias("text"), language.alias("lang"))
    every = saved(_vocabulary(texts), "word-counts")
    totals = every.groupBy("lang").agg(F.sum("n").alias("total"))
    groups = (every.agg(F.sum("n")).head()[0] or 0) // GROUP + 1
    words = every.filter(F.col("n") >= least)
    levels = [words]
    for size in range(2, longest + 1):
        shorter = levels[-1]
        common = _flags(shorter.filter(F.col("n") >= GROUP // 10))
        entries = _merged(_stripes(texts, size, _flags(shorter), common, groups), least)
        heads = shorter.select("lang", F.col("id").alias("prefix"), F.col("words").alias("head"))
        tails = words.select(F.col("id").alias("next"), F.col("words").alias("tail"))
        spelled = entries.join(heads, "prefix").join(tails, "next")
        levels.append(saved(spelled.select("lang", "id", F.concat("head", "tail").alias("words"), "n"), f"phrases-of-{size}"))
    return reduce(DataFrame.union, levels).select("lang", "words", "n"), totals


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how closely they hold together.

    Texts are read with A-Z in lower case. Phrases lie within pieces that punctuation and line
    ends bound; words are what blanks and tabs part. A phrase that occurs ``a`` times is cut in two
    where its parts, which occur ``l`` and ``r`` times, explain it best: its ``score`` is the
    smallest floor(1000000 * a * a / (l * r)), of equal ones the first cut's. A phrase of which a
    longer one takes up ``covered`` percent or more is dropped. Also returned: ``rank``, from 1,
    by score, then ``a``, then ``phrase``; and ``n``, the language's number of words.

    A null language counts as ``und`` and a null text as empty; repeated rows count each time.
    Only ``text`` and ``lang`` are read. Words are told apart by 64-bit hashes.
    """
    counts, totals = phrases(docs, longest, least)
    found = counts.filter(F.size("words") > 1)
    length = F.size("words")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut")).select(
        "*", F.slice("words", 1, F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, length).alias("right")
    )
    part = lambda name, n: counts.select("lang", F.col("words").alias(name), F.col("n").alias(n))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.expr("CAST(a * a * 1000000BD AS DECIMAL(38,0)) div (l * r)")
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .select("lang", "words", "cut", exact("n").alias("a"), exact("l").alias("l"), exact("r").alias("r"))
        .groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("best"))
    )
    # a phrase inside a longer one is also inside one that is longer by a word and at least as frequent
    wider = (
        found.filter(length > 2)
        .select("lang", "n", F.explode(F.array(F.slice("words", 1, length - 1), F.slice("words", 2, length - 1))).alias("words"))
        .groupBy("lang", "words").agg(F.max("n").alias("wider"))
    )
    kept = scored.join(wider, ["lang", "words"], "left").filter(
        F.coalesce(100 * F.col("wider") < covered * F.col("best.a"), F.lit(True))
    )
    numbers = [F.col(f"best.{x}").cast("long").alias(x) for x in ("a", "l", "r", "score")]
    ranked = kept.select("lang", F.array_join("words", " ").alias("phrase"), *numbers)
    # a language's best are among the best of its parts, so no task ranks all of its phrases
    for within in ([F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], []):
        order = Window.partitionBy("lang", *within).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return (
        ranked
        .join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
