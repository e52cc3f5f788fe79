"""Remove passages that an earlier document already has, by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words. Its minimiser is the least hash of the shorter runs of
words in it, so equal windows have equal minimisers. Neighbouring windows mostly share theirs and
form one stretch. A stretch whose minimiser no other document has is unique and goes no further. Of
stretches that are equal word for word, only those of the earliest document do. Each that is left
travels as one packed string to the bucket of its minimiser, where its windows are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import text
from ledgerlake.llm.storage import saved

WINDOW = 50
RUN = 8  # words of the runs that minimisers are drawn from
ROW = ["doc_id", "content"]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - width + done], values[width - done :]) if width > done else values


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """Per stretch: its minimiser, a hash of its words, its document and that row's text (a hash), its
    first window and how many windows it has."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, to, data, offsets in text.slices(batch.column(1)):
                words = text.words(data, offsets)
                hashes = text.hashes(words)
                if len(hashes) < window:
                    continue
                doc = np.repeat(np.arange(to - at), np.diff(words.first))
                least = _least(text.runs(hashes, RUN), window - RUN + 1)
                whole = doc[: len(least)] == doc[window - 1 :]
                opens = whole.copy()
                opens[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (doc[1 : len(least)] != doc[: len(least) - 1])
                first = np.flatnonzero(opens)
                ends = np.append(whole[1:] & ~opens[1:], False)  # windows that the next one continues
                last = np.flatnonzero(whole & ~ends)
                own = doc[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(least[first].view(np.int64)), pa.array(text.spans(hashes, first, last + window).view(np.int64)),
                        pa.array(ids[at:to][own]), batch.column(2).slice(at, to - at).take(pa.array(own)), pa.array((first - words.first[own]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                    ],
                    ["minimiser", "words", "doc_id", "content", "start", "windows"],
                )

    named = docs.filter("doc_id IS NOT NULL")
    return named.mapInArrow(cut, "minimiser long, words long, doc_id long, content long, start int, windows int")


def _packed(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """The words of each stretch as one string, from its document's text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text.slices(batch.column(1)):
                words = text.words(data, offsets)
                line, place = text.joined(words)
                lists = batch.column(3).slice(at, to - at)
                own = np.repeat(np.arange(to - at), np.diff(lists.offsets.to_numpy()))
                spans = lists.flatten()
                start = spans.field("start").to_numpy() + words.first[own]
                end = start + spans.field("windows").to_numpy() + window - 1
                strings = [line[a:b].tobytes() for a, b in zip(place[start], place[end] - 1)]
                yield pa.RecordBatch.from_arrays(
                    [spans.field("minimiser"), *[batch.column(k).slice(at, to - at).take(pa.array(own)) for k in (0, 2)],
                     spans.field("start"), pa.array(strings, pa.binary()).cast(pa.string())],
                    ["minimiser", "doc_id", "content", "start", "words"],
                )

    lists = stretches.groupBy(*ROW).agg(F.collect_set(F.struct("minimiser", "start", "windows")).alias("stretches"))
    return docs.join(lists, ROW).select("doc_id", "text", "content", "stretches").mapInArrow(
        pack, "minimiser long, doc_id long, content long, start int, words string"
    )


def _repeated_windows(packed: DataFrame, window: int) -> DataFrame:
    """The windows of packed stretches that also start in an earlier document. All windows of a
    minimiser meet in one partition, where Spark sorts them and spills what memory can't hold."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents, starts = (batch.column(k).to_numpy() for k in range(3))
            for at, to, data, offsets in text.slices(batch.column(3)):
                words = text.words(data, offsets)
                hashes = text.hashes(words)
                row = np.repeat(np.arange(at, to), np.diff(words.first))
                first = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :])
                keys = [text.spans(x, first, first + window).view(np.int64) for x in (hashes, text.mix(hashes ^ np.uint64(text.BASE)))]
                place = starts[row[first]] + first - words.first[row[first] - at]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, keys), pa.array(ids[row[first]]), pa.array(contents[row[first]]), pa.array(place.astype(np.int32))],
                    ["key1", "key2", "doc_id", "content", "start"],
                )

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the last window's keys, and the earliest document that has it
        for batch in batches:
            if not batch.num_rows:
                continue
            key1, key2, ids = (batch.column(k).to_numpy() for k in range(3))
            new = np.ones(len(ids), bool)
            new[1:] = (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1])
            earliest = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
            if before and before[:2] == (key1[0], key2[0]):
                same = np.flatnonzero(new)[1] if new.sum() > 1 else len(ids)
                earliest[:same] = before[2]
            before = (key1[-1], key2[-1], earliest[-1])
            yield pa.RecordBatch.from_arrays(batch.columns[2:], ["doc_id", "content", "start"]).filter(pa.array(ids > earliest))

    return (
        packed.repartition("minimiser").select("doc_id", "content", "start", "words")
        .mapInArrow(unpack, "key1 long, key2 long, doc_id long, content long, start int")
        .sortWithinPartitions("key1", "key2", "doc_id")
        .mapInArrow(later, "doc_id long, content long, start int")
    )


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, its kept words joined by
    single spaces.

    Words are runs of other characters than white space, unchanged. A word is removed if any window
    over it also starts in a document with a smaller id; windows are judged on the input, so
    the earliest copy always stays. Repeats within a document stay, as do null and empty texts
    (no words) and texts shorter than a window. Rows with equal ids each keep a row and take nothing
    from one another; a row without an id stays whole and counts as no one's source. Other columns
    are ignored.
    """
    # positions belong to a text, which its id alone doesn't name where ids repeat
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content"))
    stretches = saved(_stretches(texts, window), "stretches")
    spread = stretches.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    met = saved(stretches.join(spread.select("minimiser"), "minimiser"), "met")
    same = ["minimiser", "words"]
    earliest = met.groupBy(*same).agg(F.min("doc_id").alias("earliest"))
    judged = met.join(earliest, same)
    copies = judged.filter("doc_id > earliest").select(*ROW, "start", (F.col("windows") + window - 1).alias("n"))
    varied = earliest.groupBy("minimiser").count().filter("count > 1").select("minimiser")
    open_ = judged.filter("doc_id = earliest").join(varied, "minimiser").select(*ROW, "minimiser", "start", "windows")
    windows = _repeated_windows(_packed(texts, open_, window), window)
    repeats = copies.unionByName(windows.withColumn("n", F.lit(window))).groupBy(*ROW).agg(
        F.collect_set(F.struct("start", "n")).alias("repeats")
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text.slices(batch.column(1)):
                words = text.words(data, offsets)
                lists = batch.column(2).slice(at, to - at)
                many = np.diff(lists.offsets.to_numpy())
                spans = lists.flatten()
                start = spans.field("start").to_numpy() + np.repeat(words.first[:-1], many)
                change = np.bincount(start, minlength=len(words.start) + 1) - np.bincount(
                    start + spans.field("n").to_numpy(), minlength=len(words.start) + 1
                )
                stays = np.cumsum(change)[:-1] == 0
                first = np.concatenate([[0], np.cumsum(stays)])[words.first]
                line, place = text.joined(text.Words(data, words.start[stays], words.end[stays], first))
                ends = np.where(first[1:] > first[:-1], place[first[1:]] - 1, place[first[:-1]])
                kept = [line[a:b].tobytes() for a, b in zip(place[first[:-1]], ends)]
                n_words = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(n_words), pa.array(n_words - np.diff(first)),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    none = F.array().cast("array<struct<start:int,n:int>>")
    return texts.join(repeats, ROW, "left").select("doc_id", "text", F.coalesce("repeats", none).alias("repeats")).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, text string"
    )
