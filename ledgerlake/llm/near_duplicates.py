"""Group documents whose sets of word shingles are nearly equal.

Many universal hash minima estimate how alike two sets are. Documents that agree in all minima of
any band are candidates. Each is first compared with a few documents of its buckets and linked to
them; what one component then leaves apart within a bucket is compared in full, so that no
link between components is missed and no bucket's pairs are ever listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import text
from ledgerlake.llm.components import components
from ledgerlake.llm.storage import saved

BANDS, ROWS = 32, 5  # a pair at 0.8 meets in no band once in 300,000 times
PERCENT = 80
BLOCK = 4000  # documents of a group that a task compares with as many others
_draw = np.random.default_rng(7)
FACTORS = _draw.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _draw.integers(0, 2**63, BANDS * ROWS, np.uint64)
# Yields, per slice of texts, the hashes of each text's distinct shingles and where each text's begin.
Shingler = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def distinct_by_text(value: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values that each text owns, ascending, and where each text's begin."""
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(texts + 1))


def word_shingles(column: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles of ``n`` words. A text of fewer words has all of them as its one shingle."""
    for start, end, data, offsets in text.slices(column):
        words = text.words(text.LOWER[data], offsets)
        hashes = text.hashes(words)
        many = np.diff(words.first)
        doc = np.repeat(np.arange(end - start), many)
        value, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for size in range(1, n + 1):
            runs = text.runs(hashes, size)
            within = doc[: len(runs)] == doc[size - 1 :] if len(runs) else np.empty(0, bool)
            if size < n:
                within &= many[doc[: len(runs)]] == size
            value.append(runs[within] + np.uint64(size))
            owner.append(doc[: len(runs)][within])
        yield distinct_by_text(np.concatenate(value), np.concatenate(owner), end - start)


def _sketches(docs: DataFrame, shingles: Shingler, bands: int, rows: int) -> DataFrame:
    """Per document: the size of its set, two sums that tell sets apart, the keys of its bands and
    its minima, cut to a byte each."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, first in shingles(batch.column(1)):
                size = np.diff(first)
                full = np.flatnonzero(size)
                minima = np.zeros((len(size), bands * rows), np.uint64)
                sums = np.zeros((2, len(size)), np.uint64)
                if len(full):
                    begin = first[full]
                    for i in range(bands * rows):
                        minima[full, i] = np.minimum.reduceat((values * FACTORS[i] + TERMS[i]) >> np.uint64(32), begin)
                    sums[0, full] = np.add.reduceat(text.mix(values), begin)
                    sums[1, full] = np.add.reduceat(text.mix(values ^ TERMS[0]), begin)
                keys = np.full((len(size), bands), 1, np.uint64) * np.arange(1, bands + 1, dtype=np.uint64)
                for i in range(rows):
                    keys = text.mix(keys * np.uint64(text.BASE) + minima[:, i::rows])
                lists = lambda x, kind: pa.ListArray.from_arrays(
                    pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.ravel().astype(kind))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(size)), pa.array(size), *[pa.array(x.view(np.int64)) for x in sums],
                     lists(keys.view(np.int64), np.int64), lists((minima & np.uint64(127)), np.int8)],
                    ["doc_id", "n_shingles", "sum1", "sum2", "bands", "minima"],
                )
                at += len(size)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, minima array<tinyint>"
    )


def _sets(docs: DataFrame, shingles: Shingler) -> DataFrame:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, first in shingles(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lists)), lists], ["doc_id", "shingles"])
                at += len(lists)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, "doc_id long, shingles array<long>")


def _blocks(rows: DataFrame, others: DataFrame, mine: str, theirs: str) -> DataFrame:
    """Deal a group's rows over blocks, and repeat each for every block of the other side."""
    many = others.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("theirs"))
    own = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("own"))
    return rows.join(own, "key").join(many, "key").select(
        "key", "doc_id", F.pmod(F.xxhash64("doc_id"), F.col("own")).cast("int").alias(mine),
        F.explode(F.sequence(F.lit(0), F.col("theirs") - 1)).alias(theirs),
    )


def _compared(held: DataFrame, passing: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between documents of both sides with the same ``key``, confirmed on
    their full sets. Documents that confirmed pairs connect are connected by these links too."""
    columns = ["key", "doc_id", "i", "j"]
    rows = _blocks(held, passing, "i", "j").select(*columns, F.lit(0).alias("side")).union(
        _blocks(passing, held, "j", "i").select(*columns, F.lit(1).alias("side"))
    )

    def counted(held: list[tuple[int, np.ndarray]], passing: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(x) for _, x in held])
        values = np.concatenate([x for _, x in held])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(held)), sizes)[order]
        place = {doc: k for k, (doc, _) in enumerate(held)}
        part = np.arange(len(held))  # which of the held documents are connected by now
        for doc, shingles in passing:
            low, high = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
            many = high - low
            at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            shared = np.bincount(owner[at], minlength=len(held))
            alike = np.flatnonzero(100 * shared >= PERCENT * (sizes + len(shingles) - shared))
            parts = np.unique(part[alike])
            own = part[place[doc]] if doc in place else -1
            # a part is named after one of its documents
            for k in parts[parts != own]:
                yield doc, held[k][0]
            joined = parts if own < 0 else np.union1d(parts, own)
            if len(joined) > 1:
                part[np.isin(part, joined)] = joined[0]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, kept, waiting = None, [], []
        for batch in batches:
            ids, side = batch.column(1).to_numpy(), batch.column(4).to_numpy()
            groups = list(zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))))
            first, values = batch.column(5).offsets.to_numpy(), batch.column(5).values.to_numpy()
            links: list[tuple[int, int]] = []
            for row, key in enumerate(groups):
                if key != group:
                    if waiting:
                        links += counted(kept, waiting)
                    group, kept, waiting = key, [], []
                (waiting if side[row] else kept).append((int(ids[row]), values[first[row] : first[row + 1]].copy()))
            if waiting:
                links += counted(kept, waiting)
                waiting = []
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (
        rows.join(sets, "doc_id").select(*columns, "side", "shingles")
        .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "side")
        .mapInArrow(compare, "a long, b long")
    )


def _agreement(x: str, y: str) -> Column:
    same = F.zip_with(x, y, lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, v: n + v)


def groups(docs: DataFrame, shingles: Shingler, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Two documents are linked if at least ``PERCENT`` percent of the distinct shingles that
    either has are in both; those that agree in all ``rows`` minima of one of ``bands`` are found."""
    sketches = saved(_sketches(docs, shingles, bands, rows), "sketches")
    # a pair at the threshold agrees in fewer minima once in ten million times
    many, share = bands * rows, PERCENT / 100
    agreeing = int(many * share - 5.5 * sqrt(many * share * (1 - share)))
    full = sketches.filter("n_shingles > 0")
    same_set = ["n_shingles", "sum1", "sum2"]
    leaders = full.groupBy(*same_set).agg(F.min("doc_id").alias("leader"))
    leading = saved(
        full.join(leaders.select("leader").distinct(), F.col("doc_id") == F.col("leader"), "left_semi")
        .select("doc_id", "bands", "minima").dropDuplicates(["doc_id"]), "leading",
    )

    entries = leading.select("doc_id", F.explode("bands").alias("band"))
    # of each bucket, its first document and one drawn at random are compared with the others
    random = F.min_by("doc_id", F.xxhash64("doc_id", "band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), random.alias("drawn")).filter("n > 1")
    buckets = saved(entries.join(shared.drop("n"), "band"), "buckets")
    needed = buckets.select("doc_id").distinct()
    sets = saved(_sets(docs.join(needed, "doc_id", "left_semi"), shingles).dropDuplicates(["doc_id"]), "sets")

    minima = leading.select("doc_id", "minima")
    pairs = buckets.select("doc_id", F.explode(F.array("first", "drawn")).alias("key")).filter("doc_id <> key").distinct()
    likely = (
        pairs.join(minima, "doc_id").join(minima.select(F.col("doc_id").alias("key"), F.col("minima").alias("other")), "key")
        .select("doc_id", "key", _agreement("minima", "other").alias("agree")).filter(F.col("agree") >= agreeing)
    )
    chosen = saved(
        likely.groupBy("doc_id").agg(F.min("key").alias("first"), F.max_by("key", "agree").alias("best"))
        .select("doc_id", F.explode(F.array_distinct(F.array("first", "best"))).alias("key")), "pairs",
    )
    centres = chosen.select("key", F.col("key").alias("doc_id")).distinct()
    links = saved(_compared(centres, chosen, sets), "links")

    # what is left: documents that share a bucket with a component but aren't in it
    found = components(links)
    placed = saved(
        buckets.select("band", "doc_id").join(found, F.col("doc_id") == F.col("node"), "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("part")), "placed",
    )
    parts = placed.groupBy("band", "part").count()
    main = parts.groupBy("band").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    apart = placed.join(main, "band").filter("part <> main")
    to_main = apart.select(F.col("main").alias("key"), "doc_id").distinct()
    members = placed.select(F.col("part").alias("key"), "doc_id").distinct().join(to_main.select("key").distinct(), "key", "left_semi")
    to_others = apart.filter("parts > 2").select(F.col("band").alias("key"), "doc_id")
    more = _compared(to_main, members, sets).union(_compared(to_others, to_others, sets))
    linked = components(links.union(more))

    leaders = leaders.join(linked, F.col("leader") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "leader").alias("component_id")
    )
    whole = sketches.select("doc_id", *same_set).join(leaders, same_set, "left")
    return whole.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(docs: DataFrame, n: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of other characters than white space, A-Z in lower case. Two documents are
    linked if at least ``PERCENT`` percent of the distinct ``n``-word shingles that either has are
    in both. ``component_id`` is the smallest id that links reach; the document with that id
    is ``kept``. Null and empty texts have no shingles and no links. ``doc_id`` must be unique for
    ``kept`` to name one row; repeated rows fall into one component. Other columns are ignored.
    """
    return groups(docs, partial(word_shingles, n=n)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def distinct_documents(docs: DataFrame, n: int = 5) -> DataFrame:
    """One document of each group of near duplicates, with its own columns."""
    others = near_duplicates(docs, n).filter("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
