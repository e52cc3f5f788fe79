"""Draw the documents that resemble a target collection most, by importance resampling.

Every run of up to ``longest`` words is a feature, counted in the bucket that its CRC falls into.
A bucket's gain says how much likelier it is in the target than in the documents; a document's
weight is its mean gain. Adding random noise of Gumbel's distribution to the weights and taking
the highest sums draws documents without replacement in proportion to their likelihood ratios.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.ranking import running
from ledgerlake.llm.storage import saved

SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(n: int) -> regex.Pattern:
    """Every run of n words in a text whose words have single blanks between them."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def _features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """From columns ``doc`` and ``text``: ``doc``, ``n_words`` and ``features``, the bucket of each
    feature packed as 32-bit numbers."""
    patterns = [_runs(n) for n in range(1, longest + 1)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, features = [], []
            for text in batch.column(1):
                plain = SEPARATORS.sub(b" ", (text.as_py() or b"").lower())
                found = [
                    np.fromiter((crc32(run[0]) for run in pattern.finditer(plain, overlapped=True)), np.uint32)
                    for pattern in patterns
                ]
                n_words.append(len(found[0]))
                features.append((np.concatenate(found) % np.uint32(buckets)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(features, pa.binary())],
                ["doc", "n_words", "features"],
            )

    bare = texts.select("doc", F.col("text").cast("binary"))
    schema = bare.select("doc", F.lit(0).cast("long").alias("n_words"), F.col("text").alias("features")).schema
    return bare.mapInArrow(scan, schema)


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds; at most ``buckets`` numbers come back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def _noise(seed: int) -> Column:
    """Thousandths of Gumbel noise that only the seed and the document's id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc.doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(
    docs: DataFrame, target: DataFrame, keep: Sequence[str] = ("doc_id",), longest: int = 1, buckets: int = 10_000,
    min_words: int = 20, percent: int = 10, seed: int = 2024,
) -> DataFrame:
    """Per document: the struct ``doc`` of its columns ``keep`` (``doc_id`` among them),
    ``n_features``, ``weight``, ``score`` and ``rank``, from 1, null where it isn't drawn.

    Words are runs of letters and digits, A-Z in lower case; any character beyond ASCII counts as
    a letter. ``percent`` of the documents with ``min_words`` words or more are drawn; equal scores
    go to the smaller id. ``weight`` and ``score`` are in thousandths of a natural logarithm.
    Null and empty texts weigh 0. Rows with equal ids share their noise and each keep a row; a
    null id comes first. ``target`` needs a ``text``; without words in it every gain comes from
    ``docs`` alone. No other column is read.
    """
    source = docs.select(F.struct(*keep).alias("doc"), "text")
    features = saved(_features(source, longest, buckets), "document-features")
    ours = _counts(features, buckets)
    theirs = _counts(_features(target.select(F.lit(0).alias("doc"), "text"), longest, buckets), buckets)
    ratios = (theirs + 1.0) * (ours.sum() + buckets) / ((ours + 1.0) * (theirs.sum() + buckets))
    gains = np.floor(1000 * np.log(ratios)).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, np.uint32) for x in batch.column(2).to_pylist()]
            weights = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in found], pa.int64()), pa.array(weights, pa.int64())],
                ["doc", "n_words", "n_features", "weight"],
            )

    zero = F.lit(0).cast("long")
    schema = features.select("doc", "n_words", zero.alias("n_features"), zero.alias("weight")).schema
    scored = features.mapInArrow(weigh, schema).withColumns({"score": F.col("weight") + _noise(seed), "all": F.lit(0)})
    enough = F.col("n_words") >= min_words
    drawn = features.filter(enough).count() * percent // 100
    order = running(scored, "all", -F.col("score"), ["doc.doc_id", "n_features"], enough, "before")
    rank = F.when(enough & (F.col("before") < drawn), F.col("before") + 1)
    return order.select("doc", "n_features", "weight", "score", rank.alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with their own columns; ``settings`` are those of ``ranked``."""
    return ranked(docs, target, docs.columns, **settings).filter("rank IS NOT NULL").select("doc.*")
