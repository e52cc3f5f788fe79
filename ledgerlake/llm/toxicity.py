"""Score texts for toxicity with two Kneser-Ney language models, one per class.

Both models predict each byte of a word from the bytes before it. A toxic and an ordinary model
differ in their counts of the longest runs of bytes and share everything below: where a class has
no count, the probability of both falls back to the same shared one. A rare word thus says
little, while one that only toxic texts use, or a new word with the same stem, speaks clearly. A
text's score compares its log-likelihoods under the two models, divided by its words. Clear words,
faint ones and rare runs are told apart, and a regression on further texts weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import text
from ledgerlake.llm.storage import saved

ORDER = 5  # bytes of a run, the predicted one included
DISCOUNT = 0.75
CLASS_DISCOUNT = 2
STRENGTH = 20
CLEAR = 4.0  # words with a larger log ratio are evidence of their own for the calibration
SLICE_BYTES = 4_000_000  # of texts whose words are looked up together
CALIBRATION = 4  # one in so many training texts fits the probability instead of the counts
END = 0x20


def _codes(words: text.Words, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the picked words, each byte and the word's end as a run: the byte and the ``ORDER - 1``
    before it in the word, zeros before its start, packed into one integer. Also, where each word
    begins among them."""
    start, size = words.start[pick], words.end[pick] - words.start[pick] + 1
    first = np.concatenate([[0], np.cumsum(size)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], size)
    at = np.minimum(np.repeat(start, size) + within, len(words.data) - 1)
    value = words.data[at].astype(np.int64)
    value[first[1:] - 1] = END
    code = value.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(value)
        earlier[back:] = value[:-back]
        code |= np.where(within >= back, earlier, 0) << (8 * back)
    return code, first[:-1]


def _vocabulary(column: pa.Array, limit: int = text.SLICE_BYTES) -> Iterator[tuple[int, text.Words, np.ndarray, np.ndarray]]:
    """Per slice of texts: its length, its words, one place of each distinct word, and which of
    those each word is."""
    for start, end, data, offsets in text.slices(column, limit):
        words = text.words(text.LOWER[data], offsets, text.NOT_ALNUM)
        _, pick, which = np.unique(text.hashes(words), return_index=True, return_inverse=True)
        yield end - start, words, pick, which


def run_counts(labelled: DataFrame) -> DataFrame:
    """Per run of bytes (``code``): in how many ordinary and toxic texts its words are, each word
    counted once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1)).astype(np.int64)
            at = 0
            for n, words, pick, which in _vocabulary(batch.column(0)):
                labels = toxic[at : at + n]
                at += n
                if not len(pick):
                    continue
                doc = np.repeat(np.arange(n), np.diff(words.first))
                once = np.unique(doc * len(pick) + which)
                bad = np.bincount(once % len(pick), labels[once // len(pick)], len(pick)).astype(np.int64)
                good = np.bincount(once % len(pick), minlength=len(pick)) - bad
                codes, first = _codes(words, pick)
                code, place = np.unique(codes, return_inverse=True)
                size = np.diff(np.append(first, len(codes)))
                sums = [np.bincount(place, np.repeat(x, size)).astype(np.int64) for x in (good, bad)]
                yield pa.RecordBatch.from_arrays([pa.array(code), *map(pa.array, sums)], ["code", "ordinary", "toxic"])

    counted = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "code long, ordinary long, toxic long")
    return counted.groupBy("code").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def shared_chances(runs: DataFrame) -> DataFrame:
    """Per run: the probability of its last byte after the others, whatever the class.

    The longest runs count as often as both classes have them. Each shorter one counts the distinct
    runs one byte longer that end with it (Kneser-Ney's continuation counts). Each length is
    discounted and interpolated with the next shorter one.
    """
    levels = [runs.select("code", (F.col("ordinary") + F.col("toxic")).alias("n"))]
    for length in range(ORDER - 1, 0, -1):
        suffix = F.col("code").bitwiseAND(2 ** (8 * length) - 1)
        levels.append(levels[-1].groupBy(suffix.alias("code")).agg(F.count("*").alias("n")))
    total = levels[-1].agg(F.sum("n").alias("all"))
    shared = levels[-1].join(F.broadcast(total)).select("code", (F.col("n") / F.col("all")).alias("p"))
    before = F.shiftright("code", 8)
    for length, level in zip(range(1, ORDER), levels[-2::-1]):
        after = level.groupBy(before.alias("context")).agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        shorter = shared.select(F.col("code").alias("shorter"), F.col("p").alias("q"))
        shared = (
            level.join(after, before == F.col("context"))
            .join(shorter, F.col("code").bitwiseAND(2 ** (8 * length) - 1) == F.col("shorter"))
            .select("code", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("q")) / F.col("all")).alias("p"))
        )
    return shared


def log_ratios(codes: DataFrame, runs: DataFrame) -> DataFrame:
    """What each run of ``codes`` adds to a text's log-likelihood ratio, toxic against ordinary.

    A class's model takes ``CLASS_DISCOUNT`` off each count and gives what it took, and
    ``STRENGTH`` more, to the shared probability. The ratio is ``counted`` if a class has the run
    more often than the discount. It is ``backed_off`` if both models fall back to the shared
    probability, which then cancels out: what stays is how much each class gives to rare runs after
    the same bytes. A run after bytes that no class has adds nothing.
    """
    names = ("ordinary", "toxic")
    before = F.shiftright("code", 8)
    contexts = runs.groupBy(before.alias("context")).agg(
        *[F.sum(c).alias(f"{c}_all") for c in names], *[F.sum(F.least(c, F.lit(CLASS_DISCOUNT))).alias(f"{c}_off") for c in names]
    )

    def chance(name: str) -> Column:
        kept = F.greatest(F.coalesce(name, F.lit(0)) - CLASS_DISCOUNT, F.lit(0))
        return (kept + (F.col(f"{name}_off") + STRENGTH) * F.coalesce("p", F.lit(1.0))) / (F.col(f"{name}_all") + STRENGTH)

    ratio = F.log(chance("toxic") / chance("ordinary")).cast("float")
    counts = F.coalesce(F.greatest(*names) > CLASS_DISCOUNT, F.lit(False))
    return (
        codes.join(contexts, before == F.col("context"))
        .join(runs.join(shared_chances(runs), "code"), "code", "left")
        .select(
            "code", F.when(counts, ratio).otherwise(0).cast("float").alias("counted"),
            F.when(counts, 0).otherwise(ratio).cast("float").alias("backed_off"),
        )
    )


def sliced(docs: DataFrame) -> DataFrame:
    """The documents' words, many documents to a row: their ids, how many distinct words each has,
    the distinct words of all, and which of those each document has. The latter ascend within a
    document; their differences are stored, compressed, since every later step would carry them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n, words, pick, which in _vocabulary(batch.column(0), SLICE_BYTES):
                doc = np.repeat(np.arange(n), np.diff(words.first))
                doc, which = np.divmod(np.unique(doc * len(pick) + which), max(len(pick), 1))
                steps = np.diff(which, prepend=0).astype(np.int32)
                data, ends = text.joined(words._replace(start=words.start[pick], end=words.end[pick]))
                one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                yield pa.RecordBatch.from_arrays(
                    [
                        one(batch.column(1).slice(at, n)), one(pa.array(np.bincount(doc, minlength=n), pa.int32())),
                        pa.StringArray.from_buffers(1, pa.py_buffer(ends[[0, -1]].astype(np.int32)), pa.py_buffer(data)),
                        pa.array([pa.compress(steps.tobytes(), "zstd", asbytes=True)]),
                    ],
                    ["doc_ids", "n_words", "vocabulary", "steps"],
                )
                at += n

    packed = docs.select("text", F.col("doc_id").cast("long")).mapInArrow(
        pack, "doc_ids array<long>, n_words array<int>, vocabulary string, steps binary"
    )
    return packed.withColumn("slice", F.monotonically_increasing_id())


def _spelled(vocabulary: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a slice's distinct words, and where each word's begin."""
    data = np.frombuffer(vocabulary.as_buffer(), np.uint8)
    words = text.words(data, np.array([0, len(data)]), text.NOT_ALNUM)
    return _codes(words, np.arange(len(words.start)))


def asked(slices: DataFrame) -> DataFrame:
    """The distinct runs (``code``) in the words of each ``slice``."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, vocabulary in zip(batch.column(0), batch.column(1)):
                codes = np.unique(_spelled(vocabulary)[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), key.as_py())), pa.array(codes)], ["slice", "code"])

    return slices.select("slice", "vocabulary").mapInArrow(spell, "slice long, code long")


def compared(slices: DataFrame, runs: DataFrame, ratios: DataFrame) -> DataFrame:
    """Per document of ``slices``: ``doc_id``, ``n_words`` (distinct ones) and the log-likelihood
    ratio of these words divided by their number, in three parts that add up to it.

    ``clear`` comes from words whose counted runs add up to more than ``CLEAR`` either way, ``faint`` from
    the counted runs of all other words, and ``backed_off`` from runs too rare to count. ``runs``
    holds the runs that each slice asks for; a slice gets each one's ratio once.
    """
    # lists of one aggregation keep the same order, and take less room than one list of structs
    values = ["code", "counted", "backed_off"]
    answers = runs.join(ratios, "code").groupBy("slice").agg(*[F.collect_list(c).alias(c) for c in values])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, n_words, vocabulary, steps, *known = (column[row] for column in batch.columns)
                n_words = n_words.values.to_numpy()
                which = np.cumsum(np.frombuffer(pa.decompress(steps.as_py(), 4 * int(n_words.sum()), "zstd"), np.int32))
                codes, first = _spelled(vocabulary)
                sums = np.zeros((2, len(first)))
                if known[0].is_valid and len(first):
                    code, *ratio = (x.values.to_numpy() for x in known)
                    order = np.argsort(code)
                    place = order[np.minimum(np.searchsorted(code, codes, sorter=order), len(code) - 1)]
                    found = code[place] == codes
                    sums = np.stack([np.add.reduceat(np.where(found, x[place], 0.0), first) for x in ratio])
                clear = np.abs(sums[0]) > CLEAR
                doc = np.repeat(np.arange(len(n_words)), n_words)
                parts = (np.where(clear, sums[0], 0), np.where(clear, 0, sums[0]), sums[1])
                means = [np.bincount(doc, x[which], len(n_words)) / np.maximum(n_words, 1) for x in parts]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(n_words), *map(pa.array, means)], ["doc_id", "n_words", "clear", "faint", "backed_off"]
                )

    return slices.join(saved(answers, "run-ratios"), "slice", "left").select("doc_ids", "n_words", "vocabulary", "steps", *values).mapInArrow(
        add, "doc_id long, n_words int, clear double, faint double, backed_off double"
    )


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7).

    The third of ids whose CRC-32 leaves 1 when divided by 3 is held out: its labels are never
    read. The texts alone decide the score. Texts with null labels teach nothing; null and empty
    texts get the score of a text that speaks for neither class. Without labels to calibrate with,
    every score is a half. Repeated rows each keep a row.
    """
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    taught = labels.select("doc_id", "toxic").dropna().filter(remainder != 1)
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0
    # labels grow with the documents, so the plan is the same for any size: both sides are dealt out by id
    labelled = docs.select("doc_id", "text").join(taught.hint("merge"), "doc_id")
    runs = saved(run_counts(labelled.filter(~calibrates)), "run-counts")
    slices = saved(sliced(docs), "sliced-words")
    wanted = asked(slices)
    ratios = saved(log_ratios(wanted.select("code").distinct(), runs), "ratios")
    scored = saved(compared(slices, wanted, ratios), "likelihoods")
    # the fewer the words, the less their mean says
    features = VectorAssembler(inputCols=["clear", "strength", "faint", "backed_off"], outputCol="features")
    strength = F.col("clear") * F.sqrt("n_words")
    seen = scored.withColumn("strength", strength)
    rows = features.transform(seen.join(taught.filter(calibrates), "doc_id"))
    held_out = F.coalesce(remainder == 1, F.lit(False)).alias("held_out")
    if rows.isEmpty():
        return scored.select("doc_id", held_out, F.lit(0.5).alias("score"), F.lit(0).alias("predicted"))
    model = LogisticRegression(labelCol="toxic", regParam=1e-5, maxIter=50).fit(rows)
    score = vector_to_array("probability")[1]
    return model.transform(features.transform(seen)).select(
        "doc_id", held_out, score.alias("score"),
        F.when(score >= 0.7, 1).otherwise(0).alias("predicted"),
    )
