"""Each operator over a folder of tables, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    collocations, decontamination, lines, mixing, near_duplicates, neighbours, passages, quality, resampling, sharding, tokens,
    toxicity,
)
from ledgerlake.sources.tables import read_table


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mixture(read_table(spark, root, "documents"))


def assign_shards(spark: SparkSession, root: str) -> DataFrame:
    return sharding.sharded(read_table(spark, root, "documents"))


def count_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """``model_path`` defaults to the 32k SentencePiece vocabulary in ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_counts(read_table(spark, root, "documents"), model_path)


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links on pairs of words, which also finds copies with scattered edits."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), n=2)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document, as a digest instead of the text."""
    return passages.without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Every hundredth vector's nearest among all."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document, as a digest instead of the text."""
    return lines.without_repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts first."""
    return resampling.ranked(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc.doc_id", "n_features", "weight", "score", "rank"
    )


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 closest phrases of two or three words."""
    return collocations.collocations(read_table(spark, root, "documents"))
