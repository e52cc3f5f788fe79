"""Prepare a training corpus: the stages in order, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import decontaminated
from ledgerlake.llm.mixing import mixed
from ledgerlake.llm.near_duplicates import distinct_documents
from ledgerlake.llm.quality import good_documents
from ledgerlake.llm.sharding import sharded_documents
from ledgerlake.llm.storage import saved
from ledgerlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, taught by ``labels``, rejects."""
    return good_documents(docs, read_table(spark, root, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return distinct_documents(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that passages of ``benchmark`` contaminate, and cut shorter ones out of the others."""
    return decontaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target weight; documents may be repeated or left out."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's shard."""
    return sharded_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The sharded corpus made from ``documents``. Each stage's result is written to shared storage
    and read back by the next one."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
