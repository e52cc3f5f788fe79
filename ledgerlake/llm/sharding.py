"""Assign records to weighted shards by rendezvous hashing, and number the records of a shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.ranking import running
from ledgerlake.llm.storage import saved

PARTS = 64


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard whose draw for this key is the best.

    Each shard draws a number from the key and its own index alone. Another shard therefore takes
    keys only into itself, and a removed one gives its keys away without moving others. A shard
    gets keys in proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1
        share = (F.shiftrightunsigned(F.xxhash64(key, shard["id"]), 12) + 0.5) / float(2**52)
        return F.struct((F.log(share) / shard["weight"]).alias("draw"), (-shard["id"]).alias("id"))

    return (-F.array_max(F.transform(shards, draw))["id"]).cast("int")


def sharded(docs: DataFrame, shards: int = 40, weights: Sequence[float] | None = None) -> DataFrame:
    """Per document: its shard, its position there, and its shard if there were one more.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``law``
    (``key``: the id and the shards alone decide), ``shard``, ``slot`` (from 0 without gaps within
    the shard) and ``grown_shard``. The further shard has the mean weight. Rows with equal ids
    share a shard and have slots of their own; a null text counts as empty and a null id is a key
    like any other. Other columns are ignored.
    """
    weights = list(weights or [1.0] * shards)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, sum(weights) / len(weights)]).alias("grown_shard"),
    )
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    placed = running(saved(rows, "shards"), "shard", part, ["doc_id", "size", "text_crc32"], F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with their own columns and ``shard``, which replaces a column of that name."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), [1.0] * shards))
