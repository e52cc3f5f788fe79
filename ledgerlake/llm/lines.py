"""Remove lines that nearly repeat an earlier line of any document.

Works on distinct lines: MinHash signatures of their character shingles, bands of minima that bring
likely copies together, a comparison of full sets, and the connected components of what it
confirms. One line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import text
from ledgerlake.llm.near_duplicates import distinct_by_text, groups
from ledgerlake.llm.storage import saved

WIDTH = 9  # characters of a shingle
BANDS, ROWS = 16, 4  # a pair at 0.8 meets in no band once in 4,600 times
CONTINUES = np.isin(np.arange(256), np.arange(0x80, 0xC0))  # bytes of a character after its first


def character_shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles of ``WIDTH`` characters, one from each character on. A shorter line is its own
    shingle."""
    for start, end, data, offsets in text.slices(column):
        begin = np.flatnonzero(~CONTINUES[data])
        first = np.searchsorted(begin, offsets)
        owner = np.repeat(np.arange(end - start), np.diff(first))
        at = np.arange(len(begin))
        whole = (at + WIDTH <= first[owner + 1]) | (at == first[owner])
        at, owner = at[whole], owner[whole]
        stop = np.append(begin, len(data))[np.minimum(at + WIDTH, first[owner + 1])]
        value = text.spans(data.astype(np.uint64) + np.uint64(1), begin[at], stop)
        yield distinct_by_text(value, owner, end - start)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_removed`` and ``text``, what is left of it.

    Lines are alike if at least 80 percent of the distinct shingles that either has are in both;
    case and outer blanks don't matter. Of lines that likeness connects, the first one in the
    document with the smallest id stays. Blank lines stay. A null text has no lines and stays null.
    Rows with equal ids count as one document's; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.trim(F.lower("line"))).filter("line <> ''").withColumn("key", F.xxhash64("line"))
    distinct = saved(lines.select(F.col("key").alias("doc_id"), F.col("line").alias("text")).distinct(), "distinct-lines")
    alike = groups(distinct, character_shingles, BANDS, ROWS)
    alike = saved(alike.filter("doc_id <> component_id").select(F.col("doc_id").alias("key"), "component_id"), "line-parts")

    # where each line is, whose component it belongs to, and the component's first place
    places = lines.select("key", "doc_id", "at").join(alike, "key", "left")
    places = saved(places.select(F.coalesce("component_id", "key").alias("part"), "doc_id", "at"), "places")
    kept = places.groupBy("part").agg(F.min(F.struct("doc_id", "at")).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    removed = (
        places.join(kept, "part").filter(F.struct("doc_id", "at") != F.col("kept"))
        .groupBy("doc_id").agg(F.collect_set("at").alias("removed"))
    )
    every = F.split("text", "\n")
    left = F.filter(every, lambda line, at: ~F.array_contains("removed", at))
    return docs.join(removed, "doc_id", "left").select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )
