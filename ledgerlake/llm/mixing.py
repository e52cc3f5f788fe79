"""Mix sources to target weights with a low-discrepancy schedule of equal blocks of words.

Each source is a stream: its documents in a shuffled order, over again when they end. The stream is
cut into blocks of equal length. The points of a golden-ratio sequence, mapped through the
cumulative target shares, say which source fills each slot of the mix, so that any stretch of
the mix has the sources in nearly their shares. The r-th slot of a source takes its r-th block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.ranking import running
from ledgerlake.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 2654435769  # 2**32 divided by the golden ratio
CELLS = 1024
SEED = 17
MOST = 3  # times that a document may be used


def targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size`` and ``target``.

    Sources by code point, null last, weigh 1, 2, 3 and so on in turn, and share the size of all
    documents. No target exceeds ``MOST`` times its source's size; what is over goes to the
    others by weight. A source of weight w and size s is full once a unit of weight is worth
    ``MOST * s / w``, so the full ones come first in that order and the rest share what they leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("full_at", MOST * F.col("source_size") / F.col("weight"))
    )
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(every) - F.coalesce(
        F.sum(MOST * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    unit = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("unit", unit)
        .withColumn("unit", F.max(F.when(F.col("full_at") > F.col("unit"), F.col("unit"))).over(every))
        .select(
            "source", "source_size",
            F.least(
                (MOST * F.col("source_size")).cast("double"),
                F.coalesce(F.col("unit") * F.col("weight"), (MOST * F.col("source_size")).cast("double")),
            ).alias("target"),
        )
    )


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """The slots of the mix: ``slot`` (its position), ``source`` and ``rank`` (which of the
    source's blocks fills it). A source has as many slots as its target needs; those that the
    points leave out by rounding come at the end."""
    spark = sources.sparkSession
    shares = (
        sources.withColumn("need", F.ceil(F.col("target") / block))
        .withColumn("to", F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("all", F.sum("target").over(Window.partitionBy(F.lit(0))))
        .filter("need > 0")
        .select(
            F.col("source").alias("name"), "need",
            ((F.col("to") - F.col("target")) / F.col("all")).alias("low"), (F.col("to") / F.col("all")).alias("high"),
        )
    )
    n = shares.agg(F.sum("need")).first()[0] or 0
    cells = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))
    )
    points = spark.range(n).select(
        F.col("id").alias("slot"), ((F.col("id") % 2**31 * GOLDEN) % 2**32 / float(2**32)).alias("point")
    ).withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").filter("point >= low and point < high").select("slot", F.col("name").alias("source"))
    part = F.floor(F.col("slot") * 64 / max(n, 1))
    ranked = running(drawn, "source", part, ["slot"], F.lit(1), "rank")
    had = drawn.groupBy("source").count()
    missing = (
        shares.join(had, F.col("name").eqNullSafe(had["source"]), "left")
        .select("name", "need", F.coalesce("count", F.lit(0)).alias("had"))
        .filter("had < need")
        .select(F.col("name").alias("source"), F.explode(F.sequence("had", F.col("need") - 1)).alias("rank"))
        .select((F.col("rank") + n).alias("slot"), "source", "rank")
    )
    return (
        ranked.join(shares.select("name", "need"), F.col("source").eqNullSafe(F.col("name")))
        .filter("rank < need").select("slot", "source", "rank").unionByName(missing)
    )


def mixture(docs: DataFrame, block: int = 1024) -> DataFrame:
    """Per document, how much of it the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its source's words in the
    mix), ``taken`` (its words in the mix, each repeat counted) and ``first_slot`` (where the mix
    first uses it; null if it doesn't). Each source gives its target to within a word. The order
    within a source depends on the ids alone, so reruns agree. A document without words has
    ``taken`` 0. Repeated rows are documents of their own; other columns are ignored.
    """
    sizes = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", F.lit(SEED)).alias("order"),
        ),
        "sizes",
    )
    sources = saved(targets(sizes), "targets")
    # the order's six highest bits are the part, so that parts follow one another in that order
    placed = running(sizes, "source", F.shiftright("order", 58), ["order", "row"], F.col("size"), "start")
    named = sources.withColumnRenamed("source", "name")
    placed = placed.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    quota = F.round("target").cast("long")
    uses = (
        placed.filter("size > 0").withColumn("quota", quota)
        .withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(MOST - 1))))
        .withColumn("low", F.col("again") * F.col("source_size") + F.col("start"))
        .withColumn("high", F.least(F.col("low") + F.col("size"), "quota"))
        .filter("low < high")
        .withColumn("rank", F.explode(F.sequence(F.expr(f"low div {block}"), F.expr(f"(high - 1) div {block}"))))
        .select(
            "row", F.col("source").alias("name"), "rank",
            (F.least("high", (F.col("rank") + 1) * block) - F.greatest("low", F.col("rank") * block)).alias("words"),
        )
    )
    slots = schedule(sources, block)
    taken = (
        uses.join(slots, F.col("name").eqNullSafe(slots["source"]) & (uses["rank"] == slots["rank"]))
        .groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    )
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mixed(docs: DataFrame, block: int = 1024) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with their own columns.

    A document that a block's edge cuts is whole if at least half of it is taken. Documents without
    words, null texts among them, are left out. Rows with equal ids are each used as often as the
    one that the mix takes most; an empty table gives an empty mix."""
    uses = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = mixture(docs, block).filter("taken > 0").groupBy("doc_id").agg(F.max(uses).alias("copies")).filter("copies > 0")
    again = docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id") == F.col("doc_id"))
    return again.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
