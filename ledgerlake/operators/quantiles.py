"""Exact quantiles of groups of any size, without holding a large group in one task.

Equal values of a group are counted first, so a value that fills much of a group is one row. The
distinct values are range-partitioned on (group, value); a value's first rank is the number of the
group's values before it in its partition and in earlier ones. Only the values at the ranks that
the quantiles need are kept and interpolated. The range-partitioned values are checkpointed once
so that every later step sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.lake import work_dir


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Per group: ``rows`` and one double column per probability, interpolated linearly at
    position p(n-1) of the group's sorted non-null values (the definition of ``percentile``).
    Rows with a null key belong to no group."""
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("x")).dropna()
    counted = values.groupBy(*keys, "x").agg(F.count("*").alias("copies"))
    spark = df.sparkSession
    work_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_values = counted.repartitionByRange(n_parts, *keys, "x").persist()
    ordered = sorted_values.checkpoint()
    sorted_values.unpersist()
    tagged = ordered.withColumn("pid", F.spark_partition_id())

    def earlier(column: str, within: list[str], order: str):
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    local = tagged.withColumn("local", earlier("copies", ["pid", *keys], "x"))
    per_part = tagged.groupBy(*keys, "pid").agg(F.sum("copies").alias("c"))
    offsets = per_part.select(
        *keys, "pid", earlier("c", keys, "pid").alias("offset"), F.sum("c").over(Window.partitionBy(*keys)).alias("n")
    )
    ranked = local.join(offsets.drop("n"), [*keys, "pid"]).select(
        *keys, "x", "copies", (F.col("offset") + F.col("local")).alias("start")
    )

    sizes = offsets.select(*keys, "n").distinct()
    wanted = sizes.select(
        *keys,
        "n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("w"),
    ).select(*keys, "n", F.col("w.q").alias("q"), (F.col("w.p") * (F.col("n") - 1)).alias("pos"))
    wanted = wanted.withColumn("lo", F.floor("pos").cast("bigint")).withColumn("hi", F.ceil("pos").cast("bigint"))
    needed = wanted.select(*keys, F.explode(F.array("lo", "hi")).alias("rank")).distinct()
    holds = (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("copies"))
    picked = ranked.join(needed, keys).filter(holds).select(*keys, "rank", "x")

    lo_val = picked.select(*keys, F.col("rank").alias("lo"), F.col("x").alias("x_lo"))
    hi_val = picked.select(*keys, F.col("rank").alias("hi"), F.col("x").alias("x_hi"))
    per_q = wanted.join(lo_val, [*keys, "lo"]).join(hi_val, [*keys, "hi"]).select(
        *keys,
        "n",
        "q",
        F.when(F.col("lo") == F.col("hi"), F.col("x_lo"))
        .otherwise((F.col("hi") - F.col("pos")) * F.col("x_lo") + (F.col("pos") - F.col("lo")) * F.col("x_hi"))
        .alias("v"),
    )
    return per_q.groupBy(*keys).agg(
        F.first("n").alias("rows"),
        *[F.max(F.when(F.col("q") == i, F.col("v"))).alias(name) for i, name in enumerate(names)],
    )
