"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, group: str, part: Column, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the row's ``group``.

    Rows are ordered by ``part``, an integer, and within a part by ``order``. Parts are summed
    apart, each from where the earlier ones end, so that a group that holds much of the table is
    the work of as many tasks as it has parts. A null group is a group. ``df`` is read twice.
    """
    rows = df.withColumns({"_part": part.cast("long"), "_value": value.cast("long")})
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at"))
        .agg(F.sum("_value").alias("_sum"))
        .select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_begin"))
    )
    before = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.coalesce(F.sum("_value").over(before), F.lit(0)))
    return within.join(begins, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at"))).select(
        *df.columns, (F.col("_begin") + F.col("_within")).alias(name)
    )
