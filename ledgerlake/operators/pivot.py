"""Long-to-wide reshaping of account lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_accounts(
    df: DataFrame,
    keys: Sequence[str | Column],
    chart: Iterable[tuple[str, str]],
    code: str = "cd_conta",
    amount: str = "vl_conta",
    fill: object = 0,
) -> DataFrame:
    """One row per key with one column per chart account: the largest amount of that code in
    the group (nulls skipped), ``fill`` when the group has none.

    Written as conditional aggregates over a fixed value list, which Spark plans as a single
    partial/final hash aggregate with one exchange and no discovery job, and which gives the
    same columns whatever codes the data holds. ``max`` is idempotent, so repeated rows change
    nothing.
    """
    aggs = []
    for account, name in chart:
        m = F.max(F.when(F.col(code) == F.lit(account), F.col(amount)))
        aggs.append((F.coalesce(m, F.lit(fill)) if fill is not None else m).alias(name))
    return df.groupBy(*keys).agg(*aggs)
