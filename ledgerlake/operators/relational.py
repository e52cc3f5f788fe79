"""Filters on raw filing lines shared by the statement jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import CURRENT_PERIOD


def current_period_only(df: DataFrame, column: str = "ORDEM_EXERC") -> DataFrame:
    """Lines of the current period: the order flag is exactly ``ÚLTIMO`` (case and accent
    included); nulls and mis-decoded flags drop. A plain equality, so Parquet pushes it down."""
    return df.filter(F.col(column) == F.lit(CURRENT_PERIOD))


def keep_accounts(df: DataFrame, chart: Iterable[tuple[str, str]], column: str = "CD_CONTA") -> DataFrame:
    """Lines whose account code is exactly one of the chart's codes; sub-accounts are not
    rolled up. An ``IN`` list, pushed down to the scan."""
    return df.filter(F.col(column).isin([code for code, _ in chart]))
