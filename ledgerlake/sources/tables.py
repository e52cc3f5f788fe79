"""Access to a folder of filing tables stored as Parquet, one dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILING_TABLES = ("itr_dre", "itr_bpa", "itr_bpp", "dfp_dre", "itr_dfc_mi")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table; filters and projections on it reach the scan."""
    return spark.read.parquet(table_path(root, name))
