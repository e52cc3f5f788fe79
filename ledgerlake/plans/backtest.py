"""Backtest of the gross-profit forecast: what it would have said each year, knowing only the past."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.model import SEED, assemble_features, fit_forest, predict, side_by_side

FORECASTS = "id_cnpj string, dt_data date, test_year int, train_rows long, actual double, forecast double, naive double"


def yearly_forecasts(
    features: DataFrame, max_depth: int = 10, min_leaf: int = 11, num_trees: int = 20, seed: int = SEED
) -> DataFrame:
    """Forecasts for every year that has an earlier one.

    Columns: ``id_cnpj``, ``dt_data``, ``test_year``, ``train_rows``, the true ``actual``, the
    ``forecast`` and the ``naive`` forecast, the company's last known gross profit (0 before its
    first). ``features`` are those of ``profit_features_forecast``, which know earlier periods only,
    and should be stored, since every year's model reads them.

    A year's model learns from all rows of all earlier years how far gross profit moves from its last
    known value; the forecast is that value plus the move. There are as many models as years.
    """
    rows = assemble_features(features.filter(F.col("dt_year").isNotNull())).withColumns(
        {"test_year": F.year("dt_data"), "actual": F.col("label"), "naive": F.col("features")[0]}
    )
    rows = rows.withColumn("label", F.col("actual") - F.col("naive"))
    sizes = {r.test_year: r["count"] for r in rows.groupBy("test_year").count().collect()}

    def tested(year: int) -> DataFrame:
        model = fit_forest(rows.filter(F.col("test_year") < year), max_depth, min_leaf, num_trees, seed)
        known = sum(n for earlier, n in sizes.items() if earlier < year)
        return predict(model, rows.filter(F.col("test_year") == year)).select(
            "id_cnpj", "dt_data", "test_year", F.lit(known).cast("long").alias("train_rows"), "actual",
            (F.col("naive") + F.col("prediction")).alias("forecast"), "naive",
        )

    spark = features.sparkSession
    return reduce(DataFrame.union, side_by_side(spark, tested, sorted(sizes)[1:]), spark.createDataFrame([], FORECASTS))


def backtest_metrics(forecasts: DataFrame) -> DataFrame:
    """Per tested year, its rows and the mean absolute errors of the forecast and the naive one."""
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual")))
    return forecasts.groupBy("test_year", "train_rows").agg(
        F.count("*").alias("test_rows"), error("forecast").alias("mae"), error("naive").alias("naive_mae")
    )
