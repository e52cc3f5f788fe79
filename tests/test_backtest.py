"""The yearly backtest knows only the past, and forests don't depend on how their input is split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import backtest
from ledgerlake.plans.features import profit_features_forecast
from ledgerlake.plans.registry import clean_registry
from ledgerlake.sources.tables import read_table


def test_later_amounts_change_no_earlier_forecast(spark, small, scratch):
    income = jobs.income_statement(spark, small).filter("dt_year BETWEEN 2015 AND 2018").cache()
    registry = clean_registry(read_table(spark, small, "company_registry"))
    changed_from = dt.date(2017, 2, 1)
    later = income.withColumn("amt_gross_profit", F.when(F.col("dt_data") >= F.lit(changed_from), 7).otherwise(F.col("amt_gross_profit")))
    runs = []
    for number, rows in enumerate((income, later)):
        path = f"{scratch}/backtest-{number}"
        profit_features_forecast(rows, registry).write.parquet(path)
        forecasts = backtest.yearly_forecasts(spark.read.parquet(path), num_trees=5).collect()
        runs.append(sorted((r.dt_data, r.id_cnpj, r.forecast, r.naive, r.train_rows) for r in forecasts))
    known = [[r for r in run if r[0] <= changed_from] for run in runs]
    assert len(known[0]) > 10 and known[0] == known[1]
    assert runs[0] != runs[1]
    income.unpersist()
