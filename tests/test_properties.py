"""Properties: results do not depend on row order or partitioning, and forecast features
never look at the period they describe or later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import features, quality, registry, statements
from ledgerlake.sources.tables import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_statements_ignore_order_and_partitioning(spark, odd):
    raw = read_table(spark, odd, "itr_dre")
    shuffled = raw.repartition(7).orderBy(F.rand(3))
    _same(statements.income_statement(raw), statements.income_statement(shuffled))
    _same(quality.restatement_audit(raw), quality.restatement_audit(shuffled))
    doubled = raw.unionByName(raw.limit(500))
    _same(statements.income_statement(raw), statements.income_statement(doubled))


def test_forecast_features_use_only_earlier_periods(spark, small):
    income = jobs.income_statement(spark, small).cache()
    clean = registry.clean_registry(read_table(spark, small, "company_registry"))
    cutoff = dt.date(2016, 2, 1)
    changed = income.withColumn(
        "amt_gross_profit",
        F.when(F.col("dt_data") == F.lit(cutoff), F.col("amt_gross_profit") + F.lit(12345)).otherwise(F.col("amt_gross_profit")),
    )
    before = features.profit_features_forecast(income, clean).filter(F.col("dt_data") <= F.lit(cutoff))
    after = features.profit_features_forecast(changed, clean).filter(F.col("dt_data") <= F.lit(cutoff))
    drop = ["amt_gross_profit"]
    _same(before.drop(*drop), after.drop(*drop))
    later_before = features.profit_features_forecast(income, clean).filter(F.col("dt_data") > F.lit(cutoff))
    later_after = features.profit_features_forecast(changed, clean).filter(F.col("dt_data") > F.lit(cutoff))
    assert later_before.exceptAll(later_after).count() > 0
    income.unpersist()


def test_join_keeps_row_count(spark, odd):
    income = jobs.income_statement(spark, odd)
    clean = registry.clean_registry(read_table(spark, odd, "company_registry"))
    assert features.profit_features(income, clean).count() == income.count()
    assert clean.count() == clean.select("id_cnpj").distinct().count()
