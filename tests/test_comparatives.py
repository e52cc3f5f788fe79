"""Figures that a later filing quotes differently, against SQL and a worked example."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.plans.comparatives import RESTATED_COMPARATIVES_SQL, restated_comparatives
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(jobs.restated_comparatives(spark, root), RESTATED_COMPARATIVES_SQL, root) > 0


def test_worked_example(spark):
    # Made-up lines: net profit of the first quarter of 2019, as filed and as quoted a year later.
    filed, quoted = ("2019-03-31", "ÚLTIMO"), ("2020-03-31", "PENÚLTIMO")
    rows = [
        (*filed, 1, "3.11", "90"), (*filed, 2, "3.11", "100"), (*quoted, 1, "3.11", "80"), (*filed, 2, "3.01", "5"), (*quoted, 1, "3.01", "5.0000001"),
        (*filed, 2, "3.05", "7"), (*quoted, 1, "3.05", None), (*quoted, 1, "3.02", "1"), (*filed, 2, "9", "1"), (*quoted, 1, "9", "2"),
    ]
    raw = spark.createDataFrame(
        [("a", d, v, flag, "2019-01-01", "2019-03-31", code, amount and Decimal(amount), "UNIDADE") for d, flag, v, code, amount in rows],
        "CNPJ_CIA string, DT_REFER string, VERSAO int, ORDEM_EXERC string, DT_INI_EXERC string, DT_FIM_EXERC string, CD_CONTA string, "
        "VL_CONTA decimal(29,10), ESCALA_MOEDA string",
    )
    assert [tuple(r)[3:] for r in restated_comparatives(raw).collect()] == [("amt_net_profit", 100, 80)]


def test_latest_versions_are_looked_up_without_sorting_lines(spark, small):
    plan = jobs.restated_comparatives(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
