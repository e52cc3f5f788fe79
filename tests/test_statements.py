from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import statements
from tests.oracle import assert_same

CASES = [
    ("income_statement", statements.INCOME_STATEMENT_SQL),
    ("income_statement_latest_version", statements.INCOME_STATEMENT_LATEST_VERSION_SQL),
    ("balance_assets", statements.BALANCE_ASSETS_SQL),
    ("balance_liabilities", statements.BALANCE_LIABILITIES_SQL),
    ("yearly_income_statement", statements.YEARLY_INCOME_STATEMENT_SQL),
    ("cash_flow_statement", statements.CASH_FLOW_STATEMENT_SQL),
    ("statement_panel", statements.STATEMENT_PANEL_SQL),
    ("fourth_quarter_income", statements.FOURTH_QUARTER_INCOME_SQL),
    ("yearly_balance_sheets", statements.YEARLY_BALANCE_SHEETS_SQL),
    ("parent_company_statements", statements.PARENT_COMPANY_STATEMENTS_SQL),
    ("balance_sheet_identity", statements.BALANCE_SHEET_IDENTITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_statement_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    n = assert_same(getattr(jobs, name)(spark, root), sql, root)
    assert n > 0


def test_hand_worked_income_filing(spark):
    # Made-up lines of one company's 2021 second-quarter filing.
    from decimal import Decimal

    rows = [
        (1, "ÚLTIMO", "2021-04-01", "2021-06-30", "3.01", "MIL", "120.5"),
        (2, "ÚLTIMO", "2021-04-01", "2021-06-30", "3.01", "MIL", "110"),
        (1, "ÚLTIMO", "2021-04-01", "2021-06-30", "3.02", "MIL", "-70"),
        (2, "ÚLTIMO", "2021-04-01", "2021-06-30", "3.02", "MIL", "-65"),
        (1, "ÚLTIMO", "2021-04-01", "2021-06-30", "3.11", "UNIDADE", "123456789.01"),
        (1, "ÚLTIMO", "2021-01-01", "2021-06-30", "3.01", "MIL", "230"),
        (1, "PENÚLTIMO", "2020-04-01", "2020-06-30", "3.01", "MIL", "999"),
        (1, "ÚLTIMO", "2021-04-01", "2021-06-30", "3.01.01", "MIL", "888"),
    ]
    raw = spark.createDataFrame(
        [("11.111.111/0001-11", "2021-06-30", v, "A", "000001", o, s, e, c, sc, Decimal(a)) for v, o, s, e, c, sc, a in rows],
        "CNPJ_CIA string, DT_REFER string, VERSAO int, DENOM_CIA string, CD_CVM string, ORDEM_EXERC string, "
        "DT_INI_EXERC string, DT_FIM_EXERC string, CD_CONTA string, ESCALA_MOEDA string, VL_CONTA decimal(29,10)",
    )
    row = statements.income_statement(raw).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.dt_year, r.dt_quarter, str(r.dt_data)) == (2021, 2, "2021-02-01")
    assert r.amt_sales_revenue == Decimal("120500.00") and r.amt_cost_of_sales == Decimal("-65000.00")
    assert r.amt_net_profit == Decimal("123456789.01") and r.amt_ebit == Decimal("0.00")
    latest = statements.income_statement_latest_version(raw).first()
    assert latest.amt_sales_revenue == Decimal("110000.00") and latest.amt_net_profit == Decimal("0.00")
    kept_null = statements.build_statement(raw, statements.INCOME, fill=None).first()
    assert kept_null.amt_ebit is None and kept_null.amt_sales_revenue == Decimal("120500.00")


@pytest.mark.parametrize("name", ["income_statement", "balance_assets", "balance_liabilities"])
def test_statement_plan_has_one_exchange_and_no_python(spark, small, name):
    table = {"income_statement": "itr_dre", "balance_assets": "itr_bpa", "balance_liabilities": "itr_bpp"}[name]
    from ledgerlake.sources.tables import read_table

    spark.catalog.clearCache()
    raw = read_table(spark, small, table)
    sc = spark.sparkContext
    sc.setJobGroup("plan-only", "building a plan runs no job")
    df = getattr(statements, name)(raw)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert list(sc.statusTracker().getJobIdsForGroup("plan-only")) == []
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(ORDEM_EXERC), EqualTo(ORDEM_EXERC,ÚLTIMO), In(CD_CONTA" in plan


def test_missing_totals_and_amounts_stay_unknown(spark):
    key = "id_cnpj string, dt_year int, dt_quarter int"
    # made-up totals: one company balances, the other's liabilities are missing
    assets = spark.createDataFrame([("a", 2020, 1, 5), ("b", 2020, 1, 7)], f"{key}, amt_total_assets int")
    liabilities = spark.createDataFrame([("a", 2020, 1, 5), ("b", 2020, 1, None)], f"{key}, amt_liabilities_and_equity int")
    got = {r.id_cnpj: (r.amt_difference, r.balanced) for r in statements.balance_sheet_identity(assets, liabilities).collect()}
    assert got == {"a": (0, True), "b": (None, None)}
