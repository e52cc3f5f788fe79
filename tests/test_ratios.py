"""Ratios, rankings, single-quarter cash flows and track records, against SQL and worked examples."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.plans.ratios import FINANCIAL_RATIOS_SQL, RATIOS, SECTOR_PEER_RANKING_SQL, financial_ratios, sector_peer_ranking
from ledgerlake.plans.track_record import COMPANY_TRACK_RECORD_SQL, QUARTERLY_CASH_FLOW_SQL, company_track_record, quarterly_cash_flow
from tests.oracle import assert_same

LINES = (
    "DT_REFER string, VERSAO int, DT_INI_EXERC string, DT_FIM_EXERC string, CD_CONTA string, VL_CONTA decimal(29,10), "
    "CNPJ_CIA string, CD_CVM string, DENOM_CIA string, ORDEM_EXERC string, ESCALA_MOEDA string"
)


@pytest.fixture
def filed(spark):
    """Made-up lines of one company, in units: date, version, period start, code, amount."""

    def make(*lines, company="11"):
        rows = [(d, v, s, d, c, None if a is None else Decimal(str(a)), company, "1", "Made up", "ÚLTIMO", "UNIDADE") for d, v, s, c, a in lines]
        return spark.createDataFrame(rows, LINES)

    return make


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.financial_ratios, FINANCIAL_RATIOS_SQL), (jobs.sector_peer_ranking, SECTOR_PEER_RANKING_SQL),
    (jobs.quarterly_cash_flow, QUARTERLY_CASH_FLOW_SQL), (jobs.company_track_record, COMPANY_TRACK_RECORD_SQL),
])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), sql, root) > 0


def test_ratios_round_half_up_and_need_both_amounts(spark, filed):
    income = spark.createDataFrame(
        [("11", "2020-12-31", 800, 1, None, -1), ("11", "2019-12-31", 0, 5, 5, 5)], "id_cnpj string, d string, a int, b int, c int, e int"
    ).selectExpr("id_cnpj", "date(d) dt_refer", *[
        f"cast({x} as decimal(38,2)) amt_tot_{name}_12m" for x, name in zip("abce", ("sales_revenue", "gross_profit", "ebit", "net_profit"))
    ])
    day = "2020-12-31"
    balances = filed((day, 1, None, "1", 999), (day, 2, None, "1", 400), (day, 2, None, "2.01", 100), (day, 2, None, "2.03", -8), ("2018-12-31", 1, None, "1", 1))
    got = {str(r.dt_refer): tuple(r)[2:] for r in financial_ratios(income, balances).collect()}
    assert got == {
        # 0.125 percent is rounded up, its negative away from 0; loss over negative equity is positive
        day: (Decimal("0.13"), None, Decimal("-0.13"), Decimal("12.50"), Decimal("-0.25"), None, None),
        "2019-12-31": (None,) * 7,
        "2018-12-31": (None,) * 7,
    }


def test_equal_peers_share_a_position(spark):
    values = [("a", 5), ("b", 5), ("c", 9), ("d", 1), ("e", None), ("x", 3)]
    names = [name for name, _, _ in RATIOS]
    table = spark.createDataFrame(values, "id_cnpj string, v int").selectExpr(
        "id_cnpj", "date'2020-03-31' dt_refer", *[f"cast({'v' if n == 'pct_net_margin' else 'null'} as decimal(38,2)) {n}" for n in names]
    )
    registry = spark.createDataFrame([(c, "ENERGY") for c in "abcde"], "id_cnpj string, cat_sector string")
    got = {r.id_cnpj: (r.indicator, r.cat_sector, r.position, r.peers) for r in sector_peer_ranking(table, registry).collect()}
    assert got == {
        **{c: ("pct_net_margin", "ENERGY", at, 4) for c, at in (("c", 1), ("a", 2), ("b", 2), ("d", 4))},
        "x": ("pct_net_margin", "missing_value", 1, 1),
    }


def test_quarters_need_the_quarter_before(filed):
    start = "2020-01-01"
    cash = filed(
        ("2020-03-31", 1, start, "6.01", 300), ("2020-06-30", 1, start, "6.01", 900), ("2020-06-30", 2, start, "6.01", 500),
        ("2020-06-30", 2, start, "6.02", 7), ("2021-09-30", 1, "2021-01-01", "6.01", 50), ("2021-03-31", 1, "2021-01-01", "6.01", 10),
    )
    income = filed(("2020-06-30", 1, "2020-04-01", "3.11", 60), ("2020-06-30", 1, start, "3.11", 99), ("2019-03-31", 1, "2019-01-01", "3.11", 1))
    got = {(r.dt_year, r.dt_quarter): tuple(r)[3:] for r in quarterly_cash_flow(cash, income).collect()}
    none = (None,) * 3
    assert got == {
        (2020, 1): (300, *none, None), (2020, 2): (200, *none, 60), (2021, 1): (10, *none, None), (2021, 3): (None, *none, None),
    }


def test_a_missing_year_ends_the_streak(filed):
    year = lambda y, code, amount: (f"{y}-12-31", 1, f"{y}-01-01", code, amount)
    income = filed(
        *[year(y, "3.11", n) for y, n in ((2012, 5), (2014, 10), (2015, -1), (2016, 10), (2018, 20), (2019, 30))],
        year(2012, "3.01", 100), year(2014, "3.01", 121), year(2020, "3.11", None),
    )
    equity = filed(year(2018, "2.03", 100), year(2019, "2.03", 300), year(2016, "2.03", -5))
    (got,) = company_track_record(income, equity).collect()
    assert tuple(got)[:6] == ("11", 2012, 2019, 6, 5, 2)
    assert got.pct_revenue_growth == pytest.approx(10) and got.pct_return_on_equity == pytest.approx(15)
