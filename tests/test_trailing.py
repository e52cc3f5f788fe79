"""Income over the last twelve months, against SQL and a worked example."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.plans.trailing import LAST_TWELVE_MONTHS_INCOME_SQL, last_twelve_months_income
from tests.oracle import assert_same

COLUMNS = (
    "DT_REFER string, VERSAO int, ORDEM_EXERC string, DT_INI_EXERC string, DT_FIM_EXERC string, CD_CONTA string, "
    "VL_CONTA decimal(29,10), CNPJ_CIA string, ESCALA_MOEDA string"
)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(jobs.last_twelve_months_income(spark, root), LAST_TWELVE_MONTHS_INCOME_SQL, root) > 10


def test_worked_example(spark):
    # Made-up filings of one company, in thousands.
    def filing(date, version, *lines):
        return [(date, version, *line[:4], Decimal(line[4]), "11", "MIL") for line in lines]

    now, before = "ÚLTIMO", "PENÚLTIMO"
    half = lambda flag, year, code, amount: (flag, f"{year}-01-01", f"{year}-06-30", code, amount)
    quarterly = [
        *filing("2020-06-30", 1, half(now, 2020, "3.01", 999)),
        *filing("2020-06-30", 2, half(now, 2020, "3.01", 250), half(before, 2019, "3.01", 180), half(now, 2020, "3.11", 7)),
        # the quarter alone isn't the year to date
        *filing("2020-06-30", 2, (now, "2020-04-01", "2020-06-30", "3.01", 140)),
        # only the year before is quoted: no row
        *filing("2020-09-30", 1, (before, "2019-01-01", "2019-09-30", "3.01", 300)),
        *filing("unknown", 1, half(now, 2020, "3.01", 1)),
    ]
    yearly = [
        *filing("2019-12-31", 1, (now, "2019-01-01", "2019-12-31", "3.01", 400), (now, "2019-01-01", "2019-12-31", "3.11", 20)),
        *filing("2019-12-31", 1, (before, "2018-01-01", "2018-12-31", "3.03", 5)),
    ]
    got = last_twelve_months_income(spark.createDataFrame(quarterly, COLUMNS), spark.createDataFrame(yearly, COLUMNS))
    assert {str(r.dt_refer): tuple(r)[2:] for r in got.collect()} == {
        "2019-12-31": (400_000, None, None, 20_000),
        "2020-06-30": (470_000, None, None, None),
    }
