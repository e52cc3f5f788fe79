"""Scalar rules checked against plain Python on generated inputs."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions.columns import pct_change, period_months

cents = st.integers(min_value=-(10**15), max_value=10**15).map(lambda c: Decimal(c).scaleb(-2))
dates = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31))


def _pct(now: Decimal, before: Decimal):
    if before == 0:
        return None
    return ((now - before) * 100 / before).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _months(start: dt.date, end: dt.date) -> int:
    whole = (end.year - start.year) * 12 + end.month - start.month
    def last(d: dt.date) -> bool:
        return d.day == calendar.monthrange(d.year, d.month)[1]

    frac = Decimal(0) if start.day == end.day or (last(start) and last(end)) else Decimal(end.day - start.day) / 31
    return int((Decimal(whole) + frac).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(cents, cents), min_size=50, max_size=50))
def test_pct_change_is_exact_half_up(spark, pairs):
    import decimal

    decimal.getcontext().prec = 60
    df = spark.createDataFrame(pairs, "now decimal(18,2), before decimal(18,2)")
    got = [r[0] for r in df.select(pct_change("now", "before")).collect()]
    assert got == [_pct(a, b) for a, b in pairs]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(dates, dates), min_size=50, max_size=50))
def test_period_months_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r[0] for r in df.select(period_months("s", "e")).collect()]
    assert got == [_months(s, e) for s, e in pairs]


def _quantile(xs, p):
    xs = sorted(xs)
    pos = p * (len(xs) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
