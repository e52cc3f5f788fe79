from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    control_label,
    pct_change,
    period_months,
    quarter_index_date,
    scale_amount,
    sector_label,
    strip_non_ascii,
)
from ledgerlake.functions.text import slugify


def test_period_months_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 1),), (dt.date(2021, 1, 15),), (dt.date(2021, 1, 16),), (None,)], "s date"
    )
    got = [r[0] for r in df.select(period_months("s", F.lit(dt.date(2021, 3, 31)))).collect()]
    assert got == [3, 3, 2, None]


def test_quarter_index_and_scale(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 9, 30), Decimal("120.5"), "MIL"), (dt.date(2021, 6, 30), Decimal("1.5"), None)],
        "d date, v decimal(29,10), s string",
    )
    rows = df.select(quarter_index_date("d").alias("q"), scale_amount("v", "s").alias("a")).collect()
    assert rows[0].q == dt.date(2021, 3, 1) and rows[0].a == Decimal("120500")
    assert rows[1].a == Decimal("1.5")


def test_pct_change_lag_series(spark):
    values = [Decimal(v) for v in ("100", "150", "0", "-50", "25")]
    df = spark.createDataFrame(
        [(values[i], values[i - 1] if i else None) for i in range(len(values))], "now decimal(18,2), before decimal(18,2)"
    )
    got = [r[0] for r in df.select(pct_change("now", "before")).collect()]
    assert got == [None, Decimal("50.00"), Decimal("-100.00"), None, Decimal("-150.00")]


def test_pct_change_rounds_exactly_half_up(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("3.00")), (Decimal("2.00"), Decimal("-3.00")), (Decimal("100.01"), Decimal("200.00"))],
        "now decimal(18,2), before decimal(18,2)",
    )
    got = [r[0] for r in df.select(pct_change("now", "before")).collect()]
    # -66.666.. -> -66.67; (2 + 3) * 100 / -3 = -166.666.. -> -166.67; -49.995 -> -50.00 (half up in magnitude)
    assert got == [Decimal("-66.67"), Decimal("-166.67"), Decimal("-50.00")]


def test_labels_and_slugs(spark):
    df = spark.createDataFrame(
        [("Emp. Adm. - Energia Elétrica", "Privado  Holding", " Lucro/Prejuízo  do Período ", "Ação")],
        "s string, c string, t string, n string",
    )
    row = df.select(
        sector_label("s").alias("s"), control_label("c").alias("c"), slugify("t").alias("t"), strip_non_ascii("n").alias("n")
    ).first()
    assert row.s == "EMP_ADM_ENERGIA_ELÉTRICA"
    assert row.c == "PRIVADO_HOLDING"
    assert row.t == "lucro/prejuizo_do_periodo"
    assert row.n == "Ao"


def test_slug_trims_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" Resultado   Bruto\t",), (None,)], "t string")
    assert [r[0] for r in df.select(slugify("t")).collect()] == ["resultado_bruto", None]
