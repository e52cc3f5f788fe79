"""What investors screen companies by: cash flows of single quarters, and the record of many years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.specs import CASH_FLOW, INCOME, LIABILITIES, YEARLY_INCOME, StatementSpec
from ledgerlake.plans.statements import keep_latest_version, side_by_side, statement_lines, statement_sql

QUARTER = ["id_cnpj", "dt_year", "dt_quarter"]
YEAR = ["id_cnpj", "dt_year"]


def _latest_amounts(raw: DataFrame, spec: StatementSpec, keys: list[str], accounts: dict[str, str]) -> DataFrame:
    """The largest amount of each account (code to column) per key, over the statement's lines in
    each filing's latest version. Keys with a line of any charted account have a row."""
    # a balance sheet's lines keep the reference month instead of the date; its year is the same
    date = "dt_refer" if spec.period_keys else "dt_data"
    lines = statement_lines(keep_latest_version(raw, raw), spec).filter(F.col(date).isNotNull())
    amount = F.col("vl_conta").cast("decimal(38,2)")
    return lines.withColumns({"dt_year": F.year(date), "dt_quarter": F.quarter(date)}).groupBy(*keys).agg(
        *[F.max(F.when(F.col("cd_conta") == code, amount)).alias(name) for code, name in accounts.items()]
    )


def quarterly_cash_flow(cash_raw: DataFrame, income_raw: DataFrame) -> DataFrame:
    """Cash flows of single quarters next to the quarter's net profit, one row per tax id, year and
    quarter with a cash-flow statement.

    Filings state cash flows from the start of the year, so a quarter's are the difference from the
    quarter before. Where that one wasn't filed, or either lacks the amount, the flow is null.
    """
    cash = _latest_amounts(cash_raw, CASH_FLOW, QUARTER, dict(CASH_FLOW.chart)).withColumn("filed", F.lit(True))
    profit = _latest_amounts(income_raw, INCOME, QUARTER, {"3.11": "amt_net_profit"})
    year = Window.partitionBy(*YEAR).orderBy("dt_quarter")
    follows = F.lag("dt_quarter").over(year) == F.col("dt_quarter") - 1

    def single(name: str) -> Column:
        until = F.col(name)
        flow = F.when(F.col("dt_quarter") == 1, until).when(follows, until - F.lag(name).over(year))
        return flow.cast("decimal(38,2)").alias(name)

    both = side_by_side(QUARTER, cash, profit).filter("filed")
    return both.select(*QUARTER, *[single(name) for name in CASH_FLOW.amounts], "amt_net_profit")


def company_track_record(income_raw: DataFrame, liabilities_raw: DataFrame) -> DataFrame:
    """The record of each company over all years whose net profit it filed.

    ``profit_streak`` counts the years in profit up to the last one without a gap.
    ``pct_revenue_growth`` is the compound yearly growth from the first to the last year with revenue,
    null if there is only one or either isn't positive. ``pct_return_on_equity`` is the mean over the
    years with positive equity. Lines are reduced to one row per company and year first, so a
    company's record is built from as many rows as it has years.
    """
    income = _latest_amounts(income_raw, YEARLY_INCOME, YEAR, {"3.01": "revenue", "3.11": "profit"})
    equity = _latest_amounts(liabilities_raw, LIABILITIES, YEAR, {"2.03": "equity"})
    filed, gained = F.col("profit").isNotNull(), F.col("profit") > 0
    sold = F.when(F.col("revenue").isNotNull(), F.struct("dt_year", F.col("revenue").cast("double").alias("revenue")))
    record = side_by_side(YEAR, income, equity).groupBy("id_cnpj").agg(
        F.min(F.when(filed, F.col("dt_year"))).alias("first_year"),
        F.max(F.when(filed, F.col("dt_year"))).alias("last_year"),
        F.count("profit").alias("years"),
        F.count(F.when(gained, True)).alias("profit_years"),
        F.sort_array(F.collect_list(F.when(gained, F.col("dt_year"))), asc=False).alias("gains"),
        F.min(sold).alias("a"),
        F.max(sold).alias("b"),
        F.avg(F.when(F.col("equity") > 0, F.col("profit").cast("double") * 100 / F.col("equity").cast("double"))).alias("pct_return_on_equity"),
    )
    # from the last year back, the years in profit are consecutive as long as each is one less
    streak = F.size(F.filter("gains", lambda year, i: year == F.col("last_year") - i)).cast("long")
    span = F.col("b.dt_year") - F.col("a.dt_year")
    growth = F.when((span > 0) & (F.col("a.revenue") > 0) & (F.col("b.revenue") > 0), (F.pow(F.col("b.revenue") / F.col("a.revenue"), 1 / span) - 1) * 100)
    return record.filter("years > 0").select(
        "id_cnpj", "first_year", "last_year", "years", "profit_years", streak.alias("profit_streak"),
        growth.alias("pct_revenue_growth"), "pct_return_on_equity",
    )


_CASH_SQL = statement_sql("itr_dfc_mi", CASH_FLOW, latest_version=True, absent="NULL")
_PROFIT_SQL = statement_sql("itr_dre", INCOME, latest_version=True, absent="NULL")

QUARTERLY_CASH_FLOW_SQL = f"""
WITH c AS (
  SELECT id_cnpj, dt_year, dt_quarter, {", ".join(f"max({a}) AS {a}" for a in CASH_FLOW.amounts)}
  FROM ({_CASH_SQL}) GROUP BY ALL
),
p AS (SELECT id_cnpj, dt_year, dt_quarter, max(amt_net_profit) AS amt_net_profit FROM ({_PROFIT_SQL}) GROUP BY ALL)
SELECT c.id_cnpj, c.dt_year, c.dt_quarter,
       {", ".join(f"CASE WHEN c.dt_quarter = 1 THEN c.{a} ELSE c.{a} - b.{a} END AS {a}" for a in CASH_FLOW.amounts)},
       p.amt_net_profit
FROM c LEFT JOIN c AS b ON b.id_cnpj = c.id_cnpj AND b.dt_year = c.dt_year AND b.dt_quarter = c.dt_quarter - 1
LEFT JOIN p ON p.id_cnpj = c.id_cnpj AND p.dt_year = c.dt_year AND p.dt_quarter = c.dt_quarter
"""

COMPANY_TRACK_RECORD_SQL = f"""
WITH i AS (
  SELECT id_cnpj, dt_year, max(amt_sales_revenue) AS r, max(amt_net_profit) AS n
  FROM ({statement_sql("dfp_dre", YEARLY_INCOME, latest_version=True, absent="NULL")}) WHERE dt_year IS NOT NULL GROUP BY ALL
),
e AS (
  SELECT id_cnpj, dt_year, max(amt_equity) AS e
  FROM ({statement_sql("dfp_bpp", LIABILITIES, latest_version=True, absent="NULL")}) WHERE dt_year IS NOT NULL GROUP BY ALL
),
y AS (SELECT i.*, e.e FROM i LEFT JOIN e USING (id_cnpj, dt_year)),
s AS (SELECT id_cnpj, min(dt_year) AS first_year, max(dt_year) AS last_year, count(*) AS years FROM y WHERE n IS NOT NULL GROUP BY id_cnpj),
g AS (SELECT id_cnpj, min(dt_year) AS a, max(dt_year) AS b, arg_min(r, dt_year) AS ra, arg_max(r, dt_year) AS rb FROM y WHERE r IS NOT NULL GROUP BY id_cnpj)
SELECT id_cnpj, first_year, last_year, years,
       (SELECT count(*) FROM y WHERE y.id_cnpj = s.id_cnpj AND n > 0) AS profit_years,
       (SELECT last_year - coalesce(max(t.z), first_year - 1) FROM (SELECT unnest(range(first_year, last_year + 1)) AS z) AS t
        WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.id_cnpj = s.id_cnpj AND y.dt_year = t.z AND n > 0)) AS profit_streak,
       (SELECT CASE WHEN b > a AND ra > 0 AND rb > 0 THEN (pow(CAST(rb AS DOUBLE) / CAST(ra AS DOUBLE), 1.0 / (b - a)) - 1) * 100 END
        FROM g WHERE g.id_cnpj = s.id_cnpj) AS pct_revenue_growth,
       (SELECT avg(CAST(n AS DOUBLE) * 100 / CAST(e AS DOUBLE)) FROM y WHERE y.id_cnpj = s.id_cnpj AND e > 0) AS pct_return_on_equity
FROM s
"""
