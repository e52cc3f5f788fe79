"""Financial ratios of every company, and where each company stands among its sector's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import parse_date, percentage, scale_amount
from ledgerlake.operators.relational import current_period_only
from ledgerlake.plans.registry import CLEAN_REGISTRY_SQL
from ledgerlake.plans.statements import keep_latest_version, side_by_side
from ledgerlake.plans.trailing import KEY, LAST_TWELVE_MONTHS_INCOME_SQL

BALANCE_CHART = (
    ("1", "assets"),
    ("1.01", "current_assets"),
    ("2.01", "current_liabilities"),
    ("2.02", "non_current_liabilities"),
    ("2.03", "equity"),
)
# Ratio, the amount above the line and the one below it.
RATIOS = (
    ("pct_gross_margin", "amt_tot_gross_profit_12m", "amt_tot_sales_revenue_12m"),
    ("pct_ebit_margin", "amt_tot_ebit_12m", "amt_tot_sales_revenue_12m"),
    ("pct_net_margin", "amt_tot_net_profit_12m", "amt_tot_sales_revenue_12m"),
    ("pct_return_on_equity", "amt_tot_net_profit_12m", "equity"),
    ("pct_return_on_assets", "amt_tot_net_profit_12m", "assets"),
    ("pct_current_ratio", "current_assets", "current_liabilities"),
    ("pct_liabilities_to_assets", "current_liabilities + non_current_liabilities", "assets"),
)
NO_SECTOR = "missing_value"


def balance_amounts(*tables: DataFrame) -> DataFrame:
    """Per tax id and readable reference date, the balance-sheet amounts that ratios need: the largest
    over the tables' current lines of each filing's latest version, null where none states one."""
    codes = [code for code, _ in BALANCE_CHART]

    def lines(raw: DataFrame) -> DataFrame:
        charted = current_period_only(raw).filter(F.col("CD_CONTA").isin(codes))
        return keep_latest_version(charted, raw).select(
            F.col("CNPJ_CIA").alias("id_cnpj"), parse_date("DT_REFER").alias("dt_refer"), "CD_CONTA",
            scale_amount("VL_CONTA", "ESCALA_MOEDA").cast("decimal(38,2)").alias("amount"),
        )

    cells = [F.max(F.when(F.col("CD_CONTA") == code, F.col("amount"))).alias(name) for code, name in BALANCE_CHART]
    return reduce(DataFrame.unionByName, map(lines, tables)).filter("dt_refer IS NOT NULL").groupBy(*KEY).agg(*cells)


def financial_ratios(income: DataFrame, *balance_tables: DataFrame) -> DataFrame:
    """Margins, returns, liquidity and debt in percent, one row per tax id and date with income or a
    balance sheet.

    ``income`` is that of the last twelve months, so that every date's returns cover a whole year.
    ``balance_tables`` are the raw asset and liability lines, quarterly and yearly. A ratio that lacks
    an amount, or would divide by 0, is null; a negative amount below the line flips the sign.
    """
    both = side_by_side(KEY, income, balance_amounts(*balance_tables))
    return both.select(*KEY, *[percentage(F.expr(part), whole).alias(name) for name, part, whole in RATIOS])


def sector_peer_ranking(ratios: DataFrame, registry: DataFrame) -> DataFrame:
    """The position of every company among all companies of its sector, for each ratio and date.

    Position 1 has the highest value; equal values share a position and the next one skips.
    ``registry`` is the cleaned one; companies without a sector are ranked among themselves.
    Equal values are counted before they are put in order. Ratios have two decimal places, so a sector
    with most of the companies still leaves few values to the task that orders them.
    """
    names = [name for name, _, _ in RATIOS]
    sectors = registry.select("id_cnpj", "cat_sector")
    values = (
        ratios.join(sectors, "id_cnpj", "left")
        .withColumn("cat_sector", F.coalesce("cat_sector", F.lit(NO_SECTOR)))
        .unpivot([*KEY, "cat_sector"], names, "indicator", "value").filter("value IS NOT NULL")
    )
    group = ["dt_refer", "cat_sector", "indicator"]
    peers = Window.partitionBy(*group)
    higher = peers.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    positions = values.groupBy(*group, "value").agg(F.count("*").alias("equal")).select(
        *group, "value", (1 + F.coalesce(F.sum("equal").over(higher), F.lit(0))).alias("position"), F.sum("equal").over(peers).alias("peers")
    )
    return values.join(positions, [*group, "value"]).select(*KEY, "indicator", "cat_sector", "value", "position", "peers")


def _ratio_sql(name: str, part: str, whole: str) -> str:
    a, b = f"CAST(({part}) * 100 AS HUGEINT)", f"CAST({whole} * 100 AS HUGEINT)"
    exact = f"sign({a}) * sign({b}) * ((abs({a}) * 20000 + abs({b})) // (2 * abs(nullif({b}, 0))))"
    return f"CAST({exact} AS DECIMAL(38,0)) / 100 AS {name}"


def _balance_sql(table: str) -> str:
    return f"""
  SELECT CNPJ_CIA AS id_cnpj, CAST(try_strptime(DT_REFER, '%Y-%m-%d') AS DATE) AS dt_refer, CD_CONTA AS code,
         CAST(CASE WHEN ESCALA_MOEDA = 'MIL' THEN VL_CONTA * 1000 ELSE VL_CONTA END AS DECIMAL(38,2)) AS v
  FROM {table}
  WHERE ORDEM_EXERC = 'ÚLTIMO' AND CD_CONTA IN ('1', '1.01', '2.01', '2.02', '2.03')
    AND (CNPJ_CIA, DT_REFER, VERSAO) IN (SELECT (CNPJ_CIA, DT_REFER, max(VERSAO)) FROM {table} GROUP BY CNPJ_CIA, DT_REFER)"""


FINANCIAL_RATIOS_SQL = f"""
WITH income AS ({LAST_TWELVE_MONTHS_INCOME_SQL}),
lines AS ({" UNION ALL ".join(map(_balance_sql, ("itr_bpa", "itr_bpp", "dfp_bpa", "dfp_bpp")))}),
balance AS (
  SELECT id_cnpj, dt_refer, {", ".join(f"max(v) FILTER (WHERE code = '{code}') AS {name}" for code, name in BALANCE_CHART)}
  FROM lines WHERE dt_refer IS NOT NULL GROUP BY id_cnpj, dt_refer
)
SELECT id_cnpj, dt_refer, {", ".join(_ratio_sql(*ratio) for ratio in RATIOS)}
FROM income FULL JOIN balance USING (id_cnpj, dt_refer)
"""

SECTOR_PEER_RANKING_SQL = f"""
WITH ratios AS ({FINANCIAL_RATIOS_SQL}), registry AS ({CLEAN_REGISTRY_SQL}),
long AS (UNPIVOT ratios ON {", ".join(name for name, _, _ in RATIOS)} INTO NAME indicator VALUE value)
SELECT id_cnpj, dt_refer, indicator, coalesce(cat_sector, '{NO_SECTOR}') AS cat_sector, value,
       rank() OVER (PARTITION BY dt_refer, coalesce(cat_sector, '{NO_SECTOR}'), indicator ORDER BY value DESC) AS position,
       count(*) OVER (PARTITION BY dt_refer, coalesce(cat_sector, '{NO_SECTOR}'), indicator) AS peers
FROM long LEFT JOIN registry USING (id_cnpj)
"""
