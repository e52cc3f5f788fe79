"""Income over the twelve months up to each reporting date.

No quarterly filing covers the fourth quarter, so twelve months are pieced together from cumulative
amounts: the year to date, plus the last full year, minus the same year to date one year earlier,
which each quarterly filing quotes next to its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import CURRENT_PERIOD, PRIOR_PERIOD, parse_date, period_months, scale_amount
from ledgerlake.plans.statements import keep_latest_version, side_by_side

TRAILING_CHART = (
    ("3.01", "sales_revenue"),
    ("3.03", "gross_profit"),
    ("3.05", "ebit"),
    ("3.11", "net_profit"),
)
KEY = ["id_cnpj", "dt_refer"]


def cumulative_amounts(raw: DataFrame, flags: Mapping[str, str], months: Column) -> DataFrame:
    """Per tax id and readable reference date, the charted amounts of the filing's latest version
    over periods of ``months`` (a column that may use ``dt_refer``).

    ``flags`` gives each order flag to read a prefix for its columns: ``{prefix}_{account}``, the
    largest amount or null, and ``{prefix}_filed``, true where there is any such line at all.
    """
    codes = [code for code, _ in TRAILING_CHART]
    lines = raw.filter(F.col("ORDEM_EXERC").isin(list(flags)) & F.col("CD_CONTA").isin(codes))
    lines = keep_latest_version(lines, raw).select(
        F.col("CNPJ_CIA").alias("id_cnpj"),
        parse_date("DT_REFER").alias("dt_refer"),
        period_months(parse_date("DT_INI_EXERC"), parse_date("DT_FIM_EXERC")).alias("months"),
        "ORDEM_EXERC",
        "CD_CONTA",
        scale_amount("VL_CONTA", "ESCALA_MOEDA").cast("decimal(38,2)").alias("amount"),
    )
    cells = []
    for flag, prefix in flags.items():
        flagged = F.col("ORDEM_EXERC") == flag
        cells.append(F.max(F.when(flagged, True)).alias(f"{prefix}_filed"))
        cells += [F.max(F.when(flagged & (F.col("CD_CONTA") == c), F.col("amount"))).alias(f"{prefix}_{a}") for c, a in TRAILING_CHART]
    return lines.filter(F.col("dt_refer").isNotNull() & (F.col("months") == months)).groupBy(*KEY).agg(*cells)


def last_twelve_months_income(quarterly_raw: DataFrame, yearly_raw: DataFrame) -> DataFrame:
    """Revenue, gross profit, EBIT and net profit over the twelve months up to every date for which
    a company filed its year to date or its full year, one row per tax id and date.

    A date with a yearly filing takes that filing's amounts, even where one is missing. An amount
    that lacks any of its parts is null, never a sum of the others. Only each filing's latest
    version counts. Lines are reduced to one row per company and date before anything is joined.
    """
    quarterly = cumulative_amounts(quarterly_raw, {CURRENT_PERIOD: "now", PRIOR_PERIOD: "before"}, 3 * F.quarter("dt_refer"))
    yearly = cumulative_amounts(yearly_raw, {CURRENT_PERIOD: "year"}, F.lit(12))
    filed = side_by_side(KEY, quarterly, yearly).filter("now_filed OR year_filed")
    base = yearly.select(
        "id_cnpj", F.col("dt_refer").alias("dt_base"), *[F.col(f"year_{a}").alias(f"base_{a}") for _, a in TRAILING_CHART]
    )
    year_end = F.make_date(F.year("dt_refer") - 1, F.lit(12), F.lit(31))
    both = filed.withColumn("dt_base", year_end).join(base, ["id_cnpj", "dt_base"], "left")

    def amount(account: str) -> Column:
        pieced = F.col(f"now_{account}") + F.col(f"base_{account}") - F.col(f"before_{account}")
        return F.when(F.col("year_filed"), F.col(f"year_{account}")).otherwise(pieced).cast("decimal(38,2)")

    return both.select(*KEY, *[amount(a).alias(f"amt_tot_{a}_12m") for _, a in TRAILING_CHART])


def _lines_sql(table: str) -> str:
    return f"""
  SELECT CNPJ_CIA AS id_cnpj, CAST(try_strptime(DT_REFER, '%Y-%m-%d') AS DATE) AS d, ORDEM_EXERC AS flag, CD_CONTA AS code,
         CAST(try_strptime(DT_INI_EXERC, '%Y-%m-%d') AS DATE) AS s, CAST(try_strptime(DT_FIM_EXERC, '%Y-%m-%d') AS DATE) AS e,
         round((year(e) - year(s)) * 12 + month(e) - month(s) + CASE
           WHEN day(e) = day(s) OR (e = last_day(e) AND s = last_day(s)) THEN 0 ELSE (day(e) - day(s)) / 31.0 END) AS months,
         CAST(CASE WHEN ESCALA_MOEDA = 'MIL' THEN VL_CONTA * 1000 ELSE VL_CONTA END AS DECIMAL(38,2)) AS v
  FROM {table}
  WHERE CD_CONTA IN ('3.01', '3.03', '3.05', '3.11')
    AND (CNPJ_CIA, DT_REFER, VERSAO) IN (SELECT (CNPJ_CIA, DT_REFER, max(VERSAO)) FROM {table} GROUP BY CNPJ_CIA, DT_REFER)"""


def _amounts_sql(code: str, name: str) -> str:
    part = lambda alias: f"(SELECT max(v) FROM {alias} WHERE {alias}.id_cnpj = k.id_cnpj AND {alias}.d = {{}} AND code = '{code}')"
    pieced = f"{part('c').format('k.d')} + {part('y').format('make_date(year(k.d) - 1, 12, 31)')} - {part('p').format('k.d')}"
    return f"CAST(CASE WHEN k.yearly THEN {part('y').format('k.d')} ELSE {pieced} END AS DECIMAL(38,2)) AS amt_tot_{name}_12m"


LAST_TWELVE_MONTHS_INCOME_SQL = f"""
WITH q AS ({_lines_sql("itr_dre")}),
c AS (SELECT * FROM q WHERE flag = 'ÚLTIMO' AND months = 3 * quarter(d)),
p AS (SELECT * FROM q WHERE flag = 'PENÚLTIMO' AND months = 3 * quarter(d)),
y AS (SELECT * FROM ({_lines_sql("dfp_dre")}) WHERE flag = 'ÚLTIMO' AND months = 12 AND d IS NOT NULL),
k AS (SELECT id_cnpj, d, bool_or(yearly) AS yearly
      FROM (SELECT id_cnpj, d, FALSE AS yearly FROM c UNION ALL SELECT id_cnpj, d, TRUE FROM y) GROUP BY id_cnpj, d)
SELECT k.id_cnpj, k.d AS dt_refer, {", ".join(_amounts_sql(code, name) for code, name in TRAILING_CHART)}
FROM k
"""
