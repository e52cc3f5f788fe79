"""Income figures that a later filing quotes differently from what was filed.

Every filing states each period next to the same period one year earlier. When a company corrects its
accounts without filing again, the correction shows only there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import CURRENT_PERIOD, PRIOR_PERIOD, parse_date, scale_amount
from ledgerlake.operators.relational import keep_accounts
from ledgerlake.plans.specs import INCOME
from ledgerlake.plans.statements import keep_latest_version


def restated_comparatives(raw: DataFrame) -> DataFrame:
    """One row per tax id, period and income account whose amount as filed (``amt_filed``) differs
    from the one that the filing a year later quotes (``amt_quoted``).

    Both are the largest amount over the latest versions of the filings; periods of any length
    count. An amount that only one side states is no difference. Both sides come out of one
    aggregate, so lines are shuffled once, after each task has reduced its own.
    """
    lines = keep_accounts(raw, INCOME.chart).filter(F.col("ORDEM_EXERC").isin(CURRENT_PERIOD, PRIOR_PERIOD))
    amount = scale_amount("VL_CONTA", "ESCALA_MOEDA").cast("decimal(18,2)")
    as_stated = lambda flag, name: F.max(F.when(F.col("ORDEM_EXERC") == flag, amount)).alias(name)
    periods = keep_latest_version(lines, raw).groupBy(
        F.col("CNPJ_CIA").alias("id_cnpj"), parse_date("DT_INI_EXERC").alias("dt_ini_exerc"),
        parse_date("DT_FIM_EXERC").alias("dt_fim_exerc"), "CD_CONTA",
    )
    both = periods.agg(as_stated(CURRENT_PERIOD, "amt_filed"), as_stated(PRIOR_PERIOD, "amt_quoted"))
    names = F.create_map(*[F.lit(x) for account in INCOME.chart for x in account])
    return both.filter("dt_ini_exerc IS NOT NULL AND dt_fim_exerc IS NOT NULL AND amt_filed <> amt_quoted").select(
        "id_cnpj", "dt_ini_exerc", "dt_fim_exerc", names[F.col("CD_CONTA")].alias("account"), "amt_filed", "amt_quoted"
    )


RESTATED_COMPARATIVES_SQL = f"""
WITH l AS (
  SELECT CNPJ_CIA AS id_cnpj, CAST(try_strptime(DT_INI_EXERC, '%Y-%m-%d') AS DATE) AS dt_ini_exerc,
         CAST(try_strptime(DT_FIM_EXERC, '%Y-%m-%d') AS DATE) AS dt_fim_exerc, ORDEM_EXERC AS flag,
         CASE CD_CONTA {" ".join(f"WHEN '{code}' THEN '{name}'" for code, name in INCOME.chart)} END AS account,
         CAST(CASE WHEN ESCALA_MOEDA = 'MIL' THEN VL_CONTA * 1000 ELSE VL_CONTA END AS DECIMAL(18,2)) AS v
  FROM itr_dre
  WHERE (CNPJ_CIA, DT_REFER, VERSAO) IN (SELECT (CNPJ_CIA, DT_REFER, max(VERSAO)) FROM itr_dre GROUP BY CNPJ_CIA, DT_REFER)
),
filed AS (SELECT id_cnpj, dt_ini_exerc, dt_fim_exerc, account, max(v) AS amt_filed FROM l WHERE flag = 'ÚLTIMO' GROUP BY ALL),
quoted AS (SELECT id_cnpj, dt_ini_exerc, dt_fim_exerc, account, max(v) AS amt_quoted FROM l WHERE flag = 'PENÚLTIMO' GROUP BY ALL)
SELECT * FROM filed JOIN quoted USING (id_cnpj, dt_ini_exerc, dt_fim_exerc, account) WHERE amt_filed <> amt_quoted
"""
