"""Wide statements: account-level filing lines reshaped into one row per company and period.

The plan for every statement is the same: filter on the raw columns (so Parquet pushes the
order flag and account codes down to the scan), parse dates, scale amounts, and pivot with one
hash aggregate. Only the spec differs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    month_start_date,
    parse_date,
    period_months,
    quarter_index_date,
    scale_amount,
)
from ledgerlake.operators.pivot import pivot_accounts
from ledgerlake.operators.relational import current_period_only, keep_accounts
from ledgerlake.plans.specs import (
    ASSETS,
    CASH_FLOW,
    INCOME,
    LIABILITIES,
    NINE_MONTHS_INCOME,
    YEARLY_INCOME,
    StatementSpec,
)

COMPANY_KEYS = ["id_cvm", "id_cnpj", "txt_company_name"]
PERIOD_KEYS = ["dt_refer", "dt_ini_exerc", "dt_fim_exerc"]


def latest_versions(raw: DataFrame) -> DataFrame:
    """Highest ``VERSAO`` of every filing (company tax id and reference date), over all its lines.

    A partial aggregate: each task reduces its rows to one per filing before the shuffle.
    """
    return raw.groupBy("CNPJ_CIA", "DT_REFER").agg(F.max("VERSAO").alias("VERSAO"))


def keep_latest_version(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Lines of each filing's latest version only, so amounts never mix versions.

    A task looks its lines up in a hash table of its filings, which are far fewer, instead of sorting
    the lines."""
    return lines.join(latest_versions(raw).hint("shuffle_hash"), ["CNPJ_CIA", "DT_REFER", "VERSAO"], "left_semi")


def statement_lines(raw: DataFrame, spec: StatementSpec, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Current-period lines (``ORDEM_EXERC`` exactly ``ÚLTIMO``) of the chart's accounts with
    parsed dates and amounts scaled to units; statements with a period rule keep only periods
    of the right length. Stateless, so it serves batch and streaming plans alike."""
    lines = keep_accounts(current_period_only(raw), spec.chart)
    lines = lines.select(
        F.col("CD_CVM").alias("id_cvm"),
        F.col("CNPJ_CIA").alias("id_cnpj"),
        F.col("DENOM_CIA").alias("txt_company_name"),
        parse_date("DT_REFER").alias("dt_refer"),
        *(
            [parse_date("DT_INI_EXERC").alias("dt_ini_exerc"), parse_date("DT_FIM_EXERC").alias("dt_fim_exerc")]
            if spec.period_keys
            else []
        ),
        F.col("CD_CONTA").alias("cd_conta"),
        scale_amount("VL_CONTA", "ESCALA_MOEDA").alias("vl_conta"),
        *extra_keys,
    )
    if spec.period is not None:
        months = period_months("dt_ini_exerc", "dt_fim_exerc")
        if spec.period == "ytd":
            lines = lines.filter(months == F.quarter("dt_refer") * 3)
        else:
            _, n = spec.period
            lines = lines.filter(months == F.lit(n))
    if not spec.period_keys:
        lines = lines.withColumn("dt_data", period_date(spec))
    return lines


def period_date(spec: StatementSpec) -> Column:
    """The date that orders a statement's rows, by the spec's rule."""
    rules = {"quarter_index": quarter_index_date, "month_start": month_start_date, "reference_date": F.col}
    return rules[spec.dt_data]("dt_refer")


def statement_keys(spec: StatementSpec, extra_keys: tuple[str, ...] = ()) -> list[str]:
    """The row key of a wide statement."""
    return COMPANY_KEYS + (PERIOD_KEYS if spec.period_keys else ["dt_data"]) + list(extra_keys)


def finish_statement(
    wide: DataFrame, spec: StatementSpec, extra_keys: tuple[str, ...] = (), fill: int | None = 0
) -> DataFrame:
    """Final columns of a pivoted statement: period columns derived from the key, absent
    accounts as ``fill`` (0; ``None`` keeps them null), amounts rounded half up to cents."""

    def amount(a: str) -> Column:
        c = F.col(a) if fill is None else F.coalesce(F.col(a), F.lit(fill))
        return c.cast("decimal(18,2)").alias(a)

    amounts = [amount(a) for a in spec.amounts]
    if spec.period_keys:
        return wide.select(
            *COMPANY_KEYS,
            "dt_refer",
            period_date(spec).alias("dt_data"),
            "dt_fim_exerc",
            "dt_ini_exerc",
            F.year("dt_refer").alias("dt_year"),
            F.quarter("dt_refer").alias("dt_quarter"),
            *amounts,
            *extra_keys,
        )
    return wide.select(
        *COMPANY_KEYS,
        "dt_data",
        F.year("dt_data").alias("dt_year"),
        F.quarter("dt_data").alias("dt_quarter"),
        *amounts,
        *extra_keys,
    )


def build_statement(
    raw: DataFrame,
    spec: StatementSpec,
    resolve: str = "max",
    extra_keys: tuple[str, ...] = (),
    fill: int | None = 0,
) -> DataFrame:
    """Wide table of one statement from its raw filing lines.

    Each cell is the largest amount of its code among the row's lines, 0 when there is none.
    ``resolve="max"`` takes the largest amount over all filing versions; ``"latest_version"``
    first keeps only lines of each filing's highest version. ``extra_keys`` are raw columns
    added to the row key and kept as the last columns (for example the file year). ``fill``
    is the value of an account the row's lines lack; ``None`` keeps it null, so a missing
    account is not mistaken for a reported zero.
    """
    if resolve == "latest_version":
        raw = keep_latest_version(raw, raw)
    elif resolve != "max":
        raise ValueError(f"unknown resolve rule {resolve!r}; expected 'max' or 'latest_version'")
    lines = statement_lines(raw, spec, extra_keys)
    wide = pivot_accounts(lines, statement_keys(spec, extra_keys), spec.chart, fill=None)
    return finish_statement(wide, spec, extra_keys, fill)


def income_statement(raw: DataFrame, resolve: str = "max") -> DataFrame:
    """Quarterly income statement: one row per company filing and three-month period, eight
    amounts (revenue, cost of sales, gross profit, operating items, EBIT, financial result,
    pre-tax profit, net profit)."""
    return build_statement(raw, INCOME, resolve)


def income_statement_latest_version(raw: DataFrame) -> DataFrame:
    """The income statement built from each filing's latest version only, so downward
    restatements count."""
    return build_statement(raw, INCOME, "latest_version")


def balance_assets(raw: DataFrame, resolve: str = "max") -> DataFrame:
    """Assets: one row per company and month with total, current, cash, inventories, non-current."""
    return build_statement(raw, ASSETS, resolve)


def balance_liabilities(raw: DataFrame, resolve: str = "max") -> DataFrame:
    """Liabilities and equity: one row per company and month with five amounts."""
    return build_statement(raw, LIABILITIES, resolve)


def yearly_income_statement(raw: DataFrame, resolve: str = "max") -> DataFrame:
    """Income statement of the yearly filings: twelve-month periods, month-start period date."""
    return build_statement(raw, YEARLY_INCOME, resolve)


def cash_flow_statement(raw: DataFrame, spec: StatementSpec = CASH_FLOW, resolve: str = "max") -> DataFrame:
    """Cash-flow statement from year-to-date periods with a caller-supplied chart."""
    return build_statement(raw, spec, resolve)


def side_by_side(keys: list[str], *tables: DataFrame) -> DataFrame:
    """Match tables that each have one row per ``keys`` (null equals null) and different other
    columns, keeping every key. One aggregate over their union does it, so there is one shuffle."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in stacked.columns if c not in keys])


def yearly_balance_sheets(assets_raw: DataFrame, liabilities_raw: DataFrame) -> DataFrame:
    """Year-end balance sheets from the yearly filings: assets, liabilities and equity in one row
    per company and year-end. A statement that a company didn't file leaves its amounts null."""
    keys = [*COMPANY_KEYS, "dt_data", "dt_year", "dt_quarter"]
    return side_by_side(keys, balance_assets(assets_raw), balance_liabilities(liabilities_raw))


def parent_company_statements(group_raw: DataFrame, parent_raw: DataFrame) -> DataFrame:
    """Quarterly income of each group next to that of its parent company alone, one row per tax id
    and period whatever names the company filed under. The amounts of a side without a filing are
    null; accounts that a filing lacks are 0."""
    keys = ["id_cnpj", "dt_refer", "dt_ini_exerc", "dt_fim_exerc"]

    def income(raw: DataFrame, side: str) -> DataFrame:
        wide = pivot_accounts(statement_lines(raw, INCOME), keys, INCOME.chart, fill=None)
        amounts = [F.coalesce(a, F.lit(0)).cast("decimal(18,2)").alias(a.replace("amt_", f"amt_{side}_")) for a in INCOME.amounts]
        return wide.select(*keys, *amounts)

    both = side_by_side(keys, income(group_raw, "group"), income(parent_raw, "parent"))
    pairs = [a.replace("amt_", f"amt_{side}_") for a in INCOME.amounts for side in ("group", "parent")]
    return both.select(*keys, *pairs)


def fourth_quarter_income(quarterly_raw: DataFrame, yearly_raw: DataFrame) -> DataFrame:
    """Fourth-quarter income per company and year, which no quarterly filing reports: the
    yearly filing's twelve-month amounts minus the third-quarter filing's nine-month
    year-to-date amounts, for each of the eight income accounts.

    Each side is first reduced to one row per tax id and fiscal year (the year the period
    ends; the largest amount over names and filings), then the two are joined on that key,
    so a company needs both filings of a year to get a row. An account that either side lacks
    is null, since its difference isn't known. Both sides are aggregates on the
    same key, so the join adds no shuffle of raw lines.
    """
    key = ["id_cnpj", "dt_year"]

    def per_year(wide: DataFrame, tag: str) -> DataFrame:
        return (
            wide.filter(F.col("dt_fim_exerc").isNotNull())
            .withColumn("dt_year", F.year("dt_fim_exerc"))
            .groupBy(*key)
            .agg(*[F.max(a).alias(f"{tag}_{a}") for a in INCOME.amounts])
        )

    year = per_year(build_statement(yearly_raw, YEARLY_INCOME, fill=None), "y")
    nine = per_year(build_statement(quarterly_raw, NINE_MONTHS_INCOME, fill=None), "n")
    return year.join(nine, key).select(
        *key,
        F.lit(4).alias("dt_quarter"),
        *[(F.col(f"y_{a}") - F.col(f"n_{a}")).alias(a) for a in INCOME.amounts],
    )


def balance_sheet_identity(assets: DataFrame, liabilities: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Check of the accounting identity per company and quarter: total assets against total
    liabilities and equity, their difference, and ``balanced`` when it is within
    ``tolerance`` in absolute value. Each side is first reduced to one row per tax id, year and
    quarter (the largest total), and only keys present on both sides are compared. With a total
    missing (null, not 0), the difference and ``balanced`` are null."""
    key = ["id_cnpj", "dt_year", "dt_quarter"]

    def per_quarter(df: DataFrame, column: str) -> DataFrame:
        return (
            df.filter(F.col("dt_year").isNotNull() & F.col("dt_quarter").isNotNull())
            .groupBy(*key)
            .agg(F.max(column).alias(column))
        )

    joined = per_quarter(assets, "amt_total_assets").join(per_quarter(liabilities, "amt_liabilities_and_equity"), key)
    diff = F.col("amt_total_assets") - F.col("amt_liabilities_and_equity")
    return joined.select(
        *key,
        "amt_total_assets",
        "amt_liabilities_and_equity",
        diff.alias("amt_difference"),
        (F.abs(diff) <= F.lit(tolerance).cast("decimal(18,2)")).alias("balanced"),
    )


PANEL_AMOUNTS = {
    "income": ["amt_sales_revenue", "amt_gross_profit", "amt_net_profit"],
    "assets": ["amt_total_assets", "amt_cash"],
    "liabilities": ["amt_liabilities_and_equity", "amt_equity"],
}


def statement_panel(income: DataFrame, assets: DataFrame, liabilities: DataFrame) -> DataFrame:
    """One row per company, year and quarter with key income, asset and liability amounts.

    Statements are related by year and quarter, never by their period dates (the income index
    date and the balance-sheet month differ). The three inputs are stacked and reduced by a
    single aggregate, so the plan has one exchange on the panel key instead of a chain of full
    outer joins that would each re-shuffle; a statement missing a key leaves nulls.
    """
    key = ["id_cnpj", "dt_year", "dt_quarter"]
    all_amounts = [a for amounts in PANEL_AMOUNTS.values() for a in amounts]
    parts = []
    for df, own in ((income, PANEL_AMOUNTS["income"]), (assets, PANEL_AMOUNTS["assets"]),
                    (liabilities, PANEL_AMOUNTS["liabilities"])):
        parts.append(
            df.filter(F.col("dt_year").isNotNull() & F.col("dt_quarter").isNotNull()).select(
                *key,
                *[(F.col(a) if a in own else F.lit(None).cast("decimal(18,2)")).alias(a) for a in all_amounts],
            )
        )
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy(*key).agg(*[F.max(a).alias(a) for a in all_amounts])


def _sql_months(start: str, end: str) -> str:
    return (
        f"((year({end}) - year({start})) * 12 + month({end}) - month({start}) + "
        f"CASE WHEN day({end}) = day({start}) OR ({end} = last_day({end}) AND {start} = last_day({start})) "
        f"THEN 0 ELSE (day({end}) - day({start})) / 31.0 END)"
    )


def statement_sql(table: str, spec: StatementSpec, latest_version: bool = False, absent: str = "0") -> str:
    """DuckDB text of a wide statement over a view named ``table``, used to check the Spark plan.
    ``absent`` is the value of an account without lines."""
    codes = ", ".join(f"'{c}'" for c, _ in spec.chart)
    cells = ",\n       ".join(
        f"CAST(coalesce(max(CASE WHEN code = '{c}' THEN v END), {absent}) AS DECIMAL(18,2)) AS {n}" for c, n in spec.chart
    )
    latest = (
        f" AND VERSAO = (SELECT max(t.VERSAO) FROM {table} t"
        f" WHERE t.CNPJ_CIA = {table}.CNPJ_CIA AND t.DT_REFER = {table}.DT_REFER)"
        if latest_version
        else ""
    )
    months = _sql_months("s", "e")
    if spec.period is None:
        period = "TRUE"
    elif spec.period == "ytd":
        period = f"round({months}) = quarter(r) * 3"
    else:
        period = f"round({months}) = {spec.period[1]}"
    if spec.period_keys:
        dt_data = "make_date(year(r), quarter(r), 1)" if spec.dt_data == "quarter_index" else "date_trunc('month', r)"
        return f"""
WITH l AS (
  SELECT CD_CVM, CNPJ_CIA, DENOM_CIA, CD_CONTA AS code,
         CAST(try_strptime(DT_REFER, '%Y-%m-%d') AS DATE) AS r,
         CAST(try_strptime(DT_INI_EXERC, '%Y-%m-%d') AS DATE) AS s,
         CAST(try_strptime(DT_FIM_EXERC, '%Y-%m-%d') AS DATE) AS e,
         CASE WHEN ESCALA_MOEDA = 'MIL' THEN VL_CONTA * 1000 ELSE VL_CONTA END AS v
  FROM {table}
  WHERE ORDEM_EXERC = 'ÚLTIMO' AND CD_CONTA IN ({codes}){latest}
)
SELECT CD_CVM AS id_cvm, CNPJ_CIA AS id_cnpj, DENOM_CIA AS txt_company_name, r AS dt_refer,
       CAST({dt_data} AS DATE) AS dt_data, e AS dt_fim_exerc, s AS dt_ini_exerc,
       CAST(year(r) AS INT) AS dt_year, CAST(quarter(r) AS INT) AS dt_quarter,
       {cells}
FROM l
WHERE {period}
GROUP BY CD_CVM, CNPJ_CIA, DENOM_CIA, r, s, e
"""
    return f"""
WITH l AS (
  SELECT CD_CVM, CNPJ_CIA, DENOM_CIA, CD_CONTA AS code,
         CAST(date_trunc('month', CAST(try_strptime(DT_REFER, '%Y-%m-%d') AS DATE)) AS DATE) AS d,
         CASE WHEN ESCALA_MOEDA = 'MIL' THEN VL_CONTA * 1000 ELSE VL_CONTA END AS v
  FROM {table}
  WHERE ORDEM_EXERC = 'ÚLTIMO' AND CD_CONTA IN ({codes}){latest}
)
SELECT CD_CVM AS id_cvm, CNPJ_CIA AS id_cnpj, DENOM_CIA AS txt_company_name, d AS dt_data,
       CAST(year(d) AS INT) AS dt_year, CAST(quarter(d) AS INT) AS dt_quarter,
       {cells}
FROM l
GROUP BY CD_CVM, CNPJ_CIA, DENOM_CIA, d
"""


INCOME_STATEMENT_SQL = statement_sql("itr_dre", INCOME)
INCOME_STATEMENT_LATEST_VERSION_SQL = statement_sql("itr_dre", INCOME, latest_version=True)
BALANCE_ASSETS_SQL = statement_sql("itr_bpa", ASSETS)
BALANCE_LIABILITIES_SQL = statement_sql("itr_bpp", LIABILITIES)
YEARLY_INCOME_STATEMENT_SQL = statement_sql("dfp_dre", YEARLY_INCOME)
CASH_FLOW_STATEMENT_SQL = statement_sql("itr_dfc_mi", CASH_FLOW)

STATEMENT_PANEL_SQL = f"""
WITH i AS ({INCOME_STATEMENT_SQL}), a AS ({BALANCE_ASSETS_SQL}), b AS ({BALANCE_LIABILITIES_SQL}),
s AS (
  SELECT id_cnpj, dt_year, dt_quarter, amt_sales_revenue, amt_gross_profit, amt_net_profit,
         NULL::DECIMAL(18,2) AS amt_total_assets, NULL::DECIMAL(18,2) AS amt_cash,
         NULL::DECIMAL(18,2) AS amt_liabilities_and_equity, NULL::DECIMAL(18,2) AS amt_equity FROM i
  UNION ALL
  SELECT id_cnpj, dt_year, dt_quarter, NULL, NULL, NULL, amt_total_assets, amt_cash, NULL, NULL FROM a
  UNION ALL
  SELECT id_cnpj, dt_year, dt_quarter, NULL, NULL, NULL, NULL, NULL, amt_liabilities_and_equity, amt_equity FROM b
)
SELECT id_cnpj, dt_year, dt_quarter, max(amt_sales_revenue) AS amt_sales_revenue,
       max(amt_gross_profit) AS amt_gross_profit, max(amt_net_profit) AS amt_net_profit,
       max(amt_total_assets) AS amt_total_assets, max(amt_cash) AS amt_cash,
       max(amt_liabilities_and_equity) AS amt_liabilities_and_equity, max(amt_equity) AS amt_equity
FROM s WHERE dt_year IS NOT NULL AND dt_quarter IS NOT NULL
GROUP BY 1, 2, 3
"""


def _fourth_quarter_sql() -> str:
    def per_year(sql: str, tag: str) -> str:
        cols = ", ".join(f"max({a}) AS {tag}_{a}" for a in INCOME.amounts)
        return (
            f"SELECT id_cnpj, CAST(year(dt_fim_exerc) AS INT) AS dt_year, {cols} FROM ({sql}) "
            f"WHERE dt_fim_exerc IS NOT NULL GROUP BY 1, 2"
        )

    diffs = ", ".join(f"y_{a} - n_{a} AS {a}" for a in INCOME.amounts)
    return (
        f"WITH y AS ({per_year(statement_sql('dfp_dre', YEARLY_INCOME, absent='NULL'), 'y')}), "
        f"n AS ({per_year(statement_sql('itr_dre', NINE_MONTHS_INCOME, absent='NULL'), 'n')}) "
        f"SELECT id_cnpj, dt_year, 4 AS dt_quarter, {diffs} FROM y JOIN n USING (id_cnpj, dt_year)"
    )


def _full_join(left: str, right: str, keys: list[str], amounts: list[str]) -> str:
    """Text of a full join of two queries on ``keys``, where null equals null."""
    match = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    columns = ", ".join([*[f"coalesce(a.{k}, b.{k}) AS {k}" for k in keys], *amounts])
    return f"SELECT {columns} FROM ({left}) a FULL JOIN ({right}) b ON {match}"


def _parent_company_sql() -> str:
    keys = ["id_cnpj", "dt_refer", "dt_ini_exerc", "dt_fim_exerc"]

    def per_tax_id(table: str) -> str:
        cells = ", ".join(f"coalesce(max({a}), 0) AS {a}" for a in INCOME.amounts)
        return f"SELECT {', '.join(keys)}, {cells} FROM ({statement_sql(table, INCOME, absent='NULL')}) GROUP BY ALL"

    amounts = [
        f"{side}.{a} AS {a.replace('amt_', f'amt_{name}_')}" for a in INCOME.amounts for side, name in (("a", "group"), ("b", "parent"))
    ]
    return _full_join(per_tax_id("itr_dre"), per_tax_id("itr_dre_ind"), keys, amounts)


YEARLY_BALANCE_SHEETS_SQL = _full_join(
    statement_sql("dfp_bpa", ASSETS), statement_sql("dfp_bpp", LIABILITIES),
    [*COMPANY_KEYS, "dt_data", "dt_year", "dt_quarter"], [*ASSETS.amounts, *LIABILITIES.amounts],
)
PARENT_COMPANY_STATEMENTS_SQL = _parent_company_sql()
FOURTH_QUARTER_INCOME_SQL = _fourth_quarter_sql()

BALANCE_SHEET_IDENTITY_SQL = f"""
WITH a AS (SELECT id_cnpj, dt_year, dt_quarter, max(amt_total_assets) AS amt_total_assets
           FROM ({statement_sql('itr_bpa', ASSETS, absent='NULL')})
           WHERE dt_year IS NOT NULL AND dt_quarter IS NOT NULL GROUP BY 1, 2, 3),
     l AS (SELECT id_cnpj, dt_year, dt_quarter, max(amt_liabilities_and_equity) AS amt_liabilities_and_equity
           FROM ({statement_sql('itr_bpp', LIABILITIES, absent='NULL')})
           WHERE dt_year IS NOT NULL AND dt_quarter IS NOT NULL GROUP BY 1, 2, 3)
SELECT id_cnpj, dt_year, dt_quarter, amt_total_assets, amt_liabilities_and_equity,
       amt_total_assets - amt_liabilities_and_equity AS amt_difference,
       abs(amt_total_assets - amt_liabilities_and_equity) <= 1.00 AS balanced
FROM a JOIN l USING (id_cnpj, dt_year, dt_quarter)
"""
