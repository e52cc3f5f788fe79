"""Gross-profit features: lags, sector sums, growth rates and control-type flags per company row.

Partitioning: the registry join and the lag window both need the rows of a company together, so
Spark shuffles the income rows once on ``id_cnpj`` and reuses that partitioning for the window.
A company's window holds its wide rows only (a few per quarter of its filing history), never
its raw lines. Sector sums are an aggregate with map-side partial sums, joined back on the
sector; adaptive execution broadcasts that small result after measuring it and otherwise keeps
a sort-merge join whose skewed sector partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import pct_change
from ledgerlake.plans.registry import flag_columns

TARGET = "amt_gross_profit"
LAGS = (1, 3, 12)
MISSING_SECTOR = "missing_value"
# Order of a company's rows for lags: period date first, then the remaining key columns.
ROW_ORDER = ("dt_data", "dt_refer", "dt_ini_exerc", "dt_fim_exerc", "id_cvm", "txt_company_name")

SECTOR_SUM = "amt_sector_gross_profit"
FEATURE_COLUMNS = (
    *(f"{TARGET}_lag_{n}" for n in LAGS),
    SECTOR_SUM,
    *(f"{SECTOR_SUM}_lag_{n}" for n in LAGS),
    *(f"pct_growth_lag_{n}" for n in LAGS),
    *(f"pct_sector_growth_lag_{n}" for n in LAGS),
    "is_estatal",
    "is_estatal_holding",
    "is_estrangeiro",
    "is_estrangeiro_holding",
    "is_privado",
    "is_privado_holding",
)


def company_window() -> Window:
    return Window.partitionBy("id_cnpj").orderBy(*[F.col(c).asc_nulls_first() for c in ROW_ORDER])


def add_lags(df: DataFrame, column: str, offsets=LAGS, window: Window | None = None) -> DataFrame:
    """The value ``n`` rows earlier in each company's row order; null before that.

    Lags count rows, not quarters, so a skipped quarter shifts them. All offsets share one
    window specification, which Spark evaluates in a single Window operator.
    """
    w = window or company_window()
    return df.select("*", *[F.lag(column, n).over(w).alias(f"{column}_lag_{n}") for n in offsets])


def enrich_income(income: DataFrame, registry: DataFrame) -> DataFrame:
    """Income rows with sector and control type by exact tax id; an unregistered company or a
    null sector gets the sector ``missing_value``."""
    rows = income.select(*ROW_ORDER, "id_cnpj", "dt_year", "dt_quarter", TARGET)
    joined = rows.join(registry.select("id_cnpj", "cat_sector", "cat_control"), "id_cnpj", "left")
    return joined.withColumn("cat_sector", F.coalesce("cat_sector", F.lit(MISSING_SECTOR)))


def lagged_targets(income: DataFrame, registry: DataFrame) -> DataFrame:
    """Enriched income rows with the target's lags 1, 3 and 12, before any null becomes 0."""
    return add_lags(enrich_income(income, registry), TARGET)


def _sector_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [TARGET, *(f"{TARGET}_lag_{n}" for n in LAGS)]
    names = [SECTOR_SUM, *(f"{SECTOR_SUM}_lag_{n}" for n in LAGS)]
    return df.groupBy(*keys).agg(*[F.sum(c).cast("decimal(38,2)").alias(n) for c, n in zip(cols, names)])


def sector_totals(lagged: DataFrame, by_period: bool = False) -> DataFrame:
    """Sums of the target and its lags per sector, over all dates or per year and quarter;
    nulls are skipped and an all-null sum stays null."""
    keys = ["cat_sector", "dt_year", "dt_quarter"] if by_period else ["cat_sector"]
    return _sector_sums(lagged, keys)


def profit_features(income: DataFrame, registry: DataFrame) -> DataFrame:
    """The gross-profit feature table: one row per income row with the target, three lags,
    four sector sums over all dates, three company and three sector growth rates and six
    control-type flags. Every null amount, sum or rate finally becomes 0.

    This descriptive table uses the whole history (sector sums include later periods, and the
    growth rates contain the target); ``profit_features_forecast`` is the leak-free variant.
    """
    lagged = lagged_targets(income, registry)
    with_sector = lagged.join(sector_totals(lagged), "cat_sector", "left")
    rates = [pct_change(TARGET, f"{TARGET}_lag_{n}").alias(f"pct_growth_lag_{n}") for n in LAGS] + [
        pct_change(SECTOR_SUM, f"{SECTOR_SUM}_lag_{n}").alias(f"pct_sector_growth_lag_{n}") for n in LAGS
    ]
    out = with_sector.select(
        "id_cnpj",
        "dt_data",
        TARGET,
        *(f"{TARGET}_lag_{n}" for n in LAGS),
        SECTOR_SUM,
        *(f"{SECTOR_SUM}_lag_{n}" for n in LAGS),
        *rates,
        *flag_columns(),
    )
    return _zero_nulls(out)


KEY_COLUMNS = ("id_cnpj", "dt_data", "dt_year", "dt_quarter")


def _zero_nulls(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.col(c) if c in KEY_COLUMNS else F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)
            for c, t in df.dtypes
        ]
    )


def sector_totals_by_period(income: DataFrame, registry: DataFrame) -> DataFrame:
    """Sector sums of the target and its lags per year and quarter (null periods group together)."""
    return sector_totals(lagged_targets(income, registry), by_period=True)


def sector_quarter_growth(totals_by_period: DataFrame) -> DataFrame:
    """Quarter-over-quarter growth of each sector's total gross profit.

    The previous row is the sector's previous period present, even across gaps. The window is
    over already aggregated sector periods, so even a sector holding most companies contributes
    one row per quarter.
    """
    rows = totals_by_period.filter(F.col("dt_year").isNotNull() & F.col("dt_quarter").isNotNull())
    w = Window.partitionBy("cat_sector").orderBy("dt_year", "dt_quarter")
    return rows.select(
        "cat_sector",
        "dt_year",
        "dt_quarter",
        SECTOR_SUM,
        pct_change(SECTOR_SUM, F.lag(SECTOR_SUM, 1).over(w)).alias("pct_sector_growth"),
    )


GROWTH_METRICS = ("amt_sales_revenue", "amt_gross_profit", "amt_ebit", "amt_net_profit")


def company_growth_rates(income: DataFrame) -> DataFrame:
    """Growth of revenue, gross profit, EBIT and net profit over each company's previous row."""
    w = company_window()
    return income.select(
        "id_cvm",
        "id_cnpj",
        "txt_company_name",
        "dt_refer",
        "dt_ini_exerc",
        "dt_fim_exerc",
        *[
            pct_change(m, F.lag(m, 1).over(w)).alias(f"pct_growth_{m[len('amt_'):]}")
            for m in GROWTH_METRICS
        ],
    )


def profit_features_forecast(income: DataFrame, registry: DataFrame) -> DataFrame:
    """Feature table for honest forecasting: every feature of a row uses only earlier periods.

    The target is first reduced to one value per company and period date (the largest), so
    two rows of the same quarter never see each other; a row without a period date gets no
    company features, since nothing is known to lie before it. Then, over each company's periods:
    lags 1, 3 and 12 (periods present, as in the descriptive table); growth rates of the last
    known value over the one 1, 3 and 12 periods before it. Sector features are the sector's
    total of the previous period present and that total 1, 3 and 12 sector periods earlier,
    with growth between them. Flags are static. Columns are those of ``profit_features``
    (so the model pipeline accepts either table) plus ``dt_year`` and ``dt_quarter`` for a
    date split. Every null becomes 0.
    """
    rows = enrich_income(income, registry)
    dated = rows.filter(F.col("dt_data").isNotNull())
    per_period = dated.groupBy("id_cnpj", "dt_data").agg(F.max(TARGET).alias("v"))
    wc = Window.partitionBy("id_cnpj").orderBy("dt_data")
    offsets = sorted({1, 2, *LAGS, *(n + 1 for n in LAGS)})
    company = per_period.select("id_cnpj", "dt_data", *[F.lag("v", n).over(wc).alias(f"c{n}") for n in offsets])

    sector_period = (
        rows.filter(F.col("dt_year").isNotNull() & F.col("dt_quarter").isNotNull())
        .groupBy("cat_sector", "dt_year", "dt_quarter")
        .agg(F.sum(TARGET).cast("decimal(38,2)").alias("total"))
    )
    ws = Window.partitionBy("cat_sector").orderBy("dt_year", "dt_quarter")
    sector = sector_period.select(
        "cat_sector", "dt_year", "dt_quarter", *[F.lag("total", n).over(ws).alias(f"s{n}") for n in offsets]
    )

    joined = rows.join(company, ["id_cnpj", "dt_data"], "left").join(
        sector, ["cat_sector", "dt_year", "dt_quarter"], "left"
    )

    def c(n: int) -> Column:
        return F.col(f"c{n}").cast("decimal(18,2)")

    def s(n: int) -> Column:
        return F.col(f"s{n}")

    out = joined.select(
        "id_cnpj",
        "dt_data",
        TARGET,
        *[c(n).alias(f"{TARGET}_lag_{n}") for n in LAGS],
        s(1).alias(SECTOR_SUM),
        *[s(n + 1).alias(f"{SECTOR_SUM}_lag_{n}") for n in LAGS],
        *[pct_change(c(1), c(n + 1)).alias(f"pct_growth_lag_{n}") for n in LAGS],
        *[pct_change(s(1), s(n + 1)).alias(f"pct_sector_growth_lag_{n}") for n in LAGS],
        *flag_columns(),
        "dt_year",
        "dt_quarter",
    )
    return _zero_nulls(out)


def sql_pct(now: str, before: str) -> str:
    """DuckDB text of ``pct_change``: exact half-up rounding in integer cents."""
    d = f"CAST(round(({now} - {before}) * 100) AS HUGEINT)"
    b = f"CAST(round({before} * 100) AS HUGEINT)"
    return (
        f"(sign({d}) * sign({b}) * ((abs({d}) * 20000 + abs({b})) // (2 * abs(nullif({b}, 0)))) / 100.0)"
    )


def _enriched_sql() -> str:
    from ledgerlake.plans.registry import CLEAN_REGISTRY_SQL
    from ledgerlake.plans.statements import INCOME_STATEMENT_SQL

    return f"""
inc AS ({INCOME_STATEMENT_SQL}),
reg AS ({CLEAN_REGISTRY_SQL}),
base AS (
  SELECT i.*, coalesce(r.cat_sector, 'missing_value') AS cat_sector, r.cat_control
  FROM inc i LEFT JOIN reg r ON i.id_cnpj = r.id_cnpj
)"""


def _features_base_sql() -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ROW_ORDER)
    return f"""{_enriched_sql()},
lagged AS (
  SELECT *, lag(amt_gross_profit, 1) OVER w AS l1, lag(amt_gross_profit, 3) OVER w AS l3,
         lag(amt_gross_profit, 12) OVER w AS l12
  FROM base WINDOW w AS (PARTITION BY id_cnpj ORDER BY {order})
)"""


def _profit_features_sql() -> str:
    from ledgerlake.plans.registry import CONTROL_TYPES, FLAG_COLUMNS

    flags = ",\n       ".join(
        f"CAST(coalesce(cat_control = '{c}', false) AS INT) AS {n}" for c, n in zip(CONTROL_TYPES, FLAG_COLUMNS)
    )
    g = ",\n       ".join(
        f"coalesce({sql_pct('amt_gross_profit', f'l{n}')}, 0) AS pct_growth_lag_{n}" for n in LAGS
    )
    sg = ",\n       ".join(
        f"coalesce({sql_pct('s0', f's{n}')}, 0) AS pct_sector_growth_lag_{n}" for n in LAGS
    )
    return f"""
WITH {_features_base_sql()},
sec AS (
  SELECT cat_sector, sum(amt_gross_profit) AS s0, sum(l1) AS s1, sum(l3) AS s3, sum(l12) AS s12
  FROM lagged GROUP BY 1
)
SELECT id_cnpj, dt_data, amt_gross_profit,
       coalesce(l1, 0) AS amt_gross_profit_lag_1, coalesce(l3, 0) AS amt_gross_profit_lag_3,
       coalesce(l12, 0) AS amt_gross_profit_lag_12,
       coalesce(s0, 0) AS amt_sector_gross_profit, coalesce(s1, 0) AS amt_sector_gross_profit_lag_1,
       coalesce(s3, 0) AS amt_sector_gross_profit_lag_3, coalesce(s12, 0) AS amt_sector_gross_profit_lag_12,
       {g},
       {sg},
       {flags}
FROM lagged LEFT JOIN sec USING (cat_sector)
"""


def _sector_totals_by_period_sql() -> str:
    return f"""
WITH {_features_base_sql()}
SELECT cat_sector, dt_year, dt_quarter,
       CAST(sum(amt_gross_profit) AS DECIMAL(38,2)) AS amt_sector_gross_profit,
       CAST(sum(l1) AS DECIMAL(38,2)) AS amt_sector_gross_profit_lag_1,
       CAST(sum(l3) AS DECIMAL(38,2)) AS amt_sector_gross_profit_lag_3,
       CAST(sum(l12) AS DECIMAL(38,2)) AS amt_sector_gross_profit_lag_12
FROM lagged GROUP BY 1, 2, 3
"""


def _company_growth_rates_sql() -> str:
    from ledgerlake.plans.statements import INCOME_STATEMENT_SQL

    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ROW_ORDER)
    rates = ",\n       ".join(
        f"{sql_pct(m, f'lag({m}) OVER w')} AS pct_growth_{m[len('amt_'):]}" for m in GROWTH_METRICS
    )
    return f"""
WITH inc AS ({INCOME_STATEMENT_SQL})
SELECT id_cvm, id_cnpj, txt_company_name, dt_refer, dt_ini_exerc, dt_fim_exerc,
       {rates}
FROM inc WINDOW w AS (PARTITION BY id_cnpj ORDER BY {order})
"""


def _sector_quarter_growth_sql() -> str:
    return f"""
WITH t AS ({_sector_totals_by_period_sql()})
SELECT cat_sector, dt_year, dt_quarter, amt_sector_gross_profit,
       {sql_pct('amt_sector_gross_profit', 'lag(amt_sector_gross_profit) OVER w')} AS pct_sector_growth
FROM t WHERE dt_year IS NOT NULL AND dt_quarter IS NOT NULL
WINDOW w AS (PARTITION BY cat_sector ORDER BY dt_year, dt_quarter)
"""


PROFIT_FEATURES_SQL = _profit_features_sql()
SECTOR_TOTALS_BY_PERIOD_SQL = _sector_totals_by_period_sql()
COMPANY_GROWTH_RATES_SQL = _company_growth_rates_sql()
SECTOR_QUARTER_GROWTH_SQL = _sector_quarter_growth_sql()


def _forecast_sql() -> str:
    from ledgerlake.plans.registry import CONTROL_TYPES, FLAG_COLUMNS

    offsets = sorted({1, 2, *LAGS, *(n + 1 for n in LAGS)})
    c_lags = ", ".join(f"lag(v, {n}) OVER (PARTITION BY id_cnpj ORDER BY dt_data) AS c{n}" for n in offsets)
    s_lags = ", ".join(
        f"lag(total, {n}) OVER (PARTITION BY cat_sector ORDER BY dt_year, dt_quarter) AS s{n}" for n in offsets
    )
    flags = ", ".join(
        f"CAST(coalesce(cat_control = '{c}', false) AS INT) AS {n}" for c, n in zip(CONTROL_TYPES, FLAG_COLUMNS)
    )
    cols = [f"coalesce(c{n}, 0) AS {TARGET}_lag_{n}" for n in LAGS]
    cols.append(f"coalesce(s1, 0) AS {SECTOR_SUM}")
    cols += [f"coalesce(s{n + 1}, 0) AS {SECTOR_SUM}_lag_{n}" for n in LAGS]
    cols += [f"coalesce({sql_pct('c1', f'c{n + 1}')}, 0) AS pct_growth_lag_{n}" for n in LAGS]
    cols += [f"coalesce({sql_pct('s1', f's{n + 1}')}, 0) AS pct_sector_growth_lag_{n}" for n in LAGS]
    body = ",\n       ".join(cols)
    return f"""
WITH {_enriched_sql()},
pp AS (SELECT id_cnpj, dt_data, max(amt_gross_profit) AS v FROM base WHERE dt_data IS NOT NULL GROUP BY 1, 2),
cl AS (SELECT id_cnpj, dt_data, {c_lags} FROM pp),
sp AS (SELECT cat_sector, dt_year, dt_quarter, CAST(sum(amt_gross_profit) AS DECIMAL(38,2)) AS total
       FROM base WHERE dt_year IS NOT NULL AND dt_quarter IS NOT NULL GROUP BY 1, 2, 3),
sl AS (SELECT cat_sector, dt_year, dt_quarter, {s_lags} FROM sp)
SELECT b.id_cnpj, b.dt_data, b.amt_gross_profit,
       {body},
       {flags},
       b.dt_year, b.dt_quarter
FROM base b
LEFT JOIN cl ON b.id_cnpj = cl.id_cnpj AND b.dt_data = cl.dt_data
LEFT JOIN sl ON b.cat_sector = sl.cat_sector AND b.dt_year = sl.dt_year AND b.dt_quarter = sl.dt_quarter
"""


PROFIT_FEATURES_FORECAST_SQL = _forecast_sql()
