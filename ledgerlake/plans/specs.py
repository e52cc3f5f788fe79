"""Statement specifications: the chart of accounts, period rule and date rule of each statement.

One generic transform (``plans.statements.build_statement``) reads a spec instead of keeping a
near-copy of the same plan per statement. Callers can build specs for statements that have no
built-in chart (the cash flow, parent-only files, yearly filings).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Income statement chart: dotted account code -> wide column, in column order.
INCOME_CHART = (
    ("3.01", "amt_sales_revenue"),
    ("3.02", "amt_cost_of_sales"),
    ("3.03", "amt_gross_profit"),
    ("3.04", "amt_operating_items"),
    ("3.05", "amt_ebit"),
    ("3.06", "amt_financial_result"),
    ("3.07", "amt_pretax_profit"),
    ("3.11", "amt_net_profit"),
)

# Balance sheet, assets.
ASSETS_CHART = (
    ("1", "amt_total_assets"),
    ("1.01", "amt_current_assets"),
    ("1.01.01", "amt_cash"),
    ("1.01.04", "amt_inventories"),
    ("1.02", "amt_non_current_assets"),
)

# Balance sheet, liabilities and equity (2.03, equity, sits under code 2).
LIABILITIES_CHART = (
    ("2", "amt_liabilities_and_equity"),
    ("2.01", "amt_current_liabilities"),
    ("2.02", "amt_non_current_liabilities"),
    ("2.02.01", "amt_non_current_loans"),
    ("2.03", "amt_equity"),
)

# Cash flow statement, indirect method.
CASH_FLOW_CHART = (
    ("6.01", "amt_operating_cash_flow"),
    ("6.02", "amt_investing_cash_flow"),
    ("6.03", "amt_financing_cash_flow"),
    ("6.05", "amt_cash_change"),
)

# Company columns of the filings and their names in the wide tables.
COMPANY_COLUMNS = (("CD_CVM", "id_cvm"), ("CNPJ_CIA", "id_cnpj"), ("DENOM_CIA", "txt_company_name"))


@dataclass(frozen=True)
class StatementSpec:
    """How to turn one statement's filing lines into its wide table.

    ``period``: ``None`` keeps every period (balance sheets); ``("months", n)`` keeps periods of
    n months; ``"ytd"`` keeps year-to-date periods (three months per quarter of the reference
    date). ``dt_data``: ``"quarter_index"`` uses the quarter number as the month (the income
    statement's index date), ``"month_start"`` the first day of the reference month,
    ``"reference_date"`` the date itself. ``period_keys``: whether the period start and end are part
    of the row key. ``files`` is a pattern of CSV file names that end in the file year; ``columns``
    are the CSV files' columns where they aren't the usual ones.
    """

    name: str
    chart: tuple[tuple[str, str], ...]
    period: object = None
    dt_data: str = "month_start"
    period_keys: bool = False
    has_start: bool = True
    files: str | None = None
    columns: StructType | None = None
    amounts: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "amounts", tuple(name for _, name in self.chart))


INCOME = StatementSpec(
    "itr_dre", INCOME_CHART, period=("months", 3), dt_data="quarter_index", period_keys=True
)
YEARLY_INCOME = StatementSpec(
    "dfp_dre", INCOME_CHART, period=("months", 12), dt_data="month_start", period_keys=True
)
ASSETS = StatementSpec("itr_bpa", ASSETS_CHART, has_start=False)
LIABILITIES = StatementSpec("itr_bpp", LIABILITIES_CHART, has_start=False)
CASH_FLOW = StatementSpec(
    "itr_dfc_mi", CASH_FLOW_CHART, period="ytd", dt_data="month_start", period_keys=True
)

SPECS = {s.name: s for s in (INCOME, YEARLY_INCOME, ASSETS, LIABILITIES, CASH_FLOW)}
# Nine-month year-to-date income of the third-quarter filing (the quarterly table's own rows).
NINE_MONTHS_INCOME = StatementSpec(
    "itr_dre", INCOME_CHART, period=("months", 9), dt_data="quarter_index", period_keys=True
)


def custom_statement(
    name: str, files: str, chart: dict[str, str], months: int | None = None, columns: StructType | None = None
) -> StatementSpec:
    """Definition of a statement without a built-in chart: its CSV files' names and columns, the
    accounts to store (code to column) and, for statements over periods, their length in months."""
    period = None if months is None else ("months", months)
    columns = columns or (BALANCE_FILING_SCHEMA if months is None else FILING_SCHEMA)
    return StatementSpec(
        name, tuple(chart.items()), period, "reference_date", period_keys=months is not None, files=files, columns=columns
    )


def spec_for(statement: str | StatementSpec) -> StatementSpec:
    """The built-in spec of a name; a caller's own spec is returned as it is."""
    if isinstance(statement, StatementSpec):
        return statement
    try:
        return SPECS[statement]
    except KeyError:
        raise ValueError(
            f"unknown statement {statement!r}; expected one of {sorted(SPECS)}"
        ) from None


def _filing_fields(with_start: bool) -> list[StructField]:
    names = [
        ("CNPJ_CIA", StringType()),
        ("DT_REFER", StringType()),
        ("VERSAO", IntegerType()),
        ("DENOM_CIA", StringType()),
        ("CD_CVM", StringType()),
        ("GRUPO_DFP", StringType()),
        ("MOEDA", StringType()),
        ("ESCALA_MOEDA", StringType()),
        ("ORDEM_EXERC", StringType()),
        ("DT_INI_EXERC", StringType()),
        ("DT_FIM_EXERC", StringType()),
        ("CD_CONTA", StringType()),
        ("DS_CONTA", StringType()),
        ("VL_CONTA", DecimalType(29, 10)),
        ("ST_CONTA_FIXA", StringType()),
    ]
    return [StructField(n, t, True) for n, t in names if with_start or n != "DT_INI_EXERC"]


# Source schemas of the CSV files: fifteen columns for income and cash flow, fourteen for the
# balance sheets, which have no period start.
FILING_SCHEMA = StructType(_filing_fields(True))
BALANCE_FILING_SCHEMA = StructType(_filing_fields(False))

# Columns the landing adds to every raw row.
LANDING_FIELDS = [StructField("file_year", IntegerType(), True), StructField("extracted_on", DateType(), True)]


def csv_schema(statement: str | StatementSpec) -> StructType:
    spec = spec_for(statement)
    return spec.columns or (FILING_SCHEMA if spec.has_start else BALANCE_FILING_SCHEMA)


def raw_schema(statement: str | StatementSpec) -> StructType:
    return StructType(list(csv_schema(statement).fields) + LANDING_FIELDS)
