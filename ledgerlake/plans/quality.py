"""Data-quality profiles and audits of the raw filings and the registry.

Each audit is a Spark aggregate or a join of aggregates; none brings rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    CURRENT_PERIOD,
    PRIOR_PERIOD,
    THOUSANDS,
    UNITS,
    parse_date,
    period_months,
)
from ledgerlake.operators.quantiles import group_quantiles
from ledgerlake.plans.features import MISSING_SECTOR
from ledgerlake.sources.lake import read_latest_snapshot

# ---------------------------------------------------------------- profiles of the raw lines


def null_counts(raw: DataFrame) -> DataFrame:
    """Nulls per column (empty strings are not null), one row per column, zeros included.

    One aggregate over the whole table, then an unpivot of its single row.
    """
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    return counts.unpivot([], raw.columns, "column_name", "nulls")


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows (null equal to null) and exact repeats per file year and extraction.

    Rows are told apart by the SHA-256 of all their values, so that no row is shuffled whole.
    """
    group = ["file_year", "extracted_on"]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns)), 256)).alias("digest")
    return raw.groupBy(*group, digest).agg(F.count("*").alias("n")).groupBy(*group).agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        (F.sum("n") - F.count("*")).alias("repeated"),
    )


VALIDATION_RULES = ("bad_date", "bad_order", "bad_scale", "null_amount")


def validation_reasons(raw: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the rules a line fails, in rule order (empty if none).

    bad_date: a reference, start or end date null or not a real ``yyyy-MM-dd`` date (a table
    without a start date checks the other two); bad_order: the order flag is neither current
    nor prior year exactly; bad_scale: the scale is neither thousands nor units exactly;
    null_amount: no amount.
    """
    date_cols = [c for c in ("DT_REFER", "DT_INI_EXERC", "DT_FIM_EXERC") if c in raw.columns]
    bad_date = F.lit(False)
    for c in date_cols:
        bad_date = bad_date | parse_date(c).isNull()
    checks = {
        "bad_date": bad_date,
        "bad_order": ~F.coalesce(F.col("ORDEM_EXERC").isin(CURRENT_PERIOD, PRIOR_PERIOD), F.lit(False)),
        "bad_scale": ~F.coalesce(F.col("ESCALA_MOEDA").isin(THOUSANDS, UNITS), F.lit(False)),
        "null_amount": F.col("VL_CONTA").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_RULES]), lambda x: x.isNotNull()
    )
    return raw.withColumn("reasons", reasons)


def split_valid(raw: DataFrame, path: str) -> tuple[str, str]:
    """Write passing lines to a clean table and failing lines, with their reasons, to a
    quarantine table in one pass: one dataset at ``path`` partitioned by ``status``.

    Returns the paths of the clean and quarantine tables.
    """
    checked = validation_reasons(raw).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    checked.write.mode("errorifexists").partitionBy("status").parquet(path)
    return f"{path}/status=clean", f"{path}/status=quarantine"


def failing_lines(raw: DataFrame) -> DataFrame:
    """Lines failing at least one rule, repeated rows kept, with all columns and ``reasons``."""
    return validation_reasons(raw).filter(F.size("reasons") > 0)


def account_coverage(raw: DataFrame) -> DataFrame:
    """Per account code: rows, distinct companies and whether every row is a standard account."""
    return raw.groupBy(F.col("CD_CONTA").alias("cd_conta")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("CNPJ_CIA").alias("companies"),
        F.bool_and(F.coalesce(F.col("ST_CONTA_FIXA") == F.lit("S"), F.lit(False))).alias("standard"),
    )


def period_length_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per statement, order flag and rounded period length in months (null when a date
    does not parse or the table has no period start)."""
    parts = []
    for name, raw in tables.items():
        if "DT_INI_EXERC" in raw.columns:
            months = period_months(parse_date("DT_INI_EXERC"), parse_date("DT_FIM_EXERC"))
        else:
            months = F.lit(None).cast("int")
        parts.append(raw.select(F.lit(name).alias("statement"), F.col("ORDEM_EXERC").alias("ordem_exerc"), months.alias("months")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("statement", "ordem_exerc", "months").agg(F.count("*").alias("rows"))


def approx_filers_per_quarter(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct companies per reference date (HyperLogLog++, relative standard
    deviation ``rsd``): fixed memory per date however many lines or companies it has."""
    return raw.groupBy(F.col("DT_REFER").alias("dt_refer")).agg(
        F.approx_count_distinct("CNPJ_CIA", rsd).cast("bigint").alias("companies")
    )


# ---------------------------------------------------------------- versions and extractions

LINE_ID = ("ORDEM_EXERC", "DT_INI_EXERC", "DT_FIM_EXERC", "CD_CONTA")


def version_neighbours(lines: DataFrame) -> DataFrame:
    """Every filing version with the next lower (``prev_version``) and next higher
    (``next_version``) version present for the same company and reference date. The window
    runs over distinct versions, a handful per filing."""
    versions = lines.select("CNPJ_CIA", "DT_REFER", "VERSAO").distinct()
    w = Window.partitionBy("CNPJ_CIA", "DT_REFER").orderBy("VERSAO")
    return versions.select(
        "CNPJ_CIA",
        "DT_REFER",
        "VERSAO",
        F.lag("VERSAO").over(w).alias("prev_version"),
        F.lead("VERSAO").over(w).alias("next_version"),
    )


VALUE = ("VL_CONTA", "ESCALA_MOEDA")


def line_values(rows: DataFrame) -> DataFrame:
    """Distinct (filing version, line, amount, scale) rows: a line's value in a version is the
    set of (amount, scale) pairs it carries. A line is identified by order flag, period start
    and end and account code, nulls equal."""
    return rows.select("CNPJ_CIA", "DT_REFER", "VERSAO", *LINE_ID, *VALUE).distinct()


def diff_versions(values: DataFrame) -> DataFrame:
    """Lines changed, added and removed by every filing version against the previous one,
    from ``line_values`` rows.

    Each value of version v plays two roles: the new side of the pair (v, previous of v) and
    the old side of the pair (next of v, v); one join with the versions' neighbours and an
    explode place both. Two line value sets are equal exactly when both sides have as many
    values as they share, so the comparison is three hash aggregates on fixed-width counts:
    no collected sets, no sort-based aggregation, no null-safe full outer join. The join looks
    values up in a hash table of the far fewer versions, so it sorts no values either.
    """
    neighbours = version_neighbours(values)
    roles = F.filter(
        F.array(
            F.when(
                F.col("prev_version").isNotNull(),
                F.struct(F.col("VERSAO").alias("version"), F.col("prev_version").alias("prev"), F.lit(1).alias("now")),
            ),
            F.when(
                F.col("next_version").isNotNull(),
                F.struct(F.col("next_version").alias("version"), F.col("VERSAO").alias("prev"), F.lit(0).alias("now")),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    placed = values.join(neighbours.hint("shuffle_hash"), ["CNPJ_CIA", "DT_REFER", "VERSAO"]).select(
        "CNPJ_CIA", "DT_REFER", *LINE_ID, *VALUE, F.explode(roles).alias("role")
    )
    keys = ["CNPJ_CIA", "DT_REFER", "version", "prev_version"]
    per_value = placed.select(
        "CNPJ_CIA",
        "DT_REFER",
        F.col("role.version").alias("version"),
        F.col("role.prev").alias("prev_version"),
        *LINE_ID,
        *VALUE,
        F.col("role.now").alias("now"),
    ).groupBy(*keys, *LINE_ID, *VALUE).agg(
        F.max("now").alias("in_now"), (1 - F.min("now")).alias("in_before")
    )
    per_line = per_value.groupBy(*keys, *LINE_ID).agg(
        F.sum("in_now").alias("n_now"),
        F.sum("in_before").alias("n_before"),
        F.sum(F.col("in_now") * F.col("in_before")).alias("n_common"),
    )
    both = (F.col("n_now") > 0) & (F.col("n_before") > 0)
    same = (F.col("n_now") == F.col("n_common")) & (F.col("n_before") == F.col("n_common"))
    return per_line.groupBy(*keys).agg(
        F.count_if(both & ~same).alias("changed"),
        F.count_if(F.col("n_before") == 0).alias("added"),
        F.count_if(F.col("n_now") == 0).alias("removed"),
    ).select(
        F.col("CNPJ_CIA").alias("id_cnpj"),
        F.col("DT_REFER").alias("dt_refer"),
        "version",
        "prev_version",
        "changed",
        "added",
        "removed",
    )


def version_diff(rows: DataFrame) -> DataFrame:
    """Lines changed, added and removed by every filing version of raw ``rows`` against the
    previous version (identical rows count once)."""
    return diff_versions(line_values(rows))


def restatement_audit(raw: DataFrame) -> DataFrame:
    """For every restated filing in each year's latest extraction: lines changed, added and
    removed against the previous version (identical rows counted once). Filings with one version
    only, most of them, are left out first, by a lookup that sorts no lines."""
    latest = read_latest_snapshot(raw)
    filing = ["CNPJ_CIA", "DT_REFER"]
    versions = latest.groupBy(*filing).agg(F.min("VERSAO").alias("lowest"), F.max("VERSAO").alias("highest"))
    restated = versions.filter("lowest < highest").hint("shuffle_hash")
    return version_diff(latest.join(restated, filing, "left_semi"))


def late_filings(raw: DataFrame) -> DataFrame:
    """Filing versions present in an extraction but absent from the year's previous one.

    ``lines`` is the filing version's number of distinct rows in the later extraction. New filings
    are found from their keys alone; only their lines are then compared.
    """
    filing = ["CNPJ_CIA", "DT_REFER", "VERSAO"]
    present = raw.select("file_year", "extracted_on", *filing).distinct()
    extractions = present.select("file_year", "extracted_on").distinct()
    by_year = Window.partitionBy("file_year").orderBy("extracted_on")
    steps = extractions.withColumn("previous", F.lag("extracted_on").over(by_year)).filter("previous IS NOT NULL")
    by_filing = Window.partitionBy("file_year", *filing).orderBy("extracted_on")
    seen = present.withColumn("seen", F.lag("extracted_on").over(by_filing))
    new = seen.join(steps, ["file_year", "extracted_on"]).filter("NOT seen <=> previous")
    key = ["file_year", "extracted_on", *filing]
    lines = raw.join(new, key, "left_semi").distinct().groupBy(*key).agg(F.count("*").alias("lines"))
    return lines.select(
        "file_year",
        "extracted_on",
        F.col("CNPJ_CIA").alias("id_cnpj"),
        F.col("DT_REFER").alias("dt_refer"),
        F.col("VERSAO").alias("version"),
        "lines",
    )


# ---------------------------------------------------------------- companies


def company_renames(income: DataFrame) -> DataFrame:
    """Companies filed under more than one name (exact text), with each name's span and rows."""
    names = income.groupBy("id_cnpj", "txt_company_name").agg(
        F.min("dt_refer").alias("first_refer"), F.max("dt_refer").alias("last_refer"), F.count("*").alias("rows")
    )
    w = Window.partitionBy("id_cnpj")
    return names.withColumn("n", F.count("*").over(w)).filter(F.col("n") > 1).drop("n")


def filing_gaps(income: DataFrame) -> DataFrame:
    """Quarters a company skipped between its first and last filing.

    Periods are the distinct (year, quarter) pairs of the whole input, numbered in order; a
    company's expected periods are generated from its own first to last number and matched to
    periods by number (an equi-join), then its present periods are removed with an anti-join.
    """
    rows = income.filter(F.col("dt_year").isNotNull() & F.col("dt_quarter").isNotNull()).select(
        "id_cnpj", "dt_year", "dt_quarter"
    )
    periods = rows.select("dt_year", "dt_quarter").distinct()
    periods = periods.withColumn("idx", F.dense_rank().over(Window.orderBy("dt_year", "dt_quarter")))
    present = rows.distinct().join(periods, ["dt_year", "dt_quarter"])
    spans = present.groupBy("id_cnpj").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    expected = spans.select("id_cnpj", F.explode(F.sequence("lo", "hi")).alias("idx")).join(periods, "idx")
    return expected.join(present.select("id_cnpj", "idx"), ["id_cnpj", "idx"], "left_anti").select(
        "id_cnpj", "dt_year", "dt_quarter"
    )


def registry_coverage(income: DataFrame, registry: DataFrame) -> DataFrame:
    """Per tax id (exact text) in filings or registry: presence in each and registrations.

    Both sides are stacked and reduced by one aggregate on the tax id.
    """
    filing = income.select("id_cnpj", F.lit(1).alias("f"), F.lit(0).alias("r"))
    registered = registry.select(F.col("CNPJ_CIA").alias("id_cnpj"), F.lit(0).alias("f"), F.lit(1).alias("r"))
    return filing.unionByName(registered).groupBy("id_cnpj").agg(
        (F.max("f") == 1).alias("in_filings"),
        (F.max("r") == 1).alias("in_registry"),
        F.sum("r").cast("bigint").alias("registrations"),
    )


def company_profile(income: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per filing company: first and last reference date, distinct quarters and names,
    and its sector and control type (null when unregistered)."""
    period = F.when(F.col("dt_year").isNotNull() & F.col("dt_quarter").isNotNull(), F.struct("dt_year", "dt_quarter"))
    summary = income.groupBy("id_cnpj").agg(
        F.min("dt_refer").alias("first_refer"),
        F.max("dt_refer").alias("last_refer"),
        F.count_distinct(period).alias("quarters"),
        F.count_distinct("txt_company_name").alias("names"),
    )
    return summary.join(clean.select("id_cnpj", "cat_sector", "cat_control"), "id_cnpj", "left")


def _sector_revenue(income: DataFrame, clean: DataFrame) -> DataFrame:
    rows = income.filter(F.col("dt_year").isNotNull()).select("id_cnpj", "dt_year", "amt_sales_revenue")
    joined = rows.join(clean.select("id_cnpj", "cat_sector"), "id_cnpj", "left")
    return joined.select(
        F.coalesce("cat_sector", F.lit(MISSING_SECTOR)).alias("cat_sector"),
        "dt_year",
        F.col("amt_sales_revenue").cast("double").alias("x"),
    )


def sector_revenue_quartiles(income: DataFrame, clean: DataFrame) -> DataFrame:
    """Exact quartiles of quarterly revenue per sector and year (linear interpolation).

    A sector can hold most companies, so its values are never gathered in one task: the
    quantiles come from ``group_quantiles``, which ranks values across range partitions.
    """
    out = group_quantiles(
        _sector_revenue(income, clean), ["cat_sector", "dt_year"], "x", (0.25, 0.5, 0.75), ("q1", "median", "q3")
    )
    return out.select("cat_sector", "dt_year", "rows", "q1", "median", "q3")


def sector_revenue_quartiles_approx(income: DataFrame, clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per sector and year with a rank error of at most ``1/accuracy`` of
    the group's rows. Memory per group is bounded by ``accuracy``, not by the group's size, and
    partial sketches merge across tasks, so a sector with most of the rows stays cheap."""
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    agg = _sector_revenue(income, clean).groupBy("cat_sector", "dt_year").agg(F.count("*").alias("rows"), q.alias("q"))
    return agg.select("cat_sector", "dt_year", "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def _income_cte() -> str:
    from ledgerlake.plans.statements import INCOME_STATEMENT_SQL

    return f"inc AS ({INCOME_STATEMENT_SQL})"


def _registry_cte() -> str:
    from ledgerlake.plans.registry import CLEAN_REGISTRY_SQL

    return f"reg AS ({CLEAN_REGISTRY_SQL})"


_LATEST_SQL = """
latest AS (
  SELECT * FROM itr_dre
  WHERE (file_year, extracted_on) IN (SELECT (file_year, max(extracted_on)) FROM itr_dre GROUP BY file_year)
)"""

READ_LATEST_SNAPSHOT_SQL = f"WITH {_LATEST_SQL.strip()} SELECT * FROM latest"

DUPLICATE_ROW_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM itr_dre GROUP BY ALL)
SELECT file_year, extracted_on, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated
FROM d GROUP BY 1, 2
"""

VALIDATE_FILINGS_SQL = """
WITH c AS (
  SELECT *,
    list_filter([
      CASE WHEN try_strptime(DT_REFER, '%Y-%m-%d') IS NULL OR try_strptime(DT_INI_EXERC, '%Y-%m-%d') IS NULL
                OR try_strptime(DT_FIM_EXERC, '%Y-%m-%d') IS NULL THEN 'bad_date' END,
      CASE WHEN ORDEM_EXERC IS NULL OR ORDEM_EXERC NOT IN ('ÚLTIMO', 'PENÚLTIMO') THEN 'bad_order' END,
      CASE WHEN ESCALA_MOEDA IS NULL OR ESCALA_MOEDA NOT IN ('MIL', 'UNIDADE') THEN 'bad_scale' END,
      CASE WHEN VL_CONTA IS NULL THEN 'null_amount' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM itr_dre
)
SELECT * FROM c WHERE len(reasons) > 0
"""

ACCOUNT_COVERAGE_SQL = """
SELECT CD_CONTA AS cd_conta, count(*) AS rows, count(DISTINCT CNPJ_CIA) AS companies,
       bool_and(coalesce(ST_CONTA_FIXA = 'S', false)) AS standard
FROM itr_dre GROUP BY 1
"""


def _months_sql(start: str, end: str) -> str:
    s = f"CAST(try_strptime({start}, '%Y-%m-%d') AS DATE)"
    e = f"CAST(try_strptime({end}, '%Y-%m-%d') AS DATE)"
    from ledgerlake.plans.statements import _sql_months

    return f"CAST(round({_sql_months(s, e)}) AS INT)"


PERIOD_LENGTH_PROFILE_SQL = (
    "WITH s AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS statement, ORDEM_EXERC AS ordem_exerc, "
        + (_months_sql("DT_INI_EXERC", "DT_FIM_EXERC") if t not in ("itr_bpa", "itr_bpp") else "CAST(NULL AS INT)")
        + f" AS months FROM {t}"
        for t in ("itr_dre", "itr_bpa", "itr_bpp", "dfp_dre", "itr_dfc_mi")
    )
    + ") SELECT statement, ordem_exerc, months, count(*) AS rows FROM s GROUP BY ALL"
)

def restatement_audit_sql(latest_cte: str = _LATEST_SQL.strip()) -> str:
    """DuckDB text of the version comparison over the rows of a CTE named ``latest``."""
    return RESTATEMENT_AUDIT_BODY.replace("{latest_cte}", latest_cte)


RESTATEMENT_AUDIT_BODY = """
WITH {latest_cte},
lines AS (
  SELECT CNPJ_CIA, DT_REFER, VERSAO, ORDEM_EXERC, DT_INI_EXERC, DT_FIM_EXERC, CD_CONTA,
         list_sort(list_distinct(list({'v': VL_CONTA, 's': ESCALA_MOEDA}))) AS vals
  FROM latest GROUP BY ALL
),
versions AS (SELECT DISTINCT CNPJ_CIA, DT_REFER, VERSAO FROM lines),
pairs AS (
  SELECT * FROM (
    SELECT CNPJ_CIA, DT_REFER, VERSAO AS version,
           lag(VERSAO) OVER (PARTITION BY CNPJ_CIA, DT_REFER ORDER BY VERSAO) AS prev_version
    FROM versions) WHERE prev_version IS NOT NULL
),
cur AS (SELECT p.*, l.ORDEM_EXERC, l.DT_INI_EXERC, l.DT_FIM_EXERC, l.CD_CONTA, l.vals FROM pairs p
        JOIN lines l ON l.CNPJ_CIA = p.CNPJ_CIA AND l.DT_REFER = p.DT_REFER AND l.VERSAO = p.version),
old AS (SELECT p.*, l.ORDEM_EXERC, l.DT_INI_EXERC, l.DT_FIM_EXERC, l.CD_CONTA, l.vals FROM pairs p
        JOIN lines l ON l.CNPJ_CIA = p.CNPJ_CIA AND l.DT_REFER = p.DT_REFER AND l.VERSAO = p.prev_version),
j AS (
  SELECT coalesce(c.CNPJ_CIA, o.CNPJ_CIA) AS id_cnpj, coalesce(c.DT_REFER, o.DT_REFER) AS dt_refer,
         coalesce(c.version, o.version) AS version, coalesce(c.prev_version, o.prev_version) AS prev_version,
         c.vals AS now, o.vals AS before
  FROM cur c FULL OUTER JOIN old o
    ON c.CNPJ_CIA = o.CNPJ_CIA AND c.DT_REFER = o.DT_REFER AND c.version = o.version
   AND c.ORDEM_EXERC IS NOT DISTINCT FROM o.ORDEM_EXERC AND c.DT_INI_EXERC IS NOT DISTINCT FROM o.DT_INI_EXERC
   AND c.DT_FIM_EXERC IS NOT DISTINCT FROM o.DT_FIM_EXERC AND c.CD_CONTA IS NOT DISTINCT FROM o.CD_CONTA
)
SELECT id_cnpj, dt_refer, version, prev_version,
       count(*) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL AND now IS DISTINCT FROM before) AS changed,
       count(*) FILTER (WHERE before IS NULL) AS added,
       count(*) FILTER (WHERE now IS NULL) AS removed
FROM j GROUP BY 1, 2, 3, 4
"""

RESTATEMENT_AUDIT_SQL = restatement_audit_sql()


LATE_FILINGS_SQL = """
WITH f AS (
  SELECT file_year, extracted_on, CNPJ_CIA, DT_REFER, VERSAO, count(*) AS lines
  FROM (SELECT DISTINCT * FROM itr_dre) GROUP BY ALL
),
e AS (
  SELECT file_year, extracted_on, lag(extracted_on) OVER (PARTITION BY file_year ORDER BY extracted_on) AS prev
  FROM (SELECT DISTINCT file_year, extracted_on FROM itr_dre)
)
SELECT f.file_year, f.extracted_on, f.CNPJ_CIA AS id_cnpj, f.DT_REFER AS dt_refer, f.VERSAO AS version, f.lines
FROM f JOIN e ON f.file_year = e.file_year AND f.extracted_on = e.extracted_on
WHERE e.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM f g WHERE g.file_year = f.file_year AND g.extracted_on = e.prev AND g.CNPJ_CIA = f.CNPJ_CIA
    AND g.DT_REFER = f.DT_REFER AND g.VERSAO = f.VERSAO)
"""

COMPANY_RENAMES_SQL = f"""
WITH {_income_cte()},
n AS (SELECT id_cnpj, txt_company_name, min(dt_refer) AS first_refer, max(dt_refer) AS last_refer, count(*) AS rows
      FROM inc GROUP BY 1, 2)
SELECT * FROM n WHERE id_cnpj IN (SELECT id_cnpj FROM n GROUP BY 1 HAVING count(*) > 1)
"""

FILING_GAPS_SQL = f"""
WITH {_income_cte()},
r AS (SELECT DISTINCT id_cnpj, dt_year, dt_quarter FROM inc WHERE dt_year IS NOT NULL AND dt_quarter IS NOT NULL),
p AS (SELECT dt_year, dt_quarter, dense_rank() OVER (ORDER BY dt_year, dt_quarter) AS idx
      FROM (SELECT DISTINCT dt_year, dt_quarter FROM r)),
rp AS (SELECT r.id_cnpj, p.* FROM r JOIN p USING (dt_year, dt_quarter)),
s AS (SELECT id_cnpj, min(idx) AS lo, max(idx) AS hi FROM rp GROUP BY 1)
SELECT s.id_cnpj, p.dt_year, p.dt_quarter FROM s JOIN p ON p.idx BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM rp WHERE rp.id_cnpj = s.id_cnpj AND rp.idx = p.idx)
"""

REGISTRY_COVERAGE_SQL = f"""
WITH {_income_cte()},
f AS (SELECT DISTINCT id_cnpj FROM inc),
g AS (SELECT CNPJ_CIA AS id_cnpj, count(*) AS n FROM company_registry GROUP BY 1)
SELECT coalesce(f.id_cnpj, g.id_cnpj) AS id_cnpj, f.id_cnpj IS NOT NULL AS in_filings,
       g.id_cnpj IS NOT NULL AS in_registry, coalesce(g.n, 0) AS registrations
FROM f FULL OUTER JOIN g ON f.id_cnpj = g.id_cnpj
"""

COMPANY_PROFILE_SQL = f"""
WITH {_income_cte()}, {_registry_cte()},
s AS (
  SELECT id_cnpj, min(dt_refer) AS first_refer, max(dt_refer) AS last_refer,
         count(DISTINCT CASE WHEN dt_year IS NOT NULL AND dt_quarter IS NOT NULL THEN (dt_year, dt_quarter) END) AS quarters,
         count(DISTINCT txt_company_name) AS names
  FROM inc GROUP BY 1
)
SELECT s.*, reg.cat_sector, reg.cat_control FROM s LEFT JOIN reg USING (id_cnpj)
"""

SECTOR_REVENUE_QUARTILES_SQL = f"""
WITH {_income_cte()}, {_registry_cte()},
x AS (
  SELECT coalesce(reg.cat_sector, 'missing_value') AS cat_sector, dt_year, CAST(amt_sales_revenue AS DOUBLE) AS x
  FROM inc LEFT JOIN reg USING (id_cnpj) WHERE dt_year IS NOT NULL
)
SELECT cat_sector, dt_year, count(*) AS rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3
FROM x GROUP BY 1, 2
"""

NULL_COUNTS_SQL = """
UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    for c in (
        "CNPJ_CIA", "DT_REFER", "VERSAO", "DENOM_CIA", "CD_CVM", "GRUPO_DFP", "MOEDA", "ESCALA_MOEDA",
        "ORDEM_EXERC", "DT_INI_EXERC", "DT_FIM_EXERC", "CD_CONTA", "DS_CONTA", "VL_CONTA", "ST_CONTA_FIXA",
        "file_year", "extracted_on",
    )
) + """ FROM itr_dre) ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""
