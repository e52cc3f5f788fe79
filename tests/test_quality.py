from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import quality
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("null_counts", quality.NULL_COUNTS_SQL),
    ("duplicate_row_report", quality.DUPLICATE_ROW_REPORT_SQL),
    ("validate_filings", quality.VALIDATE_FILINGS_SQL),
    ("account_coverage", quality.ACCOUNT_COVERAGE_SQL),
    ("period_length_profile", quality.PERIOD_LENGTH_PROFILE_SQL),
    ("read_latest_snapshot", quality.READ_LATEST_SNAPSHOT_SQL),
    ("restatement_audit", quality.RESTATEMENT_AUDIT_SQL),
    ("late_filings", quality.LATE_FILINGS_SQL),
    ("company_renames", quality.COMPANY_RENAMES_SQL),
    ("filing_gaps", quality.FILING_GAPS_SQL),
    ("registry_coverage", quality.REGISTRY_COVERAGE_SQL),
    ("company_profile", quality.COMPANY_PROFILE_SQL),
    ("sector_revenue_quartiles", quality.SECTOR_REVENUE_QUARTILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), sql, root, rel=1e-9)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_filers_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {
        r["DT_REFER"]: r["n"]
        for r in duckdb_result("SELECT DT_REFER, count(DISTINCT CNPJ_CIA) AS n FROM itr_dre GROUP BY 1", root).to_dict("records")
    }
    got = {r.dt_refer: r.companies for r in jobs.approx_filers_per_quarter(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 0.5) and got[k] >= 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_quartiles_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    values = {}
    sql = quality.SECTOR_REVENUE_QUARTILES_SQL.replace(
        "SELECT cat_sector, dt_year, count(*) AS rows, quantile_cont",
        "SELECT cat_sector, dt_year, list(x ORDER BY x) AS xs, count(*) AS rows, quantile_cont",
    )
    for r in duckdb_result(sql, root).to_dict("records"):
        values[(r["cat_sector"], r["dt_year"])] = list(r["xs"])
    rows = jobs.sector_revenue_quartiles_approx(spark, root).collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = values[(r.cat_sector, r.dt_year)]
        n = len(xs)
        assert r.rows == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert hi >= lo, "not a value of the group"
            target = p * n
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n + 1, (p, v, lo, hi, n)
            assert not math.isnan(v)


def test_split_valid_writes_clean_and_quarantine(spark, odd, scratch):
    import uuid

    from ledgerlake.sources.tables import read_table

    raw = read_table(spark, odd, "itr_dre")
    clean_path, quarantine_path = quality.split_valid(raw, f"{scratch}/validated-{uuid.uuid4().hex[:6]}")
    clean = spark.read.parquet(clean_path)
    quarantine = spark.read.parquet(quarantine_path)
    assert clean.count() + quarantine.count() == raw.count()
    assert clean.filter("size(reasons) > 0").count() == 0
    assert quarantine.drop("reasons").exceptAll(quality.failing_lines(raw).drop("reasons")).count() == 0
    assert quarantine.count() > 0


def test_group_quantiles_split_a_hot_group(spark):
    import random

    from ledgerlake.operators.quantiles import group_quantiles

    rng = random.Random(5)
    # Made-up values: one group holds most rows and many ties, two small groups.
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)] + [("a", 1.0), ("b", 2.0), ("b", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = group_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75), ("q1", "median", "q3"), partitions=7)
    got = {r.g: r for r in ranked.collect()}
    expected = {
        r.g: r
        for r in df.groupBy("g").agg(
            F.count("*").alias("rows"),
            F.percentile("v", F.lit(0.25)).alias("q1"),
            F.percentile("v", F.lit(0.5)).alias("median"),
            F.percentile("v", F.lit(0.75)).alias("q3"),
        ).collect()
    }
    assert got.keys() == expected.keys()
    for g, e in expected.items():
        assert got[g].rows == e.rows
        for c in ("q1", "median", "q3"):
            assert abs(got[g][c] - e[c]) <= 1e-9 * max(1.0, abs(e[c]))


def test_validation_without_failing_lines_returns_no_rows(spark, small, scratch):
    import uuid

    from ledgerlake import jobs

    root = f"{scratch}/all-valid-{uuid.uuid4().hex[:6]}"
    raw = spark.read.parquet(f"{small}/itr_dre.parquet")
    valid = raw.join(quality.failing_lines(raw).select("CNPJ_CIA").distinct(), "CNPJ_CIA", "left_anti").select(*raw.columns)
    valid.write.parquet(f"{root}/itr_dre.parquet")
    assert jobs.validate_filings(spark, root).count() == 0


def test_duplicate_rows_are_counted_without_shuffling_them_whole(spark):
    rows = [(2020, "a", None), (2020, "a", None), (2020, None, "a"), (2020, "", "a"), (None, "a", "b")]
    raw = spark.createDataFrame(rows, "file_year int, x string, y string").withColumn("extracted_on", F.lit(None).cast("date"))
    report = quality.duplicate_row_report(raw)
    assert sorted(map(tuple, report.drop("extracted_on").fillna(0).collect())) == [(0, 1, 1, 0), (2020, 4, 3, 1)]
    assert "Join" not in report._jdf.queryExecution().executedPlan().toString()


def test_restatement_audit_sorts_no_lines_to_join_them(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = jobs.restatement_audit(spark, small)._jdf.queryExecution().sparkPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
