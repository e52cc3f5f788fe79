from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.sources import lake
from ledgerlake.sources.tables import read_table


def _files(path):
    out = []
    for base, _, names in os.walk(path):
        out += [os.path.join(base, n) for n in names if n.endswith(".parquet")]
    return sorted(out)


def test_same_day_landing_replaces_only_its_partition(spark, small, scratch):
    root = f"{scratch}/lake-{uuid.uuid4().hex[:6]}"
    rows = read_table(spark, small, "itr_bpa")
    lake.land_raw(rows, root, "itr_bpa")
    before = lake.snapshot_summary(spark, root, "itr_bpa").collect()
    one_year = rows.filter(F.col("file_year") == 2015)
    lake.land_raw(one_year, root, "itr_bpa")
    lake.land_raw(one_year, root, "itr_bpa")
    after = lake.snapshot_summary(spark, root, "itr_bpa").collect()
    assert sorted(before) == sorted(after)


def test_tables_without_rows(spark, small, scratch):
    base = f"{scratch}/empty-{uuid.uuid4().hex[:6]}"
    for statement in jobs.LANDED_STATEMENTS:
        read_table(spark, small, statement).limit(0).write.parquet(f"{base}/{statement}.parquet")
    for job in (jobs.land_raw_snapshot, jobs.preprocess_statements, jobs.refresh_statement_years):
        assert job(spark, base).collect() == []


def test_publishing_removes_partitions_that_the_source_lacks(spark, small, scratch):
    base = f"{scratch}/publish-{uuid.uuid4().hex[:6]}"
    rows = read_table(spark, small, "itr_bpa")
    rows.filter("file_year = 2012").write.partitionBy("file_year").parquet(f"{base}/to/itr_bpa")
    rows.filter("file_year = 2015").write.partitionBy("file_year").parquet(f"{base}/from/itr_bpa")
    assert {r.file_year for r in lake.publish_layer(spark, f"{base}/from", f"{base}/to").collect()} == {2015}


def test_latest_snapshot_shuffles_no_filing_row(spark):
    rows = spark.createDataFrame([(2020, day, i) for day in ("2021-01-01", "2021-02-01") for i in (1, 1, 2)], "file_year int, extracted_on string, n int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to broadcast
    try:
        latest = lake.read_latest_snapshot(rows)
        plan = latest._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(tuple, latest.collect())) == [(2020, "2021-02-01", n) for n in (1, 1, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_partitioned_writes_do_not_sort_their_rows(spark, scratch):
    table = f"unsorted_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (x long, file_year int) USING parquet PARTITIONED BY (file_year) LOCATION '{scratch}/{table}'")
    plan = lambda: spark.sql(f"EXPLAIN INSERT INTO {table} SELECT id, int(id % 3) FROM range(9)").head()[0]
    assert "Sort [" in plan()
    with lake.unsorted_writes(spark):
        assert "Sort [" not in plan()
    assert "Sort [" in plan()
