"""The Parquet lake: a raw layer of landed filing rows and a pre-processed layer of wide tables.

The raw layer, ``{root}/raw/{statement}/extracted_on={day}/file_year={year}``, keeps every landing
day. Landing a day again replaces that day and leaves the others untouched. Wide tables lie under
``{root}/pre_processed`` and are published together (``sources.snapshots``).

Scratch and artifact locations come from the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.specs import StatementSpec, raw_schema, spec_for

log = logging.getLogger(__name__)

RAW = "raw"
PRE_PROCESSED = "pre_processed"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint directory.

    Read from the SparkContext (``setCheckpointDir``) or the ``spark.checkpoint.dir`` setting.
    Only when neither is set, as in a local test session, a fresh local folder is made and
    registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlake-")
    log.warning("spark.checkpoint.dir is unset; using the local folder %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared working folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI or a plain path (for the few driver-side file
    operations on landing folders)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def dataset_path(root: str, layer: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{dataset}"


@contextmanager
def unsorted_writes(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """Lets each task keep the files of up to ``files`` partitions open while it writes. Spark otherwise
    sorts all rows by partition first, which takes memory and disk for the whole input."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; every other partition stays. Rows are first
    brought together by partition, so that each gets few files; Spark splits large ones."""
    rows = df.hint("rebalance", *[F.col(c) for c in partition_by])
    with unsorted_writes(df.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def land_raw(rows: DataFrame, root: str, statement: str | StatementSpec) -> None:
    """Store typed filing rows unchanged in the raw layer, partitioned by extraction day and file
    year. Repeated rows are kept; partitions that ``rows`` brings again are replaced."""
    write_partitions(rows, dataset_path(root, RAW, spec_for(statement).name), ["extracted_on", "file_year"])


def land_day(rows: DataFrame, root: str, statement: str | StatementSpec, day: dt.date) -> None:
    """Store the rows of one landing day and nothing else under that day: rows of an earlier landing
    on the same day go, and so does what a killed one left."""
    path = f"{dataset_path(root, RAW, spec_for(statement).name)}/extracted_on={day.isoformat()}"
    write = rows.drop("extracted_on").hint("rebalance", "file_year").write.mode("overwrite")
    with unsorted_writes(rows.sparkSession):
        write.option("partitionOverwriteMode", "static").partitionBy("file_year").parquet(path)


def read_raw(spark: SparkSession, root: str, statement: str | StatementSpec) -> DataFrame:
    """A statement's landed rows; without any landing there are none."""
    spec = spec_for(statement)
    try:
        return spark.read.parquet(dataset_path(root, RAW, spec.name))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], raw_schema(spec))


def read_latest_snapshot(raw: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Rows of each file year's most recent extraction; earlier extractions of the year are
    ignored entirely. ``years`` keeps only those file years (a partition filter on the lake).

    The latest day per year is an aggregate over partition columns only. It has a row per year, so
    each task gets all of it and no filing row is shuffled; on the lake, Spark prunes the scan's
    partitions by it at run time.
    """
    if years is not None:
        raw = raw.filter(F.col("file_year").isin(list(years)))
    latest = raw.groupBy("file_year").agg(F.max("extracted_on").alias("extracted_on"))
    return raw.join(F.broadcast(latest), ["file_year", "extracted_on"], "left_semi").select(*raw.columns)


def snapshot_summary(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Rows and amount sum per file year and extraction day, read back from the raw layer."""
    return (
        read_raw(spark, root, statement)
        .groupBy("file_year", "extracted_on")
        .agg(F.count("*").alias("rows"), F.sum("VL_CONTA").cast("decimal(38,10)").alias("amount_sum"))
        .select(F.lit(statement).alias("statement"), "file_year", "extracted_on", "rows", "amount_sum")
    )


def list_datasets(spark: SparkSession, layer_path: str) -> list[str]:
    """Names of the datasets (sub-folders) in a layer folder; loose files are not datasets."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(layer_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def publish_layer(
    spark: SparkSession, layer_path: str, dest: str, partition_by: Sequence[str] = ("file_year",)
) -> DataFrame:
    """Copy every dataset of a layer to ``dest`` keeping names and partitions, and return one
    row per dataset and value of the first partition column with the rows now at the
    destination.

    Each dataset replaces the one of its name: a rerun adds nothing, and partitions that the source
    no longer has are gone from the destination too.
    """
    partition_by = list(partition_by)
    first = partition_by[0]
    summaries = []
    for name in list_datasets(spark, layer_path):
        src = spark.read.parquet(f"{layer_path.rstrip('/')}/{name}")
        write = src.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        with unsorted_writes(spark):
            write.parquet(f"{dest.rstrip('/')}/{name}")
        copied = spark.read.parquet(f"{dest.rstrip('/')}/{name}")
        summaries.append(
            copied.groupBy(first)
            .agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("dataset"), F.col(first).cast("int").alias(first), "rows")
        )
    if not summaries:
        return spark.createDataFrame([], f"dataset string, {first} int, rows bigint")
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header and no index column, outside the lake layers."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported CSV back with its schema, so ids keep leading zeros and decimals scale."""
    return spark.read.option("header", True).schema(schema).csv(path)
