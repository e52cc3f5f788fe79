"""Tables that a job keeps between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.sources.lake import run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it. Shuffle files of the write
    are freed when it ends: nothing reads them again."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
