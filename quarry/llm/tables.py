"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import work_dir

#: Makes Spark delete the shuffle files of a query once the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, after they were written as a table.

    A checkpoint also cuts the lineage, but the shuffle files behind it stay on
    the executors' disks until the driver happens to collect its garbage. Here
    they go at once, so a job with several large shuffles needs the space of one.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, label)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
