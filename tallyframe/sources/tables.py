"""Scans of the input tables a job folder holds, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str,
               spread_by: str | None = None) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``.

    Spark pushes later filters and column selections into this scan, so jobs
    read only the columns and row groups they use.  With ``spread_by``, a
    scan that would run in fewer tasks than the session's shuffle
    parallelism (a small table stored as one row group) is hash-partitioned
    on that column first, so row-heavy work such as tokenizing runs on every
    core; a deduplication on the same column then reuses that partitioning.
    Large tables already scan in many tasks and are left as they are.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread_by is None:
        return df
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, spread_by)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files (a file, folder or glob) as one ``value`` row per line.

    Spark's text reader splits at LF, CRLF and CR and skips names starting
    with ``_`` or ``.``; invalid UTF-8 is replaced so words compare as
    well-formed strings.
    """
    from pyspark.sql import functions as F

    raw = spark.read.text(path)
    return raw.select(F.make_valid_utf8("value").alias("value"))
