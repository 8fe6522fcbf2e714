"""Table transfer over JDBC: parallel whole-table reads and insert-only writes.

Credentials are never stored here; callers pass them in ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_parallel(spark: SparkSession, url: str, table: str, split_by: str,
                        partitions: int, properties: dict | None = None) -> DataFrame:
    """Read the whole table, split into ``partitions`` range queries on ``split_by``.

    The bounds are queried first, so every row falls in some partition; Spark
    turns the range into one ``WHERE`` clause per task.
    """
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_by, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=max(1, partitions),
                           properties=props)


def table_schema(spark: SparkSession, url: str, table: str,
                 properties: dict | None = None):
    """Schema of an existing table; raises when the table is missing."""
    return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe",
                           properties=dict(properties or {})).schema


def append_rows(df: DataFrame, url: str, table: str, partitions: int,
                properties: dict | None = None) -> None:
    """Insert ``df`` into an existing table from ``partitions`` parallel tasks.

    The target's schema is read first so a missing table fails instead of
    being created; rows are only inserted, never updated.
    """
    schema = table_schema(df.sparkSession, url, table, properties)
    cols = [f.name for f in schema.fields]
    lower = {c.lower(): c for c in df.columns}
    ordered = df.select(*[lower[c.lower()] for c in cols])
    (ordered.repartition(max(1, partitions)).write
     .option("numPartitions", max(1, partitions))
     .jdbc(url, table, mode="append", properties=dict(properties or {})))
