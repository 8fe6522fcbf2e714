"""Typed tables in Spark's catalog: create, append and check existence.

Databases are created with an explicit location so their files land in a
shared folder rather than the process's working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EMPLOYEE_COLUMNS = "emp_id BIGINT, emp_department VARCHAR(50), salary INT"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create database ``name`` at ``location`` unless it already exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def create_table(spark: SparkSession, table: str, columns: str = EMPLOYEE_COLUMNS) -> None:
    """Create a Parquet table with the given column definitions unless it exists.

    Spark enforces ``VARCHAR(n)`` lengths on write; Parquet tables take no
    primary key clause, so key rules are checked before each append.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")


def require_table(spark: SparkSession, table: str) -> DataFrame:
    """The existing table ``table``; raises when it does not exist."""
    if not spark.catalog.tableExists(table):
        raise ValueError(f"target table {table} does not exist")
    return spark.table(table)


def append_rows(df: DataFrame, table: str) -> None:
    """Insert rows into an existing table by column name order, never replacing."""
    target_cols = df.sparkSession.table(table).columns
    df.select(*target_cols).write.insertInto(table, overwrite=False)
