"""Delimited employee records: parsing, load checks and line formatting.

The target table has ``emp_id BIGINT`` (primary key), ``emp_department``
(text of at most 50 characters) and ``salary INT``.  Delimited lines use
commas, no header, no quoting, and the text ``null`` for NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources import delimited
from tallyframe.sources.delimited import BAD_FIELD_COUNT, BAD_NUMBER, MISSING, OK

__all__ = [
    "BAD_FIELD_COUNT", "BAD_NUMBER", "MISSING", "OK", "EMPLOYEE_SCHEMA", "MAX_DEPARTMENT_CHARS",
    "parse_employee_lines", "violations", "loadable_rows", "delimited_line", "has_delimiter",
    "batch_is_loadable",
]

MAX_DEPARTMENT_CHARS = 50
NULL_KEY, REPEATED_KEY, KEY_IN_TARGET, DEPARTMENT_TOO_LONG = (
    "null_key", "repeated_key", "key_in_target", "department_too_long")


EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("emp_department", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])


def parse_employee_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus ``emp_id, emp_department, salary, status`` parsed from ``value``.

    The delimited format is typed by the employee table's schema (see
    :func:`tallyframe.sources.delimited.parse_delimited`): 'missing' for
    NULL, 'bad_field_count' unless there are exactly three comma fields,
    'bad_number' when an id or salary is not an integer in range, else 'ok'.
    """
    return delimited.parse_delimited(df, EMPLOYEE_SCHEMA, value)


def violations(rows: DataFrame, target: DataFrame, line: str = "line_id") -> DataFrame:
    """``(line, violation, emp_id)`` for every key and length violation.

    ``rows`` are parsed lines to load; ``target`` the table they go into.
    Each line is checked in one pass: it is joined to its key's line count
    (an aggregate, one row per key) and to the target's keys, and its
    violations are then listed from the flags.  Both joined sides hold one
    row per key, so a key shared by many lines cannot fan out.
    """
    base = rows.select(line, "emp_id", "emp_department")
    per_key = (base.where(F.col("emp_id").isNotNull()).groupBy("emp_id")
               .agg(F.count(F.lit(1)).alias("_lines")))
    present = target.select("emp_id").where(F.col("emp_id").isNotNull()).distinct().withColumn(
        "_present", F.lit(True))
    flagged = base.join(per_key, "emp_id", "left").join(present, "emp_id", "left")
    found = F.array(
        F.when(F.col("emp_id").isNull(), F.lit(NULL_KEY)),
        F.when(F.col("_lines") > 1, F.lit(REPEATED_KEY)),
        F.when(F.col("_present"), F.lit(KEY_IN_TARGET)),
        F.when(F.char_length("emp_department") > MAX_DEPARTMENT_CHARS, F.lit(DEPARTMENT_TOO_LONG)))
    listed = flagged.select(line, "emp_id", F.explode(found).alias("violation"))
    return listed.where(F.col("violation").isNotNull()).select(line, "violation", "emp_id")


def loadable_rows(parsed: DataFrame, target: DataFrame, line: str = "line_id"):
    """(rows to insert, quarantine) for parsed lines against ``target``.

    The quarantine holds ``(line, reason)`` for every line that is not
    inserted: its parse status, or each load violation.
    """
    ok = parsed.where(F.col("status") == OK)
    bad_parse = parsed.where(F.col("status") != OK).select(line, F.col("status").alias("reason"))
    viol = violations(ok, target, line)
    quarantine = bad_parse.unionByName(viol.select(line, F.col("violation").alias("reason")))
    good = ok.join(viol.select(line), line, "left_anti")
    return good.select(line, "emp_id", "emp_department", "salary"), quarantine


def delimited_line(emp_id: Column, department: Column, salary: Column) -> Column:
    """``id,department,salary`` with NULL written as ``null``."""
    return delimited.delimited_line(emp_id, department, salary)


def has_delimiter(text: Column) -> Column:
    """True when text holds a comma, CR or LF (NULL counts as false)."""
    return delimited.has_delimiter(text)


def batch_is_loadable(batch: DataFrame, table: DataFrame) -> bool:
    """True when no row of ``batch`` breaks the table's key or length rules.

    A NULL key, a key repeated within the batch, a key already in
    ``table`` or a department over 50 characters makes the whole batch
    unloadable.  Each check is a distributed aggregate or semi join; only
    the number of offending rows returns to the driver.
    """
    marked = batch.withColumn("_row", F.monotonically_increasing_id())
    found = violations(marked, table, "_row").limit(1).count()
    return found == 0
