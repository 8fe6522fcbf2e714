"""Employee table jobs: import to delimited text, parse, check and load.

The ``employee`` table stands in for the source database table; the same
functions take a DataFrame read over JDBC (see ``sources.jdbc``).  Loads go
into typed tables in Spark's catalog, insert only, after the key and length
rules have been checked by distributed joins and aggregates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import employees as emp
from tallyframe.operators.ordering import with_positions
from tallyframe.session import checkpointed, fresh_dir
from tallyframe.sources import catalog
from tallyframe.sources.fs import attempt_name, first_committed_attempt
from tallyframe.sources.tables import read_table


def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines", spread_by="line_id")


def export_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delimited employee line parsed into typed fields with a status."""
    parsed = emp.parse_employee_lines(_export_lines(spark, data_dir))
    return parsed.select("line_id", "emp_id", "emp_department", "salary", "status")


def employee_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, uniqueness, existing-key and length violations of the parsed lines."""
    parsed = emp.parse_employee_lines(_export_lines(spark, data_dir))
    ok = parsed.where(F.col("status") == emp.OK)
    return emp.violations(ok, read_table(spark, data_dir, "employee"))


def import_rows_to_text(source: DataFrame, path: str, reject_path: str) -> None:
    """Write ``id,department,salary`` lines into new folder ``path``.

    Rows whose department holds a comma, CR or LF cannot be written
    unambiguously; they go to ``reject_path`` (Parquet) instead.  Both
    writes refuse an existing folder.
    """
    dept = F.col("emp_department")
    (source.where(emp.has_delimiter(dept))
     .write.mode("errorifexists").parquet(reject_path))
    lines = source.where(~emp.has_delimiter(dept)).select(
        emp.delimited_line(F.col("emp_id"), dept, F.col("salary")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_imported_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(emp_id, line)`` for the lines of an import folder."""
    raw = spark.read.text(path)
    return raw.select(F.regexp_extract("value", r"^(-?[0-9]+),", 1).cast("bigint").alias("emp_id"),
                      F.col("value").alias("line"))


def table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the employee table into a new folder of comma-delimited text files."""
    out = fresh_dir(spark, "table_import")
    import_rows_to_text(read_table(spark, data_dir, "employee"), out + "/lines", out + "/rejects")
    return read_imported_lines(spark, out + "/lines")


def exact_median(df: DataFrame, col: str):
    """Exact median of the non-NULL values of ``col`` (mean of the two middle values).

    The middle ranks come from a distributed sort, so no task holds all values.
    """
    values = df.select(col).where(F.col(col).isNotNull())
    n = values.count()
    if n == 0:
        return None
    lo, hi = (n - 1) // 2 + 1, n // 2 + 1
    middle = with_positions(values, [col]).where(F.col("position").isin(lo, hi))
    return middle.agg(F.avg(F.col(col).cast("double"))).first()[0]


def create_and_append(spark: SparkSession, rows: DataFrame, database: str, location: str,
                      table: str = "employee") -> DataFrame:
    """Create ``database.table`` and append ``rows`` in two batches by median key.

    The first batch holds keys below the median, the second the rest.  A
    batch with a NULL key, a repeated or already present key, or an
    over-long department is refused whole.  Returns the table afterwards.
    """
    catalog.create_database(spark, database, location)
    full = f"`{database}`.`{table}`"
    catalog.create_table(spark, full)
    median = exact_median(rows, "emp_id")
    below = F.col("emp_id") < F.lit(median) if median is not None else F.lit(False)
    first = rows.where(F.coalesce(below, F.lit(False)))
    second = rows.where(~F.coalesce(below, F.lit(False)))
    for batch in (first, second):
        if emp.batch_is_loadable(batch, spark.table(full)):
            catalog.append_rows(batch.select("emp_id", "emp_department", "salary"), full)
    return spark.table(full).select("emp_id", "emp_department", "salary")


def employee_table_create_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a fresh employee database and table, then append the rows in two batches."""
    location = fresh_dir(spark, "employee_db")
    database = "employees_" + uuid.uuid4().hex[:12]
    return create_and_append(spark, read_table(spark, data_dir, "employee"), database, location)


def export_into_table(spark: SparkSession, lines: DataFrame, table: str,
                      work_dir: str) -> DataFrame:
    """Load delimited employee lines into existing ``table``, insert only.

    Unloadable lines (parse failures and key or length violations against
    the target as it was before this load) are written with their reason to
    ``work_dir/attempt-*/quarantine``.  The rows to insert are recorded
    durably in ``work_dir/attempt-*/plan`` before anything is inserted.  A
    rerun with the same ``work_dir`` reuses the first finished plan and
    inserts only planned rows whose key is not in the table yet, so a load
    that stopped part way is finished without inserting a row twice or
    rejecting rows it already loaded.  Nothing under ``work_dir`` is ever
    deleted or replaced.
    Returns the whole table afterwards.
    """
    target = catalog.require_table(spark, table)
    plan_path = first_committed_attempt(spark, work_dir, "plan")
    if plan_path is None:
        attempt = f"{work_dir.rstrip('/')}/{attempt_name()}"
        # Cached for its two uses: the quarantine and the plan.
        parsed = emp.parse_employee_lines(lines).persist()
        try:
            rows, quarantine = emp.loadable_rows(parsed, target)
            quarantine.write.mode("errorifexists").parquet(attempt + "/quarantine")
            plan_path = attempt + "/plan"
            rows.write.mode("errorifexists").parquet(plan_path)
        finally:
            parsed.unpersist()
    plan = spark.read.parquet(plan_path)
    pending = plan.join(spark.table(table).select("emp_id"), "emp_id", "left_anti")
    catalog.append_rows(pending.select("emp_id", "emp_department", "salary"), table)
    return spark.table(table).select("emp_id", "emp_department", "salary")


def transfer_and_compare(spark: SparkSession, source: DataFrame, work_dir: str, table: str) -> DataFrame:
    """Move ``source`` to the new ``table`` through delimited text files; report what became of each row.

    Returns ``(emp_id, outcome, new_department, new_salary)`` for every row of
    ``source``, whose keys are unique.  ``outcome`` is 'not_written' for a row
    that no line can hold, 'refused' for one that the table doesn't take,
    'changed' for one that arrived with other values, else 'same'.  Lines,
    rejected rows and the load's plan lie in ``work_dir``, where the folder
    ``lines`` must not exist.
    """
    folder = work_dir.rstrip("/")
    import_rows_to_text(source, f"{folder}/lines", f"{folder}/rejects")
    catalog.create_table(spark, table)
    # Numbered once, so that the load's checks agree on the numbers.
    lines = spark.read.text(f"{folder}/lines").withColumn("line_id", F.monotonically_increasing_id()).transform(checkpointed)
    loaded = export_into_table(spark, lines, table, folder).select(
        F.col("emp_id").alias("_id"), F.col("emp_department").alias("new_department"), F.col("salary").alias("new_salary"))
    rejects = spark.read.parquet(f"{folder}/rejects").select(F.col("emp_id").alias("_rejected"))
    same = F.col("emp_department").eqNullSafe(F.col("new_department")) & F.col("salary").eqNullSafe(F.col("new_salary"))
    outcome = (F.when(F.col("_rejected").isNotNull(), "not_written").when(F.col("_id").isNull(), "refused")
               .when(same, "same").otherwise("changed"))
    return (source.join(loaded, F.col("emp_id") == F.col("_id"), "left")
            .join(rejects, F.col("emp_id") == F.col("_rejected"), "left")
            .select("emp_id", outcome.alias("outcome"), "new_department", "new_salary"))


def employee_transfer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the employee table to a second table through text files and report which rows arrive unchanged."""
    database = "employees_" + uuid.uuid4().hex[:12]
    catalog.create_database(spark, database, fresh_dir(spark, "employee_copy_db"))
    return transfer_and_compare(spark, read_table(spark, data_dir, "employee"), fresh_dir(spark, "employee_transfer"),
                                f"`{database}`.`employee_copy`")


def import_table(spark: SparkSession, url: str, table: str, path: str, split_by: str = "emp_id",
                 partitions: int = 1, properties: dict | None = None) -> None:
    """Import a database table over JDBC into a new folder of delimited lines.

    The table is read in ``partitions`` parallel range queries on
    ``split_by``; rows that cannot be written unambiguously go to
    ``path + "_rejects"``.
    """
    from tallyframe.sources import jdbc

    source = jdbc.read_table_parallel(spark, url, table, split_by, partitions, properties)
    import_rows_to_text(source, path, path.rstrip("/") + "_rejects")


def export_table(spark: SparkSession, path: str, url: str, table: str, work_dir: str,
                 partitions: int = 1, properties: dict | None = None) -> None:
    """Load delimited employee files into an existing database table, insert only.

    The target's schema is read first (a missing table fails).  Lines are
    parsed and checked against the target's keys; unloadable lines are
    written with their reason to ``work_dir/attempt-*/quarantine`` and the
    rest are inserted from ``partitions`` parallel tasks.
    """
    from tallyframe.sources import jdbc

    jdbc.table_schema(spark, url, table, properties)
    target = jdbc.read_table_parallel(spark, url, table, "emp_id", partitions, properties)
    # Number the lines once; every check below refers to the same numbering.
    lines = spark.read.text(path).withColumn(
        "line_id", F.monotonically_increasing_id()).transform(checkpointed)
    rows, quarantine = emp.loadable_rows(emp.parse_employee_lines(lines), target)
    quarantine.write.mode("errorifexists").parquet(
        f"{work_dir.rstrip('/')}/{attempt_name()}/quarantine")
    jdbc.append_rows(rows.select("emp_id", "emp_department", "salary"), url, table, partitions,
                     properties)


def department_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department as stored: employees, salaries known, and their total, mean, min and max.

    Departments are not cleaned (spelling variants stay separate); NULL is
    its own group.  A department holding a large share of the rows is
    pre-aggregated in every task before the shuffle.
    """
    employees = read_table(spark, data_dir, "employee")
    return employees.groupBy("emp_department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("salary").alias("salaries"),
        F.sum("salary").cast("bigint").alias("total_salary"),
        F.avg("salary").alias("mean_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"))


# Reference SQL (DuckDB dialect) over views export_lines and employee.

_PARSE_EXPORT_SQL = r"""
p0 AS (SELECT line_id, value, string_split(regexp_replace(value, '\r$', ''), ',') AS f
       FROM export_lines),
p1 AS (SELECT *,
         len(f) = 3 AS three,
         f[1] IN ('null', '') OR (regexp_matches(f[1], '^-?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AS id_ok,
         f[3] IN ('null', '') OR (regexp_matches(f[3], '^-?[0-9]+$') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) AS sal_ok
       FROM p0),
p AS (SELECT line_id,
        CASE WHEN value IS NULL THEN 'missing' WHEN NOT three THEN 'bad_field_count'
             WHEN NOT (id_ok AND sal_ok) THEN 'bad_number' ELSE 'ok' END AS status, f
      FROM p1),
parsed AS (SELECT line_id,
             CASE WHEN status = 'ok' AND f[1] NOT IN ('null', '') THEN f[1]::BIGINT END AS emp_id,
             CASE WHEN status = 'ok' AND f[2] <> 'null' THEN f[2] END AS emp_department,
             CASE WHEN status = 'ok' AND f[3] NOT IN ('null', '') THEN f[3]::INTEGER END AS salary,
             status
           FROM p)"""

EXPORT_LINE_PARSE_SQL = "WITH " + _PARSE_EXPORT_SQL + "\nSELECT * FROM parsed"

EMPLOYEE_CONSTRAINT_VIOLATIONS_SQL = "WITH " + _PARSE_EXPORT_SQL + r""",
ok AS (SELECT * FROM parsed WHERE status = 'ok')
SELECT line_id, 'null_key' AS violation, emp_id FROM ok WHERE emp_id IS NULL
UNION ALL
SELECT line_id, 'repeated_key', emp_id FROM ok
WHERE emp_id IN (SELECT emp_id FROM ok WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) > 1)
UNION ALL
SELECT line_id, 'key_in_target', emp_id FROM ok WHERE emp_id IN (SELECT emp_id FROM employee)
UNION ALL
SELECT line_id, 'department_too_long', emp_id FROM ok WHERE length(emp_department) > 50"""

TABLE_IMPORT_SQL = r"""
SELECT emp_id, emp_id::VARCHAR || ',' || coalesce(emp_department, 'null') || ','
       || coalesce(salary::VARCHAR, 'null') AS line
FROM employee
WHERE emp_department IS NULL OR NOT regexp_matches(emp_department, '[,\r\n]')"""

EMPLOYEE_TRANSFER_RECONCILE_SQL = r"""
WITH n AS (SELECT *, CASE WHEN regexp_matches(emp_department, '[,\r\n]') THEN 'not_written'
                          WHEN length(emp_department) > 50 THEN 'refused'
                          WHEN emp_department = 'null' THEN 'changed' ELSE 'same' END AS outcome FROM employee)
SELECT emp_id, outcome, CASE WHEN outcome = 'same' THEN emp_department END AS new_department,
       CASE WHEN outcome IN ('same', 'changed') THEN salary END AS new_salary
FROM n"""

TABLE_EXPORT_SQL = "WITH " + _PARSE_EXPORT_SQL + r""",
ok AS (SELECT * FROM parsed WHERE status = 'ok'),
bad AS (SELECT line_id FROM ok WHERE emp_id IS NULL
        OR emp_id IN (SELECT emp_id FROM ok WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) > 1)
        OR emp_id IN (SELECT emp_id FROM employee)
        OR length(emp_department) > 50)
SELECT emp_id, emp_department, salary FROM employee
UNION ALL
SELECT emp_id, emp_department, salary FROM ok WHERE line_id NOT IN (SELECT line_id FROM bad)"""

EMPLOYEE_TABLE_CREATE_APPEND_SQL = r"""
WITH m AS (SELECT median(emp_id) AS med FROM employee),
b1 AS (SELECT * FROM employee WHERE emp_id < (SELECT med FROM m)),
b2 AS (SELECT * FROM employee WHERE NOT coalesce(emp_id < (SELECT med FROM m), false)),
ok1 AS (SELECT NOT EXISTS (SELECT 1 FROM b1 WHERE emp_id IS NULL OR length(emp_department) > 50)
          AND (SELECT count(*) = count(DISTINCT emp_id) FROM b1) AS ok),
ok2 AS (SELECT NOT EXISTS (SELECT 1 FROM b2 WHERE emp_id IS NULL OR length(emp_department) > 50
                           OR (emp_id IN (SELECT emp_id FROM b1) AND (SELECT ok FROM ok1)))
          AND (SELECT count(*) = count(DISTINCT emp_id) FROM b2) AS ok)
SELECT emp_id, emp_department, salary FROM b1 WHERE (SELECT ok FROM ok1)
UNION ALL
SELECT emp_id, emp_department, salary FROM b2 WHERE (SELECT ok FROM ok2)"""

DEPARTMENT_SALARY_SUMMARY_SQL = """
SELECT emp_department, count(*)::BIGINT AS employees, count(salary)::BIGINT AS salaries,
       sum(salary)::BIGINT AS total_salary, avg(salary) AS mean_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM employee GROUP BY emp_department"""
