"""Employee line parsing, load checks, import lines and table loads."""

from __future__ import annotations

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import employees as emp
from tallyframe.plans import employee_jobs
from tallyframe.session import fresh_dir
from tallyframe.sources import catalog

SCHEMA = "emp_id long, emp_department string, salary int"


# Employee rows and delimited lines below are made up for the tests.


def lines(spark, values):
    rows = [(i + 1, "f.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def test_parse_statuses_and_values(spark):
    values = ["10,Dyes,4150", "40,,", "30,null,null\r", "1,a,b,c", "", None, "45k,x,1",
              "2, HR,3", "3,x,45k", " 5,x,1", "6,x,99999999999", "null,x,1"]
    got = {r["line_id"]: (r["status"], r["emp_id"], r["emp_department"], r["salary"])
           for r in emp.parse_employee_lines(lines(spark, values)).collect()}
    assert got[1] == ("ok", 10, "Dyes", 4150)
    assert got[2] == ("ok", 40, "", None)
    assert got[3] == ("ok", 30, None, None)
    assert got[4][0] == "bad_field_count" and got[5][0] == "bad_field_count"
    assert got[6][0] == "missing"
    assert got[7][0] == "bad_number" and got[9][0] == "bad_number"
    assert got[8] == ("ok", 2, " HR", 3)
    assert got[10][0] == "bad_number" and got[11][0] == "bad_number"
    assert got[12] == ("ok", None, "x", 1)


def test_one_violation_of_each_kind(spark):
    parsed = emp.parse_employee_lines(lines(spark, [
        "null,a,1", "7,b,1", "7,c,1", "10,d,1", "11," + "x" * 51 + ",1", "12," + "é" * 50 + ",1"]))
    target = spark.createDataFrame([(10, "Dyes", 1)], SCHEMA)
    got = sorted((r["line_id"], r["violation"]) for r in emp.violations(
        parsed.where(F.col("status") == "ok"), target).collect())
    assert got == [(1, "null_key"), (2, "repeated_key"), (3, "repeated_key"),
                   (4, "key_in_target"), (5, "department_too_long")]


def test_import_lines_round_trip(spark):
    rows = [(10, "Dyes", 4150), (20, "Looms", 3975), (30, None, None), (50, "a,b", 1)]
    out = fresh_dir(spark, "import-test")
    employee_jobs.import_rows_to_text(spark.createDataFrame(rows, SCHEMA), out + "/lines",
                                      out + "/rejects")
    got = {r["emp_id"]: r["line"] for r in employee_jobs.read_imported_lines(spark, out + "/lines").collect()}
    assert got == {10: "10,Dyes,4150", 20: "20,Looms,3975", 30: "30,null,null"}
    assert [r["emp_id"] for r in spark.read.parquet(out + "/rejects").collect()] == [50]
    with pytest.raises(Exception):
        employee_jobs.import_rows_to_text(spark.createDataFrame(rows, SCHEMA), out + "/lines",
                                          out + "/rejects2")


def _target(spark, rows):
    database = "t_" + uuid.uuid4().hex[:10]
    catalog.create_database(spark, database, fresh_dir(spark, "db"))
    table = f"`{database}`.`employee`"
    catalog.create_table(spark, table)
    catalog.append_rows(spark.createDataFrame(rows, SCHEMA), table)
    return table


def test_export_inserts_only_loadable_lines(spark):
    table = _target(spark, [(10, "Dyes", 4150)])
    work = fresh_dir(spark, "export-test")
    data = lines(spark, ["20,Looms,3975", "10,XX,1", "30,a,1", "30,b,2", "40,,", "bad"])
    out = employee_jobs.export_into_table(spark, data, table, work)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(10, "Dyes", 4150), (20, "Looms", 3975), (40, "", None)]
    quarantine = glob.glob(work.removeprefix("file:") + "/attempt-*/quarantine")
    assert len(quarantine) == 1
    reasons = sorted((r["line_id"], r["reason"]) for r in spark.read.parquet(quarantine[0]).collect())
    assert reasons == [(2, "key_in_target"), (3, "repeated_key"), (4, "repeated_key"),
                       (6, "bad_field_count")]
    # Running again with the same work folder inserts nothing twice.
    again = employee_jobs.export_into_table(spark, data, table, work)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_export_requires_existing_table(spark):
    with pytest.raises(ValueError):
        employee_jobs.export_into_table(spark, lines(spark, ["1,a,1"]), "no_such_db.no_table",
                                        fresh_dir(spark, "missing"))


def test_create_and_append_refuses_a_bad_batch(spark):
    rows = [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "x" * 51, 4)]
    out = employee_jobs.create_and_append(spark, spark.createDataFrame(rows, SCHEMA),
                                          "c_" + uuid.uuid4().hex[:10], fresh_dir(spark, "db"))
    # The median key is 2.5: the first batch (1, 2) loads, the second holds an
    # over-long department and is refused whole.
    assert sorted(r["emp_id"] for r in out.collect()) == [1, 2]


def test_exact_median(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 9, 3, None]], "v long")
    assert employee_jobs.exact_median(df, "v") == 4.0


def test_generic_delimited_parse_by_schema(spark):
    from pyspark.sql import types as T

    from tallyframe.sources.delimited import parse_delimited

    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.LongType())])
    df = spark.createDataFrame([(1, "1,x,2"), (2, ",,"), (3, "9999999999,x,1"), (4, "1,null,-3\r")],
                               "line_id long, value string")
    got = {r["line_id"]: (r["status"], r["a"], r["b"], r["c"])
           for r in parse_delimited(df, schema).collect()}
    assert got == {1: ("ok", 1, "x", 2), 2: ("ok", None, "", None), 3: ("bad_number", None, None, None),
                   4: ("ok", 1, None, -3)}
