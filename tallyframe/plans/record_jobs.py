"""Record, chart-series and statistics jobs over ``students`` and ``patients``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import records as rec
from tallyframe.operators.classify import patient_features, train_and_predict
from tallyframe.operators.itemsets import label_rules
from tallyframe.session import checkpointed, fresh_dir
from tallyframe.sources.tables import read_table

log = logging.getLogger(__name__)


def student_record_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students in the record shape ``Name, ID, Age, Marks``."""
    return rec.project(read_table(spark, data_dir, "students"),
                       {"name": "Name", "student_id": "ID", "age": "Age", "marks": "Marks"})


def patient_status_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in the status shape ``Patient_Age, Gender, Symptoms, Patient_Status``."""
    return rec.project(read_table(spark, data_dir, "patients"),
                       {"patient_id": "patient_id", "patient_age": "Patient_Age",
                        "gender": "Gender", "symptoms": "Symptoms",
                        "patient_status": "Patient_Status"})


def marks_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar of mathematics marks per student, positioned by student id."""
    return rec.bar_series(read_table(spark, data_dir, "students"), "student_id", "name",
                          "marks_math")


def marks_scatter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mathematics against science marks, one labelled point per student."""
    return rec.scatter_series(read_table(spark, data_dir, "students"), "student_id",
                              "marks_math", "marks_science", "name")


def patient_symptom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct patients naming each symptom (lower-cased, trimmed)."""
    return rec.items_per_key(read_table(spark, data_dir, "patients"), "patient_id",
                             "symptoms", "symptom", "patients")


def symptom_status_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of symptoms that at least one patient in a hundred has together with a status, and how telling they are."""
    patients = read_table(spark, data_dir, "patients").select(
        F.array_distinct(rec.items_of(F.col("symptoms"))).alias("symptoms"), "patient_status")
    rules = label_rules(patients, "symptoms", "patient_status", count="patients")
    return rules.withColumn("symptoms", F.concat_ws(", ", "symptoms"))


def science_marks_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of science marks on mathematics marks."""
    return rec.linear_fit(read_table(spark, data_dir, "students"), "marks_math",
                          "marks_science")


def patient_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted status for every patient from a model trained outside the held-out fifth.

    The held-out accuracy is written beside the run's other outputs and
    logged.
    """
    patients = read_table(spark, data_dir, "patients")
    features = patient_features(patients).transform(checkpointed)
    held_out = F.pmod(F.col("patient_id"), F.lit(5)) == 0
    predictions, accuracy = train_and_predict(features, held_out)
    predictions = predictions.transform(checkpointed)
    report = accuracy.collect()[0]
    accuracy.write.mode("errorifexists").parquet(fresh_dir(spark, "patient_status_accuracy"))
    log.info("patient status held-out accuracy %s of %s", report["accuracy"], report["held_out"])
    return predictions


# Reference SQL (DuckDB dialect) over views students and patients.

STUDENT_RECORD_FRAME_SQL = """
SELECT name AS "Name", student_id AS "ID", age AS "Age", marks AS "Marks" FROM students"""

PATIENT_STATUS_FRAME_SQL = """
SELECT patient_id, patient_age AS "Patient_Age", gender AS "Gender", symptoms AS "Symptoms",
       patient_status AS "Patient_Status" FROM patients"""

MARKS_BAR_SERIES_SQL = """
SELECT student_id, (row_number() OVER (ORDER BY student_id))::BIGINT AS position,
       name AS label, marks_math AS height FROM students"""

MARKS_SCATTER_SERIES_SQL = """
SELECT student_id, marks_math AS x, marks_science AS y, name AS label FROM students
WHERE marks_math IS NOT NULL AND marks_science IS NOT NULL"""

PATIENT_SYMPTOM_COUNTS_SQL = """
WITH items AS (SELECT DISTINCT patient_id, lower(trim(item, ' ')) AS symptom
               FROM (SELECT patient_id, unnest(string_split(symptoms, ',')) AS item
                     FROM patients WHERE symptoms IS NOT NULL))
SELECT symptom, count(*)::BIGINT AS patients FROM items WHERE symptom <> '' GROUP BY symptom"""

SCIENCE_MARKS_REGRESSION_SQL = """
SELECT count(*)::BIGINT AS n, regr_slope(marks_science, marks_math) AS slope,
       regr_intercept(marks_science, marks_math) AS intercept,
       CASE WHEN var_pop(marks_math) > 0 THEN regr_r2(marks_science, marks_math) END AS r2
FROM students WHERE marks_math IS NOT NULL AND marks_science IS NOT NULL"""
