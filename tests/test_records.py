"""Record projections, chart series, symptom counts, regression and classifier."""

from __future__ import annotations

import os
import random
from itertools import chain, combinations

from pyspark.sql import functions as F

from tallyframe.operators import records as rec
from tallyframe.operators.classify import patient_features, train_and_predict
from tallyframe.operators.itemsets import label_rules
from tallyframe.plans import record_jobs

# Students and their marks, made up for the tests.
STUDENTS = [("Ilse", 7.0, 31.0, 12.5), ("Tomek", 19.0, 18.5, 64.0), ("Noor", 23.0, 44.0, 71.25)]
MARKS = [(1, "Ilse", 12.5, 40.0), (2, "Tomek", 64.0, 33.5), (3, "Noor", 71.25, 58.0)]


def test_projection_keeps_values(spark):
    df = spark.createDataFrame(STUDENTS, "name string, id double, age double, marks double")
    out = rec.project(df, {"name": "Name", "id": "ID", "age": "Age", "marks": "Marks"})
    assert out.columns == ["Name", "ID", "Age", "Marks"]
    assert [tuple(r) for r in out.collect()] == STUDENTS


def test_bar_and_scatter_series(spark):
    df = spark.createDataFrame(MARKS + [(5, None, None, 70.0)],
                               "student_id long, name string, marks_math double, marks_science double")
    bars = {r["student_id"]: (r["position"], r["label"], r["height"])
            for r in rec.bar_series(df, "student_id", "name", "marks_math").collect()}
    assert bars[1] == (1, "Ilse", 12.5) and bars[5] == (4, None, None)
    points = rec.scatter_series(df, "student_id", "marks_math", "marks_science", "name").collect()
    assert sorted((r["x"], r["y"], r["label"]) for r in points) == sorted(
        (m, s, n) for _, n, m, s in MARKS)


def test_symptoms_are_counted_once_per_patient(spark):
    rows = [(1, "Hiccups, Itch"), (2, "hiccups ,  hiccups,"), (3, None), (4, ""), (5, "Stiff Neck")]
    df = spark.createDataFrame(rows, "patient_id long, symptoms string")
    got = {r["symptom"]: r["patients"]
           for r in rec.items_per_key(df, "patient_id", "symptoms", "symptom", "patients").collect()}
    assert got == {"hiccups": 2, "itch": 1, "stiff neck": 1}


def rules_by_hand(rows, least_share):
    """Every set of items with every label, counted one by one."""
    rows = [(set(items or []), label) for items, label in rows if label is not None]
    every = sorted(set().union(*[items for items, _ in rows])) if rows else []
    out = {}
    for chosen in chain.from_iterable(combinations(every, k) for k in range(1, len(every) + 1)):
        having = [label for items, label in rows if items.issuperset(chosen)]
        for label in set(having):
            n, share = having.count(label), sum(other == label for _, other in rows) / len(rows)
            if n / len(rows) >= least_share:
                out[chosen, label] = (len(having), n, n / len(having), n / len(having) / share)
    return out


def test_rules_equal_a_count_of_all_subsets(spark):
    rng = random.Random(11)
    items = ["i", "itch", "l", "é", "hiccups", "stiff neck"]
    rows = [([x for x in items if rng.random() < 0.5], rng.choice(["home", "stays", "l"])) for _ in range(697)]
    rows += [([], "home"), (None, "stays"), (["itch"], None), (["rare"], "home")]
    for part, share in ((rows, 0.01), (rows[:100], 0.05), ([], 0.01), ([(["itch"], None)], 0.01)):
        df = spark.createDataFrame(part, "found array<string>, label string")
        got = {(tuple(r["found"]), r["label"]): tuple(r)[2:] for r in label_rules(df, "found", "label", share).collect()}
        want = rules_by_hand(part, share)
        assert got.keys() == want.keys()
        assert all(abs(a - b) < 1e-9 for key in want for a, b in zip(got[key], want[key]))


def test_symptom_rules_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        patients = spark.read.parquet(os.path.join(data_root, folder, "patients.parquet")).collect()
        rows = [([s.strip(" ").lower() for s in (p["symptoms"] or "").split(",") if s.strip(" ")], p["patient_status"])
                for p in patients]
        got = record_jobs.symptom_status_rules(spark, os.path.join(data_root, folder)).collect()
        want = rules_by_hand(rows, 0.01)
        assert {(r["symptoms"], r["patient_status"]): (r["patients"], r["matching"]) for r in got} == {
            (", ".join(chosen), status): counts[:2] for (chosen, status), counts in want.items()}


def test_regression_with_equal_x_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = rec.linear_fit(df, "x", "y").first()
    assert r["n"] == 2 and r["slope"] is None and r["intercept"] is None and r["r2"] is None
    line = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], "x double, y double")
    r = rec.linear_fit(line, "x", "y").first()
    assert abs(r["slope"] - 2.0) < 1e-12 and abs(r["intercept"] - 1.0) < 1e-12
    assert abs(r["r2"] - 1.0) < 1e-12


def test_classifier_beats_the_quality_bar(spark, data_root):
    patients = spark.read.parquet(os.path.join(data_root, "sf0.1", "patients.parquet"))
    features = patient_features(patients).checkpoint(eager=True)
    predictions, accuracy = train_and_predict(features, F.pmod(F.col("patient_id"), 5) == 0)
    report = accuracy.first()
    assert report["held_out"] >= 200
    assert report["accuracy"] >= 0.45
    assert predictions.count() == patients.count()
    statuses = {r[0] for r in predictions.select("predicted_status").distinct().collect()}
    assert statuses <= {"Admitted", "Discharged", "Under Observation", "Critical"}


def test_classifier_job_covers_every_patient(spark, sf001):
    out = record_jobs.patient_status_classifier(spark, sf001)
    assert out.where(F.col("predicted_status").isNull()).count() == 0
    assert out.select("patient_id").distinct().count() == out.count()
