"""Patient status classification with Spark ML.

Features are the age (with a missing-value flag and a square term so one
linear model can carve out age ranges), a normalized gender and the set of
symptoms.  A multinomial logistic regression is trained on the labelled
rows outside a held-out fifth; training, scoring and the held-out accuracy
are distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.records import items_of


def normalized_gender(gender: Column) -> Column:
    """'male', 'female', 'other' or 'unknown' from loose spellings such as 'F' or ' Female'."""
    g = F.lower(F.trim(gender))
    return (F.when(g.isin("m", "male"), "male").when(g.isin("f", "female"), "female")
            .when(g.isNull() | (g == ""), "unknown").otherwise("other"))


def patient_features(patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """``(key, age, age_missing, age_sq, gender_norm, symptom_set, patient_status)``."""
    mean_age = patients.select(F.avg("patient_age")).scalar()
    return patients.select(
        key,
        F.coalesce(F.col("patient_age"), mean_age).alias("age"),
        F.col("patient_age").isNull().cast("double").alias("age_missing"),
        "patient_status",
        normalized_gender(F.col("gender")).alias("gender_norm"),
        F.array_distinct(items_of(F.col("symptoms"))).alias("symptom_set"),
    ).withColumn("age_sq", F.col("age") * F.col("age") / F.lit(100.0))


def train_and_predict(features: DataFrame, is_held_out: Column, key: str = "patient_id",
                      label: str = "patient_status"):
    """Fit on labelled non-held-out rows; return (predictions, held-out accuracy frame).

    ``predictions`` has ``(key, predicted_status)`` for every row.  The
    accuracy frame has one row ``(held_out, correct, accuracy)`` over the
    labelled held-out rows.
    """
    labelled = features.where(F.col(label).isNotNull())
    train = labelled.where(~is_held_out)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc"),
        StringIndexer(inputCol="gender_norm", outputCol="_gender", handleInvalid="keep"),
        CountVectorizer(inputCol="symptom_set", outputCol="_symptoms", binary=True),
        VectorAssembler(inputCols=["age", "age_sq", "age_missing", "_gender", "_symptoms"],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                           maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    scored = model.transform(features.drop(label).withColumn(label, F.lit(labels[0])))
    as_name = F.element_at(F.array(*[F.lit(x) for x in labels]),
                           F.col("prediction").cast("int") + 1)
    predictions = scored.select(key, as_name.alias("predicted_status"))
    held = labelled.where(is_held_out).select(key, label).join(predictions, key)
    accuracy = held.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count(F.when(F.col(label) == F.col("predicted_status"), 1)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("held_out"))
    return predictions, accuracy
