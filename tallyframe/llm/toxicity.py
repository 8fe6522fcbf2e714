"""Severity of abusive language by ordinal regression, and the filter on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import unused
from tallyframe.llm.ordinal import fit_labelled, grading
from tallyframe.sources.tables import read_table

#: A document counts as toxic from this probability of a severity above 0.
TOXIC_FROM = 0.3


def with_severity(docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                  name: str = "severity") -> DataFrame:
    """``docs`` and a struct ``name`` of expected severity and tail probabilities.

    The model is fitted on the texts of ``labelled`` whose ``doc_id`` has a grade in the column
    ``toxic`` of ``labels``.  Without any grade the struct's fields are null.
    """
    model = fit_labelled(labelled, labels, "toxic")
    return docs.withColumn(name, grading(model, F.col("text")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with their columns as they were."""
    name = unused(docs, "severity")
    graded = with_severity(docs, docs, labels, name)
    toxic = F.coalesce(F.col(name)["tails"][0] >= TOXIC_FROM, F.lit(False))
    return graded.where(~toxic).drop(name)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its expected severity, the probability of any toxicity, and the decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = with_severity(docs, docs, read_table(spark, data_dir, "labels"))
    likely = F.col("severity")["tails"][0]
    return graded.select("doc_id", F.col("severity")["expected"].alias("expected_severity"),
                         likely.alias("toxic_probability"),
                         F.coalesce(likely >= TOXIC_FROM, F.lit(False)).alias("toxic"))
