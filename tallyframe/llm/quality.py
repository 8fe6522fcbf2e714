"""Text quality by ordinal regression on graded ratings, and the selection by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import unused
from tallyframe.llm.ordinal import fit_labelled, grading
from tallyframe.sources.tables import read_table

#: A document is kept from this probability of a rating above the lowest.
KEEP_FROM = 0.5


def with_rating(docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                name: str = "rating") -> DataFrame:
    """``docs`` and a struct ``name`` of expected rating and tail probabilities.

    The model is fitted on the texts of ``labelled`` whose ``doc_id`` has a grade in the column
    ``quality`` of ``labels``; 0 is the lowest.  Without any grade the struct's fields are null.
    """
    model = fit_labelled(labelled, labels, "quality")
    return docs.withColumn(name, grading(model, F.col("text")))


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that rate above the lowest grade, with their columns as they were."""
    name = unused(docs, "rating")
    graded = with_rating(docs, docs, labels, name)
    good = F.coalesce(F.col(name)["tails"][0] >= KEEP_FROM, F.lit(True))
    return graded.where(good).drop(name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its expected rating, the probability of a rating above the lowest, and ``keep``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = with_rating(docs, docs, read_table(spark, data_dir, "labels"))
    good = F.col("rating")["tails"][0]
    return graded.select("doc_id", F.col("rating")["expected"].alias("expected_rating"),
                         good.alias("good_probability"),
                         F.coalesce(good >= KEEP_FROM, F.lit(True)).alias("keep"))
