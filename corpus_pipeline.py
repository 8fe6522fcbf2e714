"""From raw documents to training input: filter, deduplicate, decontaminate, encode.

Each stage reads what its predecessor wrote and works on all of it.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.contamination import without_contaminated
from tallyframe.llm.near_copies import without_copies
from tallyframe.llm.quality import without_poor
from tallyframe.llm.subwords import encode_documents
from tallyframe.llm.toxicity import without_toxic
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of the lowest quality."""
    return without_poor(docs, read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_copies(docs)


def contamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document in distinct sampled ways."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("near copies", near_copies),
    ("benchmark contamination", contamination),
    ("subword encoding", subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each one's result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
