"""Distributed positions agree with a single-task row_number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_positions


def test_positions_match_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("g"), F.xxhash64("id").alias("k")).repartition(9)
    got = with_positions(df, ["k"], ["g"])
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    joined = got.join(want, ["g", "k"])
    assert joined.count() == 5000
    assert joined.where(F.col("position") != F.col("want")).count() == 0


def test_positions_without_groups(spark):
    df = spark.range(0, 1000).select(F.xxhash64("id").alias("k")).repartition(5)
    rows = with_positions(df, ["k"]).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 1001))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_positions_with_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 1), (None, 2)],
                               "g string, k int").repartition(3)
    got = {(r["g"], r["k"], r["position"]) for r in with_positions(df, ["k"], ["g"]).collect()}
    assert got == {(None, 1, 1), (None, 2, 2), (None, 3, 3), ("a", 1, 1), ("a", 2, 2)}
