"""Key/value text sinks: one ``key<TAB>value`` line per row.

The sinks write with ``write.text`` rather than the CSV writer, which would
quote empty strings and escape quotes.  Every write refuses a folder that
already exists (Spark's ``errorifexists`` mode).  Keys may contain tabs, so
readers split a line at its last tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_value_line(key: Column, value: Column) -> Column:
    """``key<TAB>value`` with NULLs written as the text ``null``."""
    as_text = [F.coalesce(c.cast("string"), F.lit("null")) for c in (key, value)]
    return F.concat_ws("\t", *as_text)


def write_key_value_text(df: DataFrame, key: str, value: str, path: str,
                         sort: bool = True, single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines into a new folder ``path``.

    With ``sort`` the lines are ordered by the key's UTF-8 bytes across the
    part files (Spark compares strings by their bytes); the sort is a
    distributed range sort, not a single task.  ``single_file`` writes one
    file by reading the sorted partitions in order through one writer task,
    for consumers that expect a single result file.
    """
    lines = df.select(F.col(key).cast("string").alias("_k"),
                      key_value_line(F.col(key), F.col(value)).alias("value"))
    if sort:
        lines = lines.sort("_k")
    out = lines.select("value")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def read_key_value_text(spark: SparkSession, path: str, key: str = "word",
                        value: str = "n") -> DataFrame:
    """Read ``key<TAB>count`` lines back, splitting each at its last tab."""
    raw = spark.read.text(path)
    pattern = r"(?s)^(.*)\t(-?[0-9]+)\z"
    return raw.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias(value),
    )
