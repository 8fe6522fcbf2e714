"""Spells: unbroken runs of calendar days.

Rows are counted per key and day first, so what a key contributes to the
window that follows is one row per day, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_spells(rows: DataFrame, keys: list, day: str = "day", count: str = "rows") -> DataFrame:
    """``(keys..., first_day, last_day, days, count)`` for each longest run of consecutive days.

    Every row of ``rows`` marks its ``day`` for its keys; rows without a day
    are ignored.  A single day is a spell too.  ``count`` is the number of
    rows within the spell.
    """
    daily = rows.where(F.col(day).isNotNull()).groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_n"))
    # Within a run the day number and the row number grow together.
    run = F.unix_date(day) - F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    return daily.withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("days"), F.sum("_n").cast("bigint").alias(count)).drop("_run")
