"""Series of measurements: days filled in between others, and values that stand out from their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_positions

#: Rows that one task compares at a time in a window.
BLOCK_ROWS = 20_000


def fill_days(daily: DataFrame, key: str, day: str, count: str, value: str) -> DataFrame:
    """``daily`` with a row for each day from a key's first to its last.

    ``daily`` has one row per key and day.  An added day has the count 0 and the value on the straight
    line between those of the nearest days around it.
    """
    following = Window.partitionBy(key).orderBy(day)
    gap = F.coalesce(F.datediff("_next_day", day), F.lit(1))
    rise = F.coalesce(F.col("_next") - F.col(value), F.lit(0.0))
    return (daily.withColumns({"_next_day": F.lead(day).over(following), "_next": F.lead(value).over(following)})
            .select("*", F.explode(F.sequence(F.lit(0), gap - 1)).alias("_step"))
            .select(key, F.date_add(day, F.col("_step")).alias(day),
                    F.when(F.col("_step") == 0, F.col(count)).otherwise(0).alias(count),
                    (F.col(value) + rise * F.col("_step") / gap).alias(value)))


def _median(values: Column) -> Column:
    """The median of a non-empty array; of an even number of values the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def stand_outs(rows: DataFrame, key: str, order_by: list, value: str, around: int = 5, times: float = 3.0,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows whose ``value`` is far from those of the ``around`` rows before and after it of the same key.

    Adds ``expected``, the median of the row and its neighbours, and ``spread``, 1.4826 times the median
    distance from it (the standard deviation if values are normal).  A row stands out if it differs by more
    than ``times`` the spread.  ``order_by`` makes a key's order total.  All rows are sorted and cut into
    blocks that overlap by ``around`` rows, so a key with very many rows is spread over tasks.
    """
    placed = with_positions(rows, [key, *order_by], name="_at")
    block = [F.floor((F.col("_at") + shift) / block_rows) for shift in (-around, 0, around)]
    window = Window.partitionBy("_block", key).orderBy("_at").rowsBetween(-around, around)
    near = (placed.select("*", block[1].alias("_home"), F.explode(F.array_distinct(F.array(*block))).alias("_block"))
            .withColumn("_near", F.collect_list(value).over(window)).where("_block = _home"))
    judged = (near.withColumn("expected", _median(F.col("_near")))
              .withColumn("spread", 1.4826 * _median(F.transform("_near", lambda x: F.abs(x - F.col("expected"))))))
    return (judged.where(F.abs(F.col(value) - F.col("expected")) > times * F.col("spread"))
            .select(*rows.columns, "expected", "spread"))
