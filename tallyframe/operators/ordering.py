"""Distributed 1-based positions in a total order.

``row_number()`` over a window with no partition (or a hot partition key)
funnels every row of a group through one task.  Instead the rows are
range-sorted across all tasks, materialized once so every later read sees
the same partitions, and each row's position is its index among its group's rows in its sorted
partition plus the number of rows of its group in earlier partitions.  Only
one count per (partition, group) pair travels to compute the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tallyframe.session import checkpointed

PART, _MONO = "_part", "_mono"


def sorted_snapshot(df: DataFrame, order_by: list, group_by: list | None = None,
                    partitions: int | None = None) -> DataFrame:
    """``df`` range-sorted by groups then ``order_by``, checkpointed.

    The checkpoint pins the partitioning so that repeated reads (counting,
    numbering, writing) agree row for row.  Reading its partitions in order
    yields the rows in sorted order.  With ``partitions``, so many tasks sort,
    instead of as many as the session's settings give.
    """
    order = list(group_by or []) + list(order_by)
    ordered = df.sort(*order) if partitions is None else (
        df.repartitionByRange(partitions, *order).sortWithinPartitions(*order))
    return (ordered
            .withColumn(PART, F.spark_partition_id())
            .withColumn(_MONO, F.monotonically_increasing_id())
            .transform(checkpointed))


def number_snapshot(snapshot: DataFrame, group_by: list | None = None,
                    name: str = "position") -> DataFrame:
    """Number the rows of a ``sorted_snapshot`` from 1 within each group."""
    group_by = list(group_by or [])
    # Within a sorted partition a group's rows are contiguous, so a row's
    # index in its group there is its id minus the group's first id.
    counts = snapshot.groupBy(PART, *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_MONO).alias("_first"))
    earlier = Window.partitionBy(*group_by).orderBy(PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(PART, *group_by, "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # Join null-safely so rows whose group value is NULL keep their position.
    right = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in [PART, *group_by]],
                           "_first", "_offset")
    cond = [snapshot[c].eqNullSafe(right[f"_o_{c}"]) for c in [PART, *group_by]]
    numbered = snapshot.join(right, cond, "inner")
    position = F.col("_offset") + (F.col(_MONO) - F.col("_first")) + 1
    return numbered.withColumn(name, position.cast("bigint")).drop(
        PART, _MONO, "_offset", "_first", *[f"_o_{c}" for c in [PART, *group_by]])


def with_positions(df: DataFrame, order_by: list, group_by: list | None = None,
                   name: str = "position") -> DataFrame:
    """``df`` plus a BIGINT column ``name`` numbering rows from 1.

    Rows are numbered in ``order_by`` order within each ``group_by`` group
    (the whole frame when no groups are given).  ``order_by`` must make the
    order total, otherwise ties are numbered arbitrarily.
    """
    return number_snapshot(sorted_snapshot(df, order_by, group_by), group_by, name)


def with_running_sum(df: DataFrame, order_by: list, value: str, name: str) -> DataFrame:
    """``df`` plus ``name``, the sum of the BIGINT column ``value`` over all earlier rows.

    Sums within the sorted partitions are shifted by the totals of the
    partitions before them.  ``order_by`` must make the order total.
    """
    snapshot = sorted_snapshot(df, order_by)
    totals = snapshot.groupBy(PART).agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(PART, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(PART).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, -1)
    summed = snapshot.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(shifts, PART)
    return summed.withColumn(name, F.col("_shift") + F.col("_within")).drop(PART, _MONO, "_within", "_shift")
