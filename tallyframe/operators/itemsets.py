"""Association rules from sets of items to a label.

Frequent sets of any size come from Spark's parallel FP-growth: each task
mines the sets that end in its own items, from prefix trees that hold equal
sets once, so neither all rows nor all sets meet in one place.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_rules(rows: DataFrame, items: str, label: str, least_share: float = 0.01,
                count: str = "rows") -> DataFrame:
    """``(items, label, count, matching, confidence, lift)`` for frequent sets with a label.

    ``rows`` has an array of distinct strings ``items`` and a string
    ``label``; rows without a label are left out, and those without items
    count for the totals only.  A set of one or more items is listed with
    every label that it shares with at least ``least_share`` of the rows.
    ``items`` is ordered by bytes.  ``count`` is the number of rows that hold
    the set, whatever their label, ``matching`` the number of those with the
    label.  ``confidence`` is the share of the latter and ``lift`` its ratio
    to the label's share of all rows.
    """
    labelled = rows.where(F.col(label).isNotNull())
    total = labelled.count()
    # Half a row below the bound, so that rounding can't move it.
    needed = max(ceil(Fraction(str(least_share)) * total), 1) - 0.5
    # The label travels as one more item, told apart by its first character.
    marked = labelled.select(F.concat(
        F.transform(F.coalesce(items, F.array().cast("array<string>")), lambda item: F.concat(F.lit("i"), item)),
        F.array(F.concat(F.lit("l"), F.col(label)))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min(needed / max(total, 1), 1.0)).fit(marked).freqItemsets

    labels = F.filter("items", lambda item: item.startswith("l"))
    sets = found.select(
        F.array_sort(F.transform(F.filter("items", lambda item: item.startswith("i")),
                                 lambda item: F.substr(item, F.lit(2)))).alias(items),
        F.substr(F.get(labels, 0), F.lit(2)).alias(label), "freq")
    whole = sets.where(F.col(label).isNull()).select(items, F.col("freq").alias(count))
    shares = sets.where(F.size(items) == 0).select(label, (F.col("freq") / F.lit(total)).alias("_share"))
    matching = sets.where(F.col(label).isNotNull() & (F.size(items) > 0)).withColumnRenamed("freq", "matching")
    confidence = F.col("matching") / F.col(count)
    return matching.join(whole, items).join(shares, label).select(
        items, label, count, "matching", confidence.alias("confidence"),
        (confidence / F.col("_share")).alias("lift"))
