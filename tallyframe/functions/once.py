"""Keep derived columns from being recomputed by pushed-down filters.

Catalyst pushes a filter on a derived column below the projection that
derives it and substitutes the column's whole expression into the filter,
once per reference.  For parse results built from a split or regular
expression that multiplies the per-row work.  Returning the derived columns
from a one-row generator (``inline`` of a one-element array) keeps later
filters above it, so every row is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: list) -> DataFrame:
    """``df`` with ``columns`` passed through a generator barrier."""
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
