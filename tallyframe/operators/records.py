"""Record projections, chart series and small statistics over record tables.

The projections rename columns without touching values, so Spark reduces
them to a column-pruned scan.  Chart series keep one point per source row;
bar positions come from a distributed sort rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_positions


def project(df: DataFrame, names: dict) -> DataFrame:
    """Select and rename columns: ``names`` maps source column to output name."""
    return df.select(*[F.col(src).alias(dst) for src, dst in names.items()])


def bar_series(df: DataFrame, key: str, label: str, height: str) -> DataFrame:
    """``(key, position, label, height)``: one bar per row, numbered by ``key``."""
    bars = df.select(key, F.col(label).alias("label"), F.col(height).alias("height"))
    numbered = with_positions(bars, [key])
    return numbered.select(key, "position", "label", "height")


def scatter_series(df: DataFrame, key: str, x: str, y: str, label: str) -> DataFrame:
    """``(key, x, y, label)``: one point per row with both coordinates present."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        key, F.col(x).alias("x"), F.col(y).alias("y"), F.col(label).alias("label"))


def items_of(text: Column) -> Column:
    """The non-empty items of a comma-separated list, trimmed and lower-cased; none for NULL."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ",", -1), lambda item: F.lower(F.trim(item)))
    return F.filter(items, lambda item: item != "")


def list_items(df: DataFrame, key: str, text: str, item: str = "item") -> DataFrame:
    """Distinct ``(key, item)`` from comma-separated lists, trimmed and lower-cased."""
    return df.select(key, F.explode(items_of(F.col(text))).alias(item)).distinct()


def items_per_key(df: DataFrame, key: str, text: str, item: str, name: str) -> DataFrame:
    """``(item, name)``: number of distinct keys naming each list item."""
    pairs = list_items(df, key, text, item)
    return pairs.groupBy(item).agg(F.count(F.lit(1)).alias(name))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``(n, slope, intercept, r2)``: least squares of ``y`` on ``x``.

    Rows missing either value are ignored.  Spark's regression aggregates
    keep running moments per task and merge them, so the fit is one pass.
    Slope, intercept and r2 are NULL when every ``x`` is equal.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    var_x_zero = F.var_pop(F.col(x)) == 0
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.when(~var_x_zero, F.regr_r2(F.col(y), F.col(x))).alias("r2"),
    )
