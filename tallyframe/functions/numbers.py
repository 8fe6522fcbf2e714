"""Strict number syntax checks and parses.

Text is validated with a regular expression before it is cast, so a value is
either parsed exactly or marked bad; Spark's lenient casts (which trim
spaces and accept other spellings) never see unchecked text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Special floating-point spellings accepted next to decimals.
FLOAT_SPECIALS = ("NaN", "Infinity", "-Infinity")
# Integer with an optional sign and ASCII digits only.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Integer with an optional minus and ASCII digits only.
MINUS_INT_PATTERN = r"^-?[0-9]+\z"

_INT_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def is_decimal_text(text: Column) -> Column:
    """True when text is a plain decimal number (no NaN or Infinity)."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_float_text(text: Column, specials=FLOAT_SPECIALS) -> Column:
    """True when text is a decimal number or one of the special spellings."""
    return is_decimal_text(text) | F.coalesce(text.isin(*specials), F.lit(False))


def parse_float32(text: Column) -> Column:
    """Text rounded to the nearest 32-bit float (NULL unless it parses)."""
    return text.try_cast("float")


def parse_int_text(text: Column, width: str = "int", pattern: str = SIGNED_INT_PATTERN) -> Column:
    """Text as a 64-bit integer when it matches ``pattern`` and fits ``width``.

    ``width`` is ``"int"`` (32-bit) or ``"bigint"`` (64-bit); the result is
    NULL otherwise.
    """
    lo, hi = _INT_RANGES[width]
    as_long = F.when(text.rlike(pattern), text.try_cast("bigint"))
    return F.when(as_long.between(lo, hi), as_long)
