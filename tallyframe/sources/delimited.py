"""Comma-delimited records typed by a target table's schema.

The format has no header, no quoting and no escaping; the text ``null``
stands for NULL in any column, and an empty field is NULL in a numeric
column but the empty string in a text column.  Integers are an optional
``-`` and ASCII digits and must fit the column's width.  One trailing CR of
a line is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.numbers import MINUS_INT_PATTERN, parse_int_text
from tallyframe.functions.once import computed_once

OK, MISSING, BAD_FIELD_COUNT, BAD_NUMBER = "ok", "missing", "bad_field_count", "bad_number"
_WIDTHS = {T.IntegerType: "int", T.LongType: "bigint"}


def _typed_field(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, ok) of one field for a column of ``data_type``."""
    width = _WIDTHS.get(type(data_type))
    if width is None:
        if not isinstance(data_type, T.StringType):
            raise TypeError(f"unsupported column type {data_type.simpleString()}")
        return F.when(text != "null", text), F.lit(True)
    is_null = (text == "null") | (text == "")
    value = parse_int_text(text, width, MINUS_INT_PATTERN)
    return F.when(~is_null, value).cast(data_type), is_null | value.isNotNull()


def parse_delimited(df: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """``df`` plus one typed column per ``schema`` field and ``status``.

    ``status`` is 'missing' for a NULL line, 'bad_field_count' unless the
    line has exactly as many comma fields as the schema, 'bad_number' when a
    numeric field does not parse, else 'ok'.  Typed values are NULL unless
    the status is 'ok'.
    """
    fields = F.split(F.regexp_replace(F.col(value), r"\r\z", ""), ",", -1)
    typed = [_typed_field(F.get(fields, i), f.dataType) for i, f in enumerate(schema.fields)]
    all_ok = F.lit(True)
    for _, ok in typed:
        all_ok = all_ok & ok
    status = (F.when(F.col(value).isNull(), MISSING)
              .when(F.size(fields) != len(schema.fields), BAD_FIELD_COUNT)
              .when(~all_ok, BAD_NUMBER)
              .otherwise(OK))
    parsed = df.withColumn("status", status)
    good = F.col("status") == OK
    out = parsed.withColumns({f.name: F.when(good, val).cast(f.dataType)
                              for f, (val, _) in zip(schema.fields, typed)})
    return computed_once(out, ["status"] + [f.name for f in schema.fields])


def delimited_line(*columns: Column) -> Column:
    """Fields joined by commas, NULL written as ``null``, numbers in plain decimal."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("null")) for c in columns])


def has_delimiter(text: Column) -> Column:
    """True when text holds a comma, CR or LF (NULL counts as false)."""
    return F.coalesce(text.rlike("[,\r\n]"), F.lit(False))
