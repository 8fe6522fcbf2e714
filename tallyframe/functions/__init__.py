"""Column expressions shared by the operators."""

from tallyframe.functions.numbers import (
    is_decimal_text,
    is_float_text,
    parse_float32,
    parse_int_text,
)
from tallyframe.functions.once import computed_once
from tallyframe.functions.text import (
    line_array,
    raw_space_tokens,
    space_tokens_of_value,
    whitespace_fields,
    whitespace_tokens,
)

__all__ = [
    "computed_once",
    "is_decimal_text",
    "is_float_text",
    "parse_float32",
    "parse_int_text",
    "line_array",
    "raw_space_tokens",
    "space_tokens_of_value",
    "whitespace_fields",
    "whitespace_tokens",
]
