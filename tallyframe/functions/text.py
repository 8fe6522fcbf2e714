"""Line and token rules for text values.

A text value may hold several file lines.  It is cut into lines the way a
line-oriented file reader would: one final terminator (CRLF, LF or CR) is
dropped and the rest is split at every CRLF, LF or CR.  An empty value is one
empty line and NULL has no lines.

Three tokenizers then split each line:

* ``space``: every single U+0020 space separates, empty tokens are dropped.
* ``whitespace``: runs of ASCII whitespace separate; a leading run yields one
  empty token, a trailing run none, a whitespace-only line none and an empty
  line one empty token.
* ``space_raw``: every single space separates and empty tokens between
  adjacent spaces are kept; trailing spaces yield none, a line of only spaces
  yields none and an empty line yields one empty token.

No case folding, trimming or Unicode normalization happens anywhere; a
no-break space is an ordinary character.  All rules are regular-expression
built-ins, so they stay inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators, longest first so CRLF counts once.
LINE_BREAK = r"\r\n|\n|\r"
FINAL_LINE_BREAK = r"(?:\r\n|\n|\r)\z"

# ASCII whitespace that can occur inside one line: space, tab, VT, FF.
INLINE_WHITESPACE = r"[ \t\x0B\f]+"
# ASCII whitespace of a whole value: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"

# The same at the end of the text.  A match starts only where a run does and
# never gives characters back, so long inner runs are scanned once.
FINAL_INLINE_WHITESPACE = r"(?<![ \t\x0B\f])[ \t\x0B\f]++\z"
FINAL_ASCII_WHITESPACE = r"(?<![ \t\n\x0B\f\r])[ \t\n\x0B\f\r]++\z"
FINAL_SPACES = r"(?<! ) ++\z"


def line_array(value: Column) -> Column:
    """The lines of a text value as an array; NULL for a NULL value."""
    return F.split(F.regexp_replace(value, FINAL_LINE_BREAK, ""), LINE_BREAK, -1)


def space_tokens_of_value(value: Column) -> Column:
    """Space-split tokens of a whole value, empty tokens still present.

    Line breaks separate words exactly like spaces once empty tokens are
    dropped, so a single split over spaces, CR and LF gives the words of all
    lines without first exploding the lines.
    """
    return F.split(value, r"[ \r\n]+", -1)


def whitespace_tokens(line: Column) -> Column:
    """Whitespace-split tokens of one line (see the module rules)."""
    trimmed_end = F.regexp_replace(line, FINAL_INLINE_WHITESPACE, "")
    return F.when(
        line.rlike(r"^" + INLINE_WHITESPACE + r"\z"), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed_end, INLINE_WHITESPACE, -1))


def raw_space_tokens(line: Column) -> Column:
    """Single-space tokens of one line, keeping interior empty tokens."""
    trimmed_end = F.regexp_replace(line, FINAL_SPACES, "")
    return F.when(line.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(
        F.split(trimmed_end, " ", -1)
    )


def whitespace_fields(value: Column) -> Column:
    """Fields of a record split at runs of ASCII whitespace.

    A leading run yields an empty first field and a trailing run none, so a
    whitespace-only or empty value has the single field ''.
    """
    trimmed_end = F.regexp_replace(value, FINAL_ASCII_WHITESPACE, "")
    return F.split(trimmed_end, ASCII_WHITESPACE, -1)
