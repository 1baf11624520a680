"""Reading numbers out of text columns.

Customer files carry every field as text. A value counts as a number when,
after surrounding white space is removed, it is an optional sign, digits, an
optional point with a fraction and an optional exponent. Anything else
(``n/a``, ``$70.50``, ``unknown``, blanks) reads as NULL. Integers are the
number truncated toward zero and are NULL outside the 32-bit range.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and work under ANSI mode without raising cast errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.columns import as_column

# Characters removed from both ends before a value is read.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def trim_ws(col) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(as_column(col), F.lit(WHITESPACE))


def is_number_text(col) -> Column:
    """True when the trimmed text is a plain decimal number; NULL for NULL input."""
    return trim_ws(col).rlike(NUMBER_PATTERN)


def parse_double(col) -> Column:
    """Text to double; NULL when the text is not a plain decimal number."""
    t = trim_ws(col)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_int(col) -> Column:
    """Text to int, truncating toward zero; NULL when unreadable or out of range."""
    t = trim_ws(col)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double").try_cast("int"))


def is_unreadable_number(col) -> Column:
    """True when the value holds a non-space character yet does not read as a number."""
    c = as_column(col)
    t = trim_ws(c)
    return F.coalesce((F.length(t) > 0) & ~t.rlike(NUMBER_PATTERN), F.lit(False))
