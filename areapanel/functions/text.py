"""Column expressions for names and numbers that arrive as text.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Outer white space: the characters of the regular-expression class \s
# (space, tab, line feed, carriage return, form feed, vertical tab).
WHITESPACE_CHARS = " \t\n\r\f\u000b"
# A decimal number such as 1234, 1234.0 or -7.5 (after outer white space is gone).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number such as 2013 or 0012.
WHOLE_NUMBER = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove outer white space: tabs and line breaks too, not only spaces as plain ``trim`` does.

    ``trim`` with an explicit character set runs without a regular-expression
    engine, which matters on every name of every row.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_name(c: Column | str) -> Column:
    """Strip outer white space and turn empty names into null; case is kept."""
    s = strip_outer(c)
    return F.when(s != "", s)


def normalize_key(c: Column | str) -> Column:
    """Upper-case and strip outer white space: the key used to merge spellings.

    Inner white space is kept, and applying the rule twice changes nothing.
    """
    return F.upper(strip_outer(c))


def numeric_text(c: Column | str) -> Column:
    """The value of text holding a decimal number, else null.

    ``NA``, ``NULL``, ``-``, empty text and null give null; outer white space is
    ignored.  Unlike ``try_cast`` this rejects ``NaN``, ``Infinity`` and exponents.
    """
    s = strip_outer(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.cast("double"))


def whole_number_text(c: Column | str) -> Column:
    """The value of text holding a whole number, else null (``NULL`` tokens included).

    A number too large for an int is null rather than a failed job.
    """
    s = strip_outer(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("int"))


def as_double_measure(c: Column | str, dtype: DataType) -> Column:
    """A measure column as double, whether it was stored as a number or as text."""
    if isinstance(dtype, StringType):
        return numeric_text(c)
    if isinstance(dtype, NumericType):
        return _col(c).cast("double")
    return _col(c).try_cast("double")


def as_year(c: Column | str, dtype: DataType) -> Column:
    """A year column as int: numbers are cast, text must be a whole number."""
    if isinstance(dtype, StringType):
        return whole_number_text(c)
    return _col(c).cast("int")
