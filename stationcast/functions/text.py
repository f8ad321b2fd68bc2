"""Column expressions that read delivered text strictly and without Python: every function here
returns a Spark Column, so it runs inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# \z, unlike $, does not match before a final line separator.
# A number: ASCII digits with an optional leading sign and an optional decimal fraction, between white
# space. The cast to a double skips that white space too, so measures need no trimming of their own.
_BLANK = r"[ \t\n\r\x0b\x0c]*"
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"
NUMBER_PATTERN = rf"\A{_BLANK}{_NUMBER}{_BLANK}\z"
BLANK_OR_NUMBER_PATTERN = rf"\A{_BLANK}(?:{_NUMBER}{_BLANK})?\z"

# A day: exactly eight ASCII digits, read as yyyyMMdd.
DAY_PATTERN = rf"\A{_BLANK}[0-9]{{8}}{_BLANK}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space; other space characters stay."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def station_code(c: str | Column) -> Column:
    """Trimmed station code, or NULL when the code is NULL or blank."""
    t = trim_ascii(c)
    return F.when(F.length(t) > 0, t)


def parse_day(c: str | Column) -> Column:
    """The trimmed text as a date when it is eight digits naming a real calendar day, else NULL."""
    t = trim_ascii(c)
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when(_col(c).rlike(DAY_PATTERN), iso.try_cast("date"))


def is_number(c: str | Column) -> Column:
    """True when the text is a number, white space around it aside; NULL for NULL input."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The text as a double when it is a number; blank, NULL or any other text is NULL."""
    return F.when(is_number(c), _col(c).try_cast("double"))


def is_malformed(c: str | Column) -> Column:
    """True when a value is present and not blank but is not a number."""
    return F.coalesce(~_col(c).rlike(BLANK_OR_NUMBER_PATTERN), F.lit(False))


def nonnegative(c: str | Column) -> Column:
    """The value when it is zero or more, else NULL (negative marks a missing reading)."""
    x = _col(c)
    return F.when(x >= 0, x)
