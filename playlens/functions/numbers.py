"""Number parsing for scraped values.

A value is a number when, after trimming white space, it is an optional sign, ASCII
digits and an optional fraction (a dot followed by digits).  Anything else - empty,
``N/A``, ``1,200``, ``.5`` - is null.  Integer columns additionally need no fraction.
This keeps ANSI mode on: nothing is cast that could raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")


def parse_double(c: Column | str) -> Column:
    """The value as a double, or null when it is not a plain decimal number."""
    v = trim_space(c)
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))


def parse_bigint(c: Column | str) -> Column:
    """The value as a bigint, or null when it is not a plain integer (or overflows)."""
    v = trim_space(c)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint"))


def parse_digits(c: Column | str, to: str = "bigint") -> Column:
    """The value as a number when, trimmed, it is only digits; else null."""
    v = trim_space(c)
    return F.when(v.rlike(DIGITS_PATTERN), v.try_cast(to))
