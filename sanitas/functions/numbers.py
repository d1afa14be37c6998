"""Parsing numbers out of raw text without ever failing a task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sanitas.functions.text import col_of, utrim

# Plain decimal numbers with an optional exponent. Anything else (comma
# decimals, NaN, infinity, hex) is treated as unparsable.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_double(c: Column | str) -> Column:
    """Trimmed text as a double; null when blank, malformed or NaN."""
    t = utrim(col_of(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_long(c: Column | str) -> Column:
    """Trimmed text as a number truncated toward zero to a long; null on failure."""
    return parse_double(c).try_cast("long")


def parse_int(c: Column | str) -> Column:
    """Trimmed text as a number truncated toward zero to an int; null on failure."""
    return parse_double(c).try_cast("int")
