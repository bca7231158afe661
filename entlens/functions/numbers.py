"""Number coercion: text that may or may not be a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entlens.functions.text import col_, strip_ws

_INT_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_decimal2(c: Column | str) -> Column:
    """Trimmed text as a decimal number rounded half-up to 2 places.

    Plain and exponent notation are accepted; anything else, and values that
    do not fit ``decimal(20,2)``, give null.
    """
    t = strip_ws(col_(c).cast("string"))
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("decimal(20,2)"))


def to_int32(c: Column | str) -> Column:
    """Trimmed text as a 32-bit integer, else null."""
    t = strip_ws(col_(c).cast("string"))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def to_int64(c: Column | str) -> Column:
    """Trimmed text as a 64-bit integer, else null (wrapped numbers too)."""
    t = strip_ws(col_(c).cast("string"))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Trimmed text as a finite double, else null."""
    t = strip_ws(col_(c).cast("string"))
    d = F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def digit_count(c: Column) -> Column:
    """Number of decimal digits of the integer part of a number (sign and
    fraction ignored), so 9.99 has 1 digit and 1234 has 4."""
    return F.length(F.floor(F.abs(c.cast("decimal(38,4)"))).cast("string"))
