"""Numeric validation predicates and strict parsing of numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when

from quotemill.functions import ColumnLike, as_column

# Spark's cast also accepts "NaN", "1.5d" and hexadecimal floats, none of which are valid numbers in a feed.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: ColumnLike) -> Column:
    """Return true for a finite number. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnLike) -> Column:
    """Return true for a finite positive number, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def truncate_to_long(value: ColumnLike) -> Column:
    """Truncate towards zero to a 64-bit integer; null on overflow."""
    return as_column(value).try_cast("long")


def decimal_text_or_null(text: ColumnLike) -> Column:
    """Return ``text`` if it is a decimal number (exponent and surrounding spaces allowed), otherwise null."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text)


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a decimal string as a double. Malformed input, such as ``n/a`` or ``1,204.5``, returns null."""
    return decimal_text_or_null(text).try_cast("double")


def parse_whole(text: ColumnLike) -> Column:
    """Parse a decimal string and truncate it to a long. Integer strings stay exact beyond double precision."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long")).otherwise(
        truncate_to_long(parse_decimal(text))
    )


def parse_int32(text: ColumnLike) -> Column:
    """Parse a decimal string as a 32-bit integer; null if the value is fractional or out of range."""
    value = parse_decimal(text)
    return when(value == rint(value), value.try_cast("int"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide positive integers and round up, using integer arithmetic to avoid floating-point error."""
    return call_function("div", dividend + divisor - 1, lit(divisor))
