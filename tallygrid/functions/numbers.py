"""Strict number parsing and exact integer arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept forms such as "NaN", "1f" and "0x1p3", so validate with a regex first.
# Possessive quantifiers prevent backtracking, keeping the match linear on long invalid input.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse an ASCII decimal as ``data_type``, returning null if it is malformed or not finite.

    A sign, an exponent and leading or trailing ASCII whitespace are allowed.
    """
    value = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    infinity = F.lit(math.inf).cast(data_type)
    return F.nullif(F.nullif(value, infinity), -infinity)


def parse_int(text: Column) -> Column:
    """Parse an optionally signed ASCII integer; return null if malformed or out of int32 range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above every number."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def truncate(value: Column) -> Column:
    """Truncate toward zero to a 32-bit integer, returning null if the cast fails."""
    return value.try_cast("int")


def to_float32(value: Column) -> Column:
    """Round to the nearest 32-bit float. Casts via double because Catalyst treats a direct cast
    from an integer as lossless and would optimise the rounding away."""
    return value.cast("double").cast("float")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def format_fraction(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Format a fraction of non-negative integers, truncated to exactly ``decimals`` decimal places.

    Integer arithmetic keeps 29/100 from printing as 0.2899, as a scaled double would.
    """
    if decimals < 1:
        raise ValueError(f"decimals must be positive, got {decimals}")
    fractional_part = int_div(
        numerator % denominator * 10**decimals, denominator
    ).cast("string")
    integer_part = int_div(numerator, denominator).cast("string")
    return F.concat(integer_part, F.lit("."), F.lpad(fractional_part, decimals, "0"))
