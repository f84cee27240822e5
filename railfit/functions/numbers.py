"""Strict number parsing and rounding as Spark column expressions.

Register dumps carry numbers as text. A value either parses exactly or is
NULL; callers route the NULLs that came from non-empty text to a rejects
table. Everything stays inside whole-stage codegen (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction. No exponent,
# no thousands separator, no decimal comma.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A register code: unsigned digits only.
UNSIGNED_PATTERN = r"^[0-9]+$"
# The largest unsigned 16-bit value; codes, heights and speeds fit in it.
U16_MAX = 65535


def parse_decimal(col: Column) -> Column:
    """Text to double when it is a plain signed decimal, else NULL."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def is_malformed_decimal(col: Column) -> Column:
    """True for non-NULL text that is not a plain decimal."""
    return col.isNotNull() & ~col.rlike(DECIMAL_PATTERN)


def parse_int(col: Column) -> Column:
    """Text to int when it is a signed integer that fits, else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def parse_u16(col: Column) -> Column:
    """Text to int when it is an unsigned integer in 0..65535, else NULL."""
    value = F.when(col.rlike(UNSIGNED_PATTERN), col).try_cast("decimal(38,0)")
    return F.when(value <= U16_MAX, value.cast("int"))


def round_significant(col: Column, digits: int = 3) -> Column:
    """Round to ``digits`` significant digits, half away from zero.

    ``bround``/``round`` need a constant scale, so the value is scaled by a
    power of ten derived from its own magnitude, rounded and scaled back.
    Zero and NULL pass through.
    """
    exponent = F.lit(digits - 1) - F.floor(F.log10(F.abs(col)))
    up = F.pow(F.lit(10.0), exponent)
    down = F.pow(F.lit(10.0), -exponent)
    # Divide by an exact power of ten rather than multiply by an inexact one.
    rounded = F.when(exponent >= 0,
                     F.floor(F.abs(col) * up + F.lit(0.5)) / up) \
        .otherwise(F.floor(F.abs(col) / down + F.lit(0.5)) * down)
    return F.when(col == 0, F.lit(0.0)).otherwise(F.signum(col) * rounded)
