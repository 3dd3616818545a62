"""Arithmetic helpers and number formatting for readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest double has 309 digits, which fit in 18 limbs of 18 digits each.
_DIGITS_PER_LIMB = 18
_N_LIMBS = 18

# Sums of squares may overflow for magnitudes above `OVERFLOW_THRESHOLD`, unless the values are
# first multiplied by `DOWNSCALE_FACTOR`.
OVERFLOW_THRESHOLD = 2.0**400
DOWNSCALE_FACTOR = 2.0**-600


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the whole range of a long."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def shortest_text(value: Column) -> Column:
    """Format ``value`` as the shortest round-trip decimal, such as ``25.0`` or ``15934280.0``.

    Spark's scientific notation is kept only for magnitudes below 0.0001 or at least 1e16.
    """
    text = value.cast("string")
    fixed_point = F.regexp_replace(
        value.try_cast("decimal(38,22)").cast("string"), r"(?<=\d)0+$", ""
    )
    in_fixed_range = (F.abs(value) >= 1e-4) & (F.abs(value) < 1e16)
    return F.when(text.contains("E") & in_fixed_range, fixed_point).otherwise(text)


def format_value(value: Column) -> Column:
    """Format ``value`` with two decimal places, rounding the exact binary value half to even.

    ``format_number`` rounds the same way but pads with zeros after 17 digits, so it is applied
    only to the fractional part. Non-finite values are formatted as ``inf``, ``-inf`` and ``nan``.
    """
    magnitude = F.abs(value)
    fraction_text = F.format_number(magnitude % 1, 2)
    integer_part = F.floor(magnitude) + (fraction_text == "1.00").cast("long")
    digits = (
        F.when(
            magnitude < 2.0**62,
            F.concat(integer_part.cast("string"), F.substring(fraction_text, 2, 3)),
        )
        .when(
            magnitude < math.inf,
            F.concat(_format_large_integer(magnitude), F.lit(".00")),
        )
        .when(magnitude == math.inf, "inf")
        .when(F.isnan(magnitude), "nan")
    )
    return F.concat(
        F.when(value.cast("string").startswith("-"), "-").otherwise(""), digits
    )


def _format_large_integer(magnitude: Column) -> Column:
    """Format a double too large for a long exactly, by doubling its significand in decimal."""
    base = 10**_DIGITS_PER_LIMB
    exponent = F.floor(F.log2(magnitude)) - 56
    significand = (magnitude / F.pow(2.0, exponent)).cast("long")

    def double_limbs(limbs: Column, _: Column) -> Column:
        def carry(index: Column) -> Column:
            return F.when(F.get(limbs, index + 1) >= base // 2, 1).otherwise(0)

        return F.transform(limbs, lambda limb, index: limb * 2 % base + carry(index))

    initial_limbs = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), _N_LIMBS - 1), significand
    )
    limbs = F.aggregate(F.sequence(F.lit(1), exponent), initial_limbs, double_limbs)
    padded = F.transform(
        limbs, lambda limb: F.lpad(limb.cast("string"), _DIGITS_PER_LIMB, "0")
    )
    return F.regexp_replace(F.array_join(padded, ""), "^0+", "")
