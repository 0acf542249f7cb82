"""Rounding, formatting and aggregation of monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    floor,
    format_string,
    greatest,
    lit,
    log2,
    ltrim,
    right,
    rint,
    signum,
    transform,
    when,
    zip_with,
)

from wickmill.functions.numeric import is_finite

# Multiplier used to split a double into 26-bit high and low parts (Dekker, 1971).
_VELTKAMP_SPLITTER = 2.0**27 + 1


def round_exact(value: Column, places: int = 2) -> Column:
    """Round half to even on the double's exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, so they round
    2.675 (actually 2.67499...) to 2.68. Scaling can only give a wrong result when the product is an
    exact tie; the sign of the multiplication's rounding error then determines the direction.
    """
    scale = 10.0**places
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high_part = split_product - (split_product - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return rint(when(is_tie, scaled + signum(error) / 4).otherwise(scaled)) / scale


def round_scaled(value: Column, places: int = 2) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy's ``round``."""
    scale = 10.0**places
    return rint(value * scale) / scale


def format_six_decimals(value: Column) -> Column:
    """Format a double's exact binary value with six decimal places; null if it is not finite.

    Spark zero-pads the shortest decimal representation, which is only correct for small numbers.
    """
    size = F.abs(value)
    decimals = right(format_string("%.6f", round_exact(size % 1, 6)), lit(7))
    large_text = concat(
        when(value < 0, "-").otherwise(""), _format_integer_part(size), decimals
    )
    small_text = format_string("%.6f", round_exact(value, 6))
    return when(size < 2**33, small_text).when(is_finite(value), large_text)


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage, rounded to two decimal places."""
    return round_scaled(fraction * 100)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents. The result stays a double so outliers do not overflow."""
    return rint(amount * 100)


def sum_money(amount: Column) -> Column:
    """Sum amounts in whole cents, so the total is exact in any row order; 0 if there are none."""
    return coalesce(F.sum(to_cents(amount)), lit(0.0)) / 100


def _format_integer_part(size: Column) -> Column:
    """Format the integer part of a non-negative double exactly.

    Takes the leading 62 bits and doubles them repeatedly, using bignum limbs of 18 decimal digits.
    """
    base, limb_count = 10**18, 18
    shift = greatest(floor(log2(size)) - 60, lit(0)).cast("int")
    leading_bits = floor(size / F.pow(2.0, shift))

    def get_carry(limb: Column) -> Column:
        return call_function("div", limb, lit(base))

    def double_limbs(limbs: Column, _: Column) -> Column:
        lower_limbs = F.slice(array_append(limbs, lit(0).cast("long")), 2, limb_count)
        return zip_with(
            limbs,
            lower_limbs,
            lambda limb, lower: limb * 2 % base + get_carry(lower * 2),
        )

    zeros = array_repeat(lit(0).cast("long"), limb_count - 2)
    initial_limbs = concat(zeros, array(get_carry(leading_bits), leading_bits % base))
    limbs = aggregate(array_repeat(lit(0), shift), initial_limbs, double_limbs)
    digits = array_join(transform(limbs, lambda limb: format_string("%018d", limb)), "")
    return ltrim(digits, lit("0"))
