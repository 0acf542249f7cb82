"""Arithmetic helpers that represent all missing values as null.

Spark sorts NaN above every number and raises on division by zero, so raw values pass through
these helpers before they are compared or divided.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return when(~isnan(value), value)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if the base is zero."""
    return try_divide(value, base) - 1


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or an input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
