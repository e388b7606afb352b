"""Safe arithmetic that returns null instead of an error, NaN or infinity, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = column(value)
    return F.when((value > 0) & (value < math.inf), value)


def finite_or_zero(value: Column | str) -> Column:
    """Return the value, or 0 if it is null, NaN or infinite."""
    return finite_or_null(value).otherwise(0.0)


def round_two_decimals(value: Column | str) -> Column:
    """Return the same result as Spark's ``round(value, 2)``, or null if the value is not finite.

    Spark rounds a double via its decimal string, which costs as much as the rest of the score
    calculation. It is only needed near a rounding tie or for huge values, so it is the fallback.
    """
    cents = column(value) * 100
    rounded_cents = F.rint(cents)
    use_fast_path = (F.abs(cents - rounded_cents) < 0.499) & (F.abs(cents) < 1e12)
    # Adding 0 normalizes -0.0 to 0.0, matching Spark's round.
    return F.when(use_fast_path, rounded_cents / 100 + 0.0).otherwise(
        F.round(finite_or_null(value), 2)
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def stddev_or_null(col_name: str) -> Column:
    """Return a group's sample standard deviation.

    Returns null if all values are equal, where the result would only be floating-point noise.
    """
    return F.when(F.min(col_name) < F.max(col_name), F.stddev_samp(col_name))
