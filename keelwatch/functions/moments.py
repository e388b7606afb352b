"""Exact moment sums for computing the mean and standard deviation of scores.

Scores have two decimals, so they can be represented as integer cents. Sums of cents and of their
squares are exact in decimal arithmetic. They can be merged across partitions and micro-batches in
any order, and retracted when a report is corrected, without accumulating rounding error.

Scores too large for the decimal type use a second pair of sums, stored as doubles. They only occur
on implausible input, which must neither fail a job nor be dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.numeric import column
from keelwatch.functions.scoring import ANOMALY_STDDEVS

MOMENT_COLUMNS = ("scored", "cents", "squares", "huge_cents", "huge_squares")
MOMENTS_SCHEMA = (
    "scored bigint, cents decimal(38,0), squares decimal(38,0), "
    "huge_cents double, huge_squares double"
)

# Squared cents stay below 1e24, which leaves room for 1e14 rows in 38 digits.
_HUGE_SCORE_THRESHOLD = 1e10
_CENTS_TYPE = "decimal(13,0)"


def is_huge_score(score: Column | str) -> Column:
    """Return whether the score is summed as a double and so cannot be retracted exactly."""
    return F.abs(score) >= _HUGE_SCORE_THRESHOLD


def _to_cents(score: Column | str) -> Column:
    return F.rint(column(score) * 100)


def moment_terms(
    score: Column | str = "z_score", weight: Column | int = 1
) -> dict[str, Column]:
    """Return the score's contribution to each sum, times ``weight``. Null scores contribute 0."""
    cents = _to_cents(score)
    is_huge = is_huge_score(score)
    exact_cents = (
        F.when(~is_huge, cents).otherwise(0.0).cast("bigint").cast(_CENTS_TYPE)
    )
    huge_cents = F.when(is_huge, cents).otherwise(0.0)
    return {
        "scored": column(score).isNotNull().cast("bigint") * weight,
        "cents": exact_cents * weight,
        "squares": exact_cents * exact_cents * weight,
        "huge_cents": huge_cents * weight,
        "huge_squares": huge_cents * huge_cents * weight,
    }


def total_cents() -> Column:
    """Return the sum of all scores, in cents."""
    return F.col("cents").cast("double") + F.col("huge_cents")


def spread() -> Column:
    """Return the variance numerator ``n * sum(c * c) - sum(c) ** 2`` over the scores in cents.

    It is exactly 0 if all scores are equal. The sums are centered on the rounded mean in decimal
    arithmetic to avoid catastrophic cancellation after the cast to double.
    """
    count = F.col("scored")
    cents = F.col("cents")
    huge_cents = F.col("huge_cents")
    rounded_mean = F.rint(F.try_divide(cents.cast("double"), count)).cast(_CENTS_TYPE)
    residual = cents - rounded_mean * count
    centered_squares = F.col("squares") - rounded_mean * (cents + residual)
    exact_term = count * centered_squares.cast("double") - residual.cast("double") ** 2

    huge_squares = count * F.col("huge_squares")
    numerator = (
        exact_term + huge_squares - huge_cents * (huge_cents + 2 * cents.cast("double"))
    )
    tolerance = huge_squares * 1e-14
    return F.when(numerator > tolerance, numerator).otherwise(0.0)


def statistics_from_moments() -> dict[str, Column]:
    """Return the mean and sample standard deviation, both unrounded and rounded.

    The mean is null if there are no scores, and the standard deviation is 0 if undefined.
    Requires the columns ``scored``, ``total_cents`` and ``spread``.
    """
    count = F.col("scored").cast("double")
    mean = F.try_divide("total_cents", count)
    stddev = F.coalesce(F.sqrt(F.try_divide("spread", count * (count - 1))), F.lit(0.0))
    return {
        "mean_z": mean / 100,
        "stddev_z": stddev / 100,
        "rounded_mean": F.round(mean) / 100,
        "rounded_stddev": F.round(stddev) / 100,
    }


def is_outlier(
    score: Column | str = "z_score", num_stddevs: float = ANOMALY_STDDEVS
) -> Column:
    """Return whether the score is more than ``num_stddevs`` standard deviations from the mean.

    Uses unrounded statistics. Both sides are squared and cross-multiplied, so square root rounding
    error cannot flag a score exactly on the threshold. Requires the columns ``scored``,
    ``total_cents`` and ``spread``.
    """
    count = F.col("scored").cast("double")
    spread_col = F.col("spread")
    distance = _to_cents(score) * count - F.col("total_cents")
    return (spread_col > 0) & (
        distance * distance * (count - 1) > num_stddevs**2 * count * spread_col
    )
