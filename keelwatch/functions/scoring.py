"""The Altman Z-Score (1968), its health zones and peer comparison labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.numeric import column, finite_or_null, round_two_decimals

# Published weights of the five ratios and thresholds of the grey zone.
WEIGHTS = {"x1": 1.2, "x2": 1.4, "x3": 3.3, "x4": 0.6, "x5": 1.0}
DISTRESS_THRESHOLD = 1.81
SAFE_THRESHOLD = 2.99

# Published weights and grey zone thresholds of Altman's later models for private (1983) and
# non-manufacturing (1995) companies. Both use the book value of equity in x4.
BOOK_VALUE_MODELS = {
    "private": (
        {"x1": 0.717, "x2": 0.847, "x3": 3.107, "x4": 0.42, "x5": 0.998},
        (1.23, 2.9),
    ),
    "service": ({"x1": 6.56, "x2": 3.26, "x3": 6.72, "x4": 1.05}, (1.1, 2.6)),
}

# Health zone labels shown in leaderboards and alerts.
SAFE = "Safe (Green)"
GREY = "Grey (Caution)"
DISTRESS = "Distress (Red)"

ANOMALY_STDDEVS = 2.0


def working_capital() -> Column:
    """Return current assets minus current liabilities."""
    return F.col("current_assets") - F.col("current_liabilities")


def _raw_ratios() -> dict[str, Column]:
    """Return the five ratios, each null or non-finite if any of its inputs is.

    An invalid numerator propagates to the result. Only denominators need a guard, because
    dividing by infinity silently yields 0.
    """
    assets = finite_or_null("total_assets")
    return {
        "x1": F.try_divide(working_capital(), assets),
        "x2": F.try_divide("retained_earnings", assets),
        "x3": F.try_divide("ebit", assets),
        "x4": F.try_divide("market_cap", finite_or_null("total_liabilities")),
        "x5": F.try_divide("total_revenue", assets),
    }


def score_ratios() -> dict[str, Column]:
    """Return ``x1`` to ``x5``, each null on a null or non-finite input or a zero denominator."""
    return {name: finite_or_null(value) for name, value in _raw_ratios().items()}


def score_terms(weights: Mapping[str, float] = WEIGHTS) -> dict[str, Column]:
    """Return the weighted, unrounded score terms. All are finite if the score is non-null."""
    ratios = _raw_ratios()
    return {name: ratios[name] * weight for name, weight in weights.items()}


def z_score(weights: Mapping[str, float] = WEIGHTS) -> Column:
    """Sum the weighted terms in order and round half away from zero to two decimals.

    The score is null on a null or non-finite input or a zero denominator, so one invalid report
    cannot corrupt its peer group's statistics.
    """
    first_term, *other_terms = score_terms(weights).values()
    return round_two_decimals(sum(other_terms, first_term))


def health_zone(
    score: Column | str = "z_score",
    distress_below: float = DISTRESS_THRESHOLD,
    safe_above: float = SAFE_THRESHOLD,
) -> Column:
    """Return the score's health zone. Grey includes both thresholds, and null maps to distress."""
    score = column(score)
    return (
        F.when(score > safe_above, SAFE)
        .when(score >= distress_below, GREY)
        .otherwise(DISTRESS)
    )


def exceeds_stddevs(
    value: Column | str,
    mean: Column | str,
    stddev: Column | str,
    num_stddevs: float = ANOMALY_STDDEVS,
) -> Column:
    """Return whether the value is more than ``num_stddevs`` standard deviations from the mean."""
    return F.abs(column(value) - column(mean)) > column(stddev) * num_stddevs


def performance_label(above_mean: Column) -> Column:
    """Label performance relative to the mean, treating null as underperforming."""
    return F.when(above_mean, "Outperforming").otherwise("Underperforming")


def anomaly_label(is_outlier: Column) -> Column:
    """Label the result of an outlier test, treating null as not anomalous."""
    return F.when(is_outlier, "YES").otherwise("No")
