"""Liquidity, profitability and debt ratios, and the price-gain label that they predict."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.numeric import column, ratio

# Classifier features as (numerator, denominator), in feature vector order.
RATIOS = {
    "current_ratio": ("current_assets", "current_liabilities"),
    "net_profit_margin": ("net_income", "total_revenue"),
    "roe": ("net_income", "stockholders_equity"),
    "roa": ("net_income", "total_assets"),
    "debt_to_equity": ("total_liabilities", "stockholders_equity"),
    "debt_to_assets": ("total_liabilities", "total_assets"),
}
FEATURES = tuple(RATIOS)

GAIN_THRESHOLD = 0.05


def feature_columns() -> dict[str, Column]:
    """Return the six ratios by name. A zero denominator nulls only the ratios that use it."""
    return {name: ratio(*operands) for name, operands in RATIOS.items()}


def has_zero_divisor() -> Column:
    """Return whether any of the six ratios would divide by zero."""
    denominators = sorted({denominator for _, denominator in RATIOS.values()})
    return F.array_contains(F.array(*denominators), 0.0)


def interest_coverage() -> Column:
    """Return the interest coverage ratio: EBIT divided by interest expense."""
    return ratio("ebit", "interest_expense")


def price_return(start_price: Column | str, end_price: Column | str) -> Column:
    """Compute the simple return between two prices, or null if the start price is 0."""
    return ratio(column(end_price) - column(start_price), start_price)


def gain_label(
    annual_return: Column | str, threshold: float = GAIN_THRESHOLD
) -> Column:
    """Label returns strictly above the threshold as 1.0, and those at or below it as 0.0."""
    return (column(annual_return) > threshold).cast("double")
