"""Return backtests and daily scores, computed from archived reports and share prices."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import returns
from keelwatch.analytics.daily import compute_daily_scores
from keelwatch.plans import inputs


def zone_return_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and exact median next-year return and share of gainers per year and zone."""
    return returns.compute_returns_by_zone(inputs.archive(spark, data_dir), "report_id")


def leaders_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean next-year return of each year's top five with the market mean."""
    return returns.compare_leaders_to_market(
        inputs.archive(spark, data_dir), "report_id"
    )


def score_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-year return per year and score decile, using traded prices."""
    prices = inputs.daily_prices(spark, data_dir)
    return returns.compute_returns_by_decile(
        inputs.archive_scores(spark, data_dir), prices
    )


def daily_market_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's score and zone per trading day, scaling market cap by the price."""
    return compute_daily_scores(
        inputs.archive(spark, data_dir), inputs.daily_prices(spark, data_dir)
    )
