"""Year-over-year trends for the companies in the archive."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import trends
from keelwatch.operators.reports import with_sector
from keelwatch.plans import inputs


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years between each company's reports."""
    return trends.find_reporting_gaps(inputs.archive(spark, data_dir))


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year company transitions between each pair of health zones."""
    return trends.count_zone_transitions(
        trends.find_zone_transitions(inputs.archive(spark, data_dir), "report_id")
    )


def zone_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of distress within 1 to 5 years, per sector.

    Covers companies that start in the safe or grey zone.
    """
    transitions = trends.find_zone_transitions(
        inputs.archive(spark, data_dir), "report_id"
    )
    return trends.forecast_distress(
        with_sector(transitions, inputs.companies(spark, data_dir)), "sector"
    )


def distress_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's streaks of consecutive years in distress, and whether it recovered."""
    return trends.find_distress_streaks(inputs.archive_scores(spark, data_dir))


def score_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's year-over-year score change and the term that changed most."""
    return trends.compute_score_changes(inputs.archive(spark, data_dir), "report_id")


def leaderboard_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total appearances and the longest streak for each company in a yearly top five."""
    return trends.compute_leaderboard_tenure(inputs.archive_scores(spark, data_dir))
