"""Z-Score benchmarks and rankings of archived reports, by year and sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.analytics import market, quality
from keelwatch.functions.scoring import health_zone
from keelwatch.jobs.boards import write_archive_leaderboard
from keelwatch.operators.benchmarks import BY_SECTOR, compare_with_peers, score_counts
from keelwatch.operators.clipping import clipped_benchmarks
from keelwatch.operators.ranking import leaders
from keelwatch.operators.reports import scores, with_sector
from keelwatch.plans import inputs
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize, new_scratch_dir


def z_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived report's working capital, five ratios, Z-Score and health zone."""
    return market.compute_score_components(
        inputs.archive(spark, data_dir), "report_id", *COMPANY_YEAR
    )


def book_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current report's score and zone under the standard and two book-value models."""
    return market.compute_book_value_scores(
        inputs.archive(spark, data_dir), "report_id"
    )


def year_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean, standard deviation and range of scores across all reports."""
    return market.compute_yearly_benchmarks(scores(inputs.archive(spark, data_dir)))


def benchmarked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its yearly benchmark, performance, anomaly flag and zone."""
    return compare_with_peers(
        scores(inputs.archive(spark, data_dir), "report_id")
    ).select(
        "report_id",
        *COMPANY_YEAR,
        "z_score",
        F.col("rounded_mean").alias("yearly_avg_z"),
        F.col("rounded_stddev").alias("yearly_stddev"),
        "performance",
        "is_anomaly",
        "health_zone",
    )


def sector_benchmarked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current report with the benchmark for its sector and year."""
    scored = with_sector(
        inputs.archive_scores(spark, data_dir), inputs.companies(spark, data_dir)
    )
    return compare_with_peers(materialize(scored), BY_SECTOR).select(
        *COMPANY_YEAR,
        "sector",
        "z_score",
        F.col("rounded_mean").alias("sector_avg_z"),
        F.col("rounded_stddev").alias("sector_stddev"),
        "performance",
        "is_anomaly",
    )


def unrounded_score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current reports scoring more than two standard deviations from the yearly mean.

    The mean and standard deviation are not rounded before the comparison.
    """
    return market.find_score_anomalies(inputs.non_null_scores(spark, data_dir))


def sigma_clipped_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly benchmarks after iteratively removing outliers until none remain."""
    return clipped_benchmarks(score_counts(inputs.non_null_scores(spark, data_dir)))


def zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, unscored, outperforming and anomalous reports per year and health zone."""
    return market.compute_zone_distribution(scores(inputs.archive(spark, data_dir)))


def zone_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies per year that would change zone if market cap fell by 10, 25 or 50%."""
    return market.run_stress_test(inputs.archive(spark, data_dir), "report_id")


def yearly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five highest-scoring reports per year, and return them by year and rank."""
    return write_archive_leaderboard(
        inputs.archive(spark, data_dir), new_scratch_dir(spark)
    )


def current_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each year's top five current reports, with at most one per company."""
    archive = inputs.archive(spark, data_dir)
    return write_archive_leaderboard(archive, new_scratch_dir(spark), current_only=True)


def sector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring companies per sector and year, including ties."""
    scored = with_sector(
        inputs.non_null_scores(spark, data_dir), inputs.companies(spark, data_dir)
    )
    return leaders(materialize(scored), BY_SECTOR).select(
        "year",
        "sector",
        "rank",
        "ticker",
        "z_score",
        health_zone().alias("health_zone"),
    )


def full_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's yearly rank and the fraction of companies ranked below it."""
    return market.rank_all_companies(inputs.archive_scores(spark, data_dir))


def distress_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies in the universe whose latest report is in distress, lowest score first."""
    archive = inputs.archive(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    return market.build_distress_watchlist(archive, "report_id", companies)


def inconsistent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current reports that fail balance sheet consistency checks, with their scores."""
    return quality.find_consistency_violations(
        inputs.archive(spark, data_dir), "report_id"
    )
