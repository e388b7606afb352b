"""Approximate summaries of the archive and the topic."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import sketches
from keelwatch.operators.benchmarks import BY_SECTOR, score_counts
from keelwatch.operators.ranking import score_percentiles
from keelwatch.operators.reports import (
    current_ratios,
    unpivot_ratios,
    scores,
    with_sector,
)
from keelwatch.plans import inputs
from keelwatch.schemas import COMPANY_YEAR

SCORE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
RATIO_PERCENTILES = (25, 50, 75)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly score percentiles as a benchmark that is robust to outliers."""
    counts = score_counts(scores(inputs.archive(spark, data_dir)))
    return score_percentiles(counts, SCORE_PERCENTILES).withColumnRenamed(
        "z_score", "z_value"
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the six ratios per sector and year, giving the typical peer range."""
    ratios = current_ratios(inputs.archive(spark, data_dir), "report_id")
    ratio_values = unpivot_ratios(
        with_sector(ratios, inputs.companies(spark, data_dir)), *BY_SECTOR
    )
    quartiles = sketches.quantiles(
        ratio_values, [*BY_SECTOR, "ratio"], "ratio_value", RATIO_PERCENTILES
    )
    return quartiles.withColumnsRenamed(
        {"count": "companies", "quantile": "ratio_value"}
    )


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and estimate distinct companies, per year and overall.

    Comparing the two shows how much re-sent reports inflate the message count.
    """
    return sketches.estimate_distinct_companies(
        inputs.topic_reports(spark, data_dir, COMPANY_YEAR)
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tickers (about 1% or more of all messages), which skew means and labels."""
    return sketches.find_heavy_hitters(
        inputs.topic_reports(spark, data_dir, COMPANY_YEAR)
    )
