"""Compute score statistics per peer group and classify each report against them.

A peer group is a year, or a sector and a year. Groups are few and large, so the statistics are
aggregated and joined back instead of computed in a window over the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import moments
from keelwatch.functions.scoring import (
    ANOMALY_STDDEVS,
    anomaly_label,
    health_zone,
    exceeds_stddevs,
    performance_label,
)
from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.operators.lookup import join_lookup

BY_YEAR = ("year",)
BY_SECTOR = ("sector", "year")


def score_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_YEAR
) -> DataFrame:
    """Count ``reports`` per group and score, including null scores.

    Scores have two decimals, so the result is far smaller than the input, yet sufficient to
    compute exact means, standard deviations and ranks.
    """
    return scored_df.groupBy(*group_cols, "z_score").agg(F.count("*").alias("reports"))


def moment_sums(weight: Column | int = 1) -> list[Column]:
    """Build aggregate expressions for the moments of ``z_score``, weighting rows by ``weight``."""
    return [
        F.sum(term).alias(name)
        for name, term in moments.moment_terms(weight=weight).items()
    ]


def group_moments(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_YEAR, sign: int = 1
) -> DataFrame:
    """Compute score moments per group. Pass ``sign=-1`` to negate them for a retraction."""
    return (
        score_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(*moment_sums(F.col("reports") * sign))
    )


def merge_moments(partial_aggs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum partial moments and any additional counter columns per group."""
    sums = [
        F.sum(name).alias(name)
        for name in partial_aggs.columns
        if name not in group_cols
    ]
    return partial_aggs.groupBy(*group_cols).agg(*sums)


def with_statistics(moments_df: DataFrame) -> DataFrame:
    """Add ``mean_z``, ``stddev_z``, ``rounded_mean`` and ``rounded_stddev`` from the moments."""
    totals_df = with_pushdown_barrier(
        moments_df, total_cents=moments.total_cents(), spread=moments.spread()
    )
    return totals_df.withColumns(moments.statistics_from_moments())


def benchmarks(counts_df: DataFrame, group_cols: Sequence[str] = BY_YEAR) -> DataFrame:
    """Aggregate ``score_counts`` into each group's size, range, moments and statistics."""
    return with_statistics(
        counts_df.groupBy(*group_cols).agg(
            F.sum("reports").alias("group_reports"),
            F.min("z_score").alias("min_z"),
            F.max("z_score").alias("max_z"),
            *moment_sums(F.col("reports")),
        )
    )


def classification_columns(
    rounded: bool = True, num_stddevs: float = ANOMALY_STDDEVS
) -> dict[str, Column]:
    """Build ``health_zone``, ``performance`` and ``is_anomaly`` from a score and its benchmark.

    By default the score is compared with statistics rounded to two decimals, as displayed on a
    board. If the standard deviation rounds to 0.00, any score other than the mean is an anomaly.
    """
    if rounded:
        mean_col = "rounded_mean"
        is_outlier = exceeds_stddevs("z_score", mean_col, "rounded_stddev", num_stddevs)
    else:
        mean_col = "mean_z"
        is_outlier = moments.is_outlier("z_score", num_stddevs)
    return {
        "health_zone": health_zone(),
        "performance": performance_label(F.col("z_score") > F.col(mean_col)),
        "is_anomaly": anomaly_label(is_outlier),
    }


def compare_with_peers(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_YEAR,
    rounded: bool = True,
    num_stddevs: float = ANOMALY_STDDEVS,
) -> DataFrame:
    """Add the peer group benchmark and classifications to each row. Reads ``scored_df`` twice."""
    benchmarks_df = benchmarks(score_counts(scored_df, group_cols), group_cols)
    return join_lookup(scored_df, benchmarks_df, group_cols).withColumns(
        classification_columns(rounded, num_stddevs)
    )
