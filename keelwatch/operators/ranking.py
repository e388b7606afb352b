"""Rank reports by computing ranks over distinct scores and joining them back.

A rank is 1 plus the number of reports with a better score; null scores tie for last place.
No step sorts a group's reports, so neither a full year nor a large number of tied duplicates ends
up in a single task. Every operator reads its input twice, so materialize expensive inputs first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.benchmarks import (
    BY_YEAR,
    benchmarks,
    score_counts,
    classification_columns,
)
from keelwatch.operators.lookup import join_lookup, null_safe_join
from keelwatch.operators.sequences import with_prefix_sums_by_score
from keelwatch.session import materialize

LEADERBOARD_SIZE = 5

# Leaderboard output schema exposed to consumers.
LEADERBOARD_SCHEMA = (
    "year int, rank int, ticker string, z_score double, health_zone string, "
    "performance string, is_anomaly string, yearly_avg_z double"
)
LEADERBOARD_COLUMNS = tuple(field.split()[0] for field in LEADERBOARD_SCHEMA.split(","))


def get_top_scores(counts: DataFrame, group: Sequence[str], top: int) -> DataFrame:
    """Return the scores from ``score_counts`` ranked ``top`` or better, with their ``rank``.

    Filtering on ``row_number`` lets Spark keep only ``top`` scores per group in each task
    before the shuffle.
    """
    score_window = Window.partitionBy(*group).orderBy(F.desc_nulls_last("z_score"))
    rank_offset = F.sum("reports").over(
        score_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts.withColumn("_place", F.row_number().over(score_window))
        .filter(F.col("_place") <= top)
        .select(
            *group, "z_score", (F.coalesce(rank_offset, F.lit(0)) + 1).alias("rank")
        )
        .filter(F.col("rank") <= top)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def leaders(
    scored: DataFrame, group: Sequence[str] = BY_YEAR, top: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the rows ranked ``top`` or better in each group, including ties."""
    return join_lookup(
        scored,
        get_top_scores(score_counts(scored, group), group, top),
        [*group, "z_score"],
    )


def leaderboard(
    scored: DataFrame,
    top: int = LEADERBOARD_SIZE,
    yearly_stats: DataFrame | None = None,
) -> DataFrame:
    """Return each year's top-ranked rows with their classifications.

    The leaderboard columns come first, followed by the remaining columns of ``scored``. Pass
    ``yearly_stats`` for the full dataset when ``scored`` contains only leaderboard candidates.
    """
    counts = score_counts(scored)
    yearly_stats = benchmarks(counts) if yearly_stats is None else yearly_stats
    top_scores = null_safe_join(
        get_top_scores(counts, BY_YEAR, top),
        yearly_stats.select("year", "rounded_mean", "rounded_stddev"),
        BY_YEAR,
    )
    extra_cols = [name for name in scored.columns if name not in LEADERBOARD_COLUMNS]
    return (
        join_lookup(scored, top_scores, ["year", "z_score"])
        .withColumns(
            {**classification_columns(), "yearly_avg_z": F.col("rounded_mean")}
        )
        .select(*LEADERBOARD_COLUMNS, *extra_cols)
    )


def sort_leaderboard(df: DataFrame) -> DataFrame:
    """Sort by year, rank and ticker, then by any extra columns to spread ties across tasks."""
    extra_cols = [name for name in df.columns if name not in LEADERBOARD_COLUMNS]
    return df.orderBy("year", "rank", "ticker", *extra_cols)


def with_rank_offset(
    counts: DataFrame, group: Sequence[str] = BY_YEAR, lowest_first: bool = False
) -> DataFrame:
    """Add ``reports_ahead`` to ``score_counts``: the group's count of better-ranked reports."""
    signed_score = F.col("z_score") if lowest_first else -F.col("z_score")
    sort_key = F.coalesce(signed_score, F.lit(math.inf))
    with_sort_key = counts.withColumn("_position", sort_key)
    return with_prefix_sums_by_score(
        with_sort_key, ["reports"], group, "_position"
    ).select(*counts.columns, F.col("reports_before").alias("reports_ahead"))


def score_percentiles(
    counts: DataFrame, percentiles: Sequence[int], group: Sequence[str] = BY_YEAR
) -> DataFrame:
    """Return the nearest-rank score and the ``scored`` count per group and ``percentile``.

    Each distinct score in ``score_counts`` covers a range of positions, so the result is exact.
    """
    counts = materialize(counts.dropna(subset="z_score"))
    totals = counts.groupBy(*group).agg(F.sum("reports").alias("scored"))
    ranked = join_lookup(
        with_rank_offset(counts, group, lowest_first=True), totals, group
    )
    target_rank = F.greatest(
        F.ceil(F.col("scored") * F.col("percentile") / 100), F.lit(1)
    )
    return (
        ranked.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter((target_rank - F.col("reports_ahead")).between(1, F.col("reports")))
        .select(*group, "percentile", "scored", "z_score")
    )


def with_rank(
    scored: DataFrame, group: Sequence[str] = BY_YEAR, lowest_first: bool = False
) -> DataFrame:
    """Add each row's ``rank`` within its group and the number of rows ``tied`` at that rank."""
    ranks = with_rank_offset(score_counts(scored, group), group, lowest_first).select(
        *group,
        "z_score",
        (F.col("reports_ahead") + 1).alias("rank"),
        F.col("reports").alias("tied"),
    )
    return join_lookup(scored, ranks, [*group, "z_score"])
