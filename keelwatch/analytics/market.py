"""Yearly market analytics: benchmarks, health zones, anomalies and full rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.moments import is_outlier
from keelwatch.functions.numeric import finite_or_null
from keelwatch.functions.scoring import (
    ANOMALY_STDDEVS,
    BOOK_VALUE_MODELS,
    DISTRESS,
    DISTRESS_THRESHOLD,
    health_zone,
    exceeds_stddevs,
    score_ratios,
    working_capital,
    z_score,
)
from keelwatch.operators.benchmarks import (
    BY_YEAR,
    benchmarks,
    compare_with_peers,
    score_counts,
)
from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.ranking import with_rank
from keelwatch.operators.reports import current_reports, most_recent_reports, scores
from keelwatch.schemas import COMPANY_YEAR, SCORING_FIELDS
from keelwatch.session import materialize

MARKET_FALL_PERCENTS = (10, 25, 50)


def compute_score_components(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, working capital, the five ratios, Z-Score and health zone."""
    scored = reports.select(
        *passthrough_cols,
        finite_or_null(working_capital()).alias("working_capital"),
        *(ratio.alias(name) for name, ratio in score_ratios().items()),
        z_score().alias("z_score"),
    )
    return scored.withColumn("health_zone", health_zone())


def compute_book_value_scores(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Return each current report's Z-Score and zone alongside those from ``BOOK_VALUE_MODELS``.

    The book value models do not need a market value, so they cover reports that have no Z-Score
    and show where a healthy zone depends solely on the share price.
    """
    book_value_reports = reports.withColumn("z_score", z_score()).withColumn(
        "market_cap", F.col("stockholders_equity")
    )
    model_score_cols = []
    output_cols = ["z_score", health_zone().alias("health_zone")]
    for name, (weights, thresholds) in BOOK_VALUE_MODELS.items():
        model_score_cols.append(z_score(weights).alias(f"{name}_z"))
        output_cols += [
            f"{name}_z",
            health_zone(f"{name}_z", *thresholds).alias(f"{name}_zone"),
        ]
    scored = book_value_reports.select(
        sequence_col, *COMPANY_YEAR, "z_score", *model_score_cols
    )
    return current_reports(scored, sequence_col).select(*COMPANY_YEAR, *output_cols)


def compute_yearly_benchmarks(scored: DataFrame) -> DataFrame:
    """Return total and scored report counts and the score mean, stddev, min and max per year."""
    return benchmarks(score_counts(scored)).select(
        "year",
        F.col("group_reports").alias("reports"),
        "scored",
        F.col("rounded_mean").alias("yearly_avg_z"),
        F.col("rounded_stddev").alias("yearly_stddev"),
        "min_z",
        "max_z",
    )


def compute_zone_distribution(scored: DataFrame) -> DataFrame:
    """Count total, unscored, outperforming and anomalous reports per year and health zone.

    Classification depends only on year and score, so the reports are scanned once and
    pre-aggregated into score counts.
    """
    counts = materialize(score_counts(scored))
    score = F.col("z_score")
    report_count = F.col("reports")
    conditions = {
        "unscored": score.isNull(),
        "outperforming": score > F.col("rounded_mean"),
        "anomalies": exceeds_stddevs(score, "rounded_mean", "rounded_stddev"),
    }
    return (
        join_lookup(counts, benchmarks(counts), BY_YEAR)
        .groupBy("year", health_zone().alias("health_zone"))
        .agg(
            F.sum(report_count).alias("reports"),
            (F.sum(report_count) / F.max("group_reports")).alias("share"),
            *(
                F.sum(F.when(cond, report_count).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )


def find_score_anomalies(
    scored: DataFrame, num_stddevs: float = ANOMALY_STDDEVS
) -> DataFrame:
    """Return rows scoring more than ``num_stddevs`` standard deviations from the yearly mean.

    The comparison uses the unrounded mean and standard deviation.
    """
    stddevs_from_mean = F.try_divide(F.col("z_score") - F.col("mean_z"), "stddev_z")
    return (
        compare_with_peers(materialize(scored))
        .filter(is_outlier("z_score", num_stddevs))
        .select(
            *scored.columns, "mean_z", "stddev_z", stddevs_from_mean.alias("deviations")
        )
    )


def rank_all_companies(scored: DataFrame) -> DataFrame:
    """Return each company's rank within its year and the fraction of companies ranked below it."""
    scored = materialize(scored)
    yearly_counts = scored.groupBy("year").agg(F.count("*").alias("companies"))
    num_ranked_below = F.col("companies") - F.col("rank") - F.col("tied") + 1
    return join_lookup(with_rank(scored), yearly_counts, BY_YEAR).select(
        "year",
        "ticker",
        "z_score",
        "rank",
        "companies",
        (num_ranked_below / F.col("companies")).alias("share_below"),
    )


def build_distress_watchlist(
    reports: DataFrame, sequence_col: str, companies: DataFrame
) -> DataFrame:
    """Return listed companies whose latest report is in the distress zone, lowest score first."""
    latest_scores = most_recent_reports(scores(reports, sequence_col), sequence_col)
    distressed = latest_scores.filter(F.col("z_score") < DISTRESS_THRESHOLD).join(
        companies, "ticker"
    )
    return (
        with_rank(materialize(distressed), group=(), lowest_first=True)
        .select("ticker", "company_name", "sector", "year", "z_score", "rank")
        .orderBy("rank", "ticker")
    )


def run_stress_test(
    reports: DataFrame,
    sequence_col: str,
    fall_percents: Sequence[int] = MARKET_FALL_PERCENTS,
) -> DataFrame:
    """Count the scored companies that would change zone, per year and market decline scenario.

    Market value is the only score input that can change between reports, so this measures how
    sensitive each year's health zones are to share prices.
    """
    zone_before = F.col("zone_before")
    zone_after = F.col("zone_after")
    stressed_market_cap = F.col("market_cap") * (1 - F.col("fall_percent") / 100)
    latest_reports = current_reports(
        reports.select(sequence_col, *SCORING_FIELDS), sequence_col
    )
    return (
        with_pushdown_barrier(latest_reports, z_score=z_score())
        .dropna(subset="z_score")
        .withColumn("zone_before", health_zone())
        .withColumn("fall_percent", F.explode(F.lit(list(fall_percents))))
        .withColumn("market_cap", stressed_market_cap)
        .withColumn("zone_after", health_zone(z_score()))
        .groupBy("year", "fall_percent")
        .agg(
            F.count("*").alias("companies"),
            F.count_if(zone_before != zone_after).alias("zone_changes"),
            F.count_if(zone_before == DISTRESS).alias("distressed_before"),
            F.count_if(zone_after == DISTRESS).alias("distressed_after"),
        )
    )
