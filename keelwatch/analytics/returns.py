"""Backtests of the Z-Score as a predictor of next-year stock returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.ratios import gain_label
from keelwatch.functions.scoring import health_zone
from keelwatch.operators.assembly import daily_closes, yearly_closes
from keelwatch.operators.benchmarks import BY_YEAR, score_counts
from keelwatch.operators.labelling import with_next_year_return
from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.medians import exact_medians
from keelwatch.operators.ranking import (
    LEADERBOARD_SIZE,
    get_top_scores,
    with_rank_offset,
)
from keelwatch.operators.reports import scores
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize


def compute_returns_by_zone(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Compute the mean and exact median next-year return and share of gainers by year and zone."""
    group_cols = ["year", "health_zone"]
    returns = materialize(
        _compute_scores_with_returns(reports, sequence_col)
        .dropna()
        .select("year", health_zone().alias("health_zone"), "yearly_return")
    )
    return_stats = returns.groupBy(*group_cols).agg(
        F.count("*").alias("companies"),
        F.avg("yearly_return").alias("mean_return"),
        F.avg(gain_label("yearly_return")).alias("gain_share"),
    )
    return return_stats.join(
        exact_medians(returns, group_cols, "yearly_return"), group_cols
    ).select(
        *group_cols,
        "companies",
        "mean_return",
        F.col("median").alias("median_return"),
        "gain_share"
    )


def compare_leaders_to_market(
    reports: DataFrame, sequence_col: str, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compare the mean next-year return of each year's leaders with that of the whole market.

    Leaders are selected before missing returns are dropped, so a leader with no return is not
    replaced.
    """
    returns = materialize(_compute_scores_with_returns(reports, sequence_col))
    top_scores = get_top_scores(
        score_counts(returns.dropna(subset="z_score")), BY_YEAR, top_n
    )
    leader_return = F.when(F.col("rank").isNotNull(), F.col("yearly_return"))
    return (
        join_lookup(
            returns.dropna(subset="yearly_return"),
            top_scores,
            ["year", "z_score"],
            "left",
        )
        .groupBy("year")
        .agg(
            F.count(leader_return).alias("leader_companies"),
            F.avg(leader_return).alias("leader_return"),
            F.count("*").alias("market_companies"),
            F.avg("yearly_return").alias("market_return"),
        )
        .withColumn("excess_return", F.col("leader_return") - F.col("market_return"))
    )


def compute_returns_by_decile(latest_scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean next-year return from traded prices, per year and score decile.

    ``latest_scores`` has one score per company-year. Tied scores share a decile, so deciles are
    assigned after aggregating by distinct score.
    """
    totals_by_score = materialize(
        latest_scores.dropna(subset="z_score")
        .join(_compute_yearly_price_returns(prices), list(COMPANY_YEAR))
        .groupBy("year", "z_score")
        .agg(F.count("*").alias("reports"), F.sum("traded_return").alias("returns"))
    )
    yearly_counts = totals_by_score.groupBy("year").agg(
        F.sum("reports").alias("year_reports")
    )
    decile = F.expr("10 * reports_ahead div year_reports + 1").cast("int")
    return (
        join_lookup(
            with_rank_offset(totals_by_score, BY_YEAR, lowest_first=True),
            yearly_counts,
            BY_YEAR,
        )
        .groupBy("year", decile.alias("decile"))
        .agg(
            F.sum("reports").alias("companies"),
            F.min("z_score").alias("min_z"),
            F.max("z_score").alias("max_z"),
            (F.sum("returns") / F.sum("reports")).alias("mean_return"),
        )
    )


def _compute_scores_with_returns(reports: DataFrame, sequence_col: str) -> DataFrame:
    scored = scores(reports, sequence_col, "close_price")
    return with_next_year_return(scored, sequence_col).select(
        "year", "z_score", "yearly_return"
    )


def _compute_yearly_price_returns(prices: DataFrame) -> DataFrame:
    """Compute the return between mean closes of consecutive years, where both are positive."""
    current_close, next_close = (
        F.max(F.when(F.col("ahead") == n, F.col("mean_close"))) for n in (0, 1)
    )
    return (
        yearly_closes(daily_closes(prices))
        .filter(F.col("mean_close") > 0)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("ticker", (F.col("year") - F.col("ahead")).alias("year"))
        .agg((next_close / current_close - 1).alias("traded_return"))
        .dropna(subset="traded_return")
    )
