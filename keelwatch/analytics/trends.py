"""Year-over-year trends in company scores, health zones and leaderboard ranks.

Window functions here run after deduplication to one row per company-year, so hot tickers do
not skew the window partitions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keelwatch.functions.scoring import (
    DISTRESS,
    DISTRESS_THRESHOLD,
    GREY,
    SAFE,
    WEIGHTS,
    health_zone,
    score_terms,
)
from keelwatch.operators.ranking import LEADERBOARD_SIZE, leaders
from keelwatch.operators.reports import current_with_next_year, has_report_key, scores
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize

OUTLOOK_YEARS = 5

_ZONES = {"safe": SAFE, "grey": GREY, "distress": DISTRESS}
_SOLVENT_ZONES = ("safe", "grey")


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find gaps in each company's reporting years, where a label would span multiple years."""
    company_years = reports.filter(has_report_key()).select(*COMPANY_YEAR).distinct()
    missing_years = F.col("year_after").cast("bigint") - F.col("year_before") - 1
    return (
        company_years.withColumn(
            "year_after", F.lead("year").over(_company_year_window())
        )
        .withColumnRenamed("year", "year_before")
        .withColumn("missing_years", missing_years)
        .filter(F.col("missing_years") > 0)
    )


def find_zone_transitions(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Return ``from_zone`` and ``to_zone`` for each company's pairs of consecutive scored years."""
    year_pairs = current_with_next_year(
        scores(reports, sequence_col), sequence_col, ["z_score"]
    )
    return year_pairs.dropna(subset=["z_score", "next_z_score"]).select(
        *COMPANY_YEAR,
        health_zone("z_score").alias("from_zone"),
        health_zone("next_z_score").alias("to_zone"),
    )


def count_zone_transitions(transitions: DataFrame) -> DataFrame:
    """Count transitions per year and zone pair, with each pair's share of its ``from_zone`` total.

    ``transitions`` is the output of ``find_zone_transitions``.
    """
    from_zone_total = F.sum("companies").over(Window.partitionBy("year", "from_zone"))
    return (
        transitions.groupBy("year", "from_zone", "to_zone")
        .agg(F.count("*").alias("companies"))
        .withColumn("share", F.col("companies") / from_zone_total)
    )


def forecast_distress(
    transitions: DataFrame, group_col: str, max_years: int = OUTLOOK_YEARS
) -> DataFrame:
    """Estimate, per group, the probability that a safe or grey company enters distress.

    Each group's rows from ``find_zone_transitions`` define a Markov chain with distress as an
    absorbing state. Probabilities are cumulative, for horizons of 1 to ``max_years`` years.
    """
    probabilities = transitions.groupBy(group_col).agg(
        *(
            _transition_probability(a, b).alias(f"{a}_to_{b}")
            for a in _SOLVENT_ZONES
            for b in _ZONES
        ),
        *(F.lit(0.0).alias(f"{zone}_0") for zone in _SOLVENT_ZONES),
    )
    forecasts = []
    for horizon in range(1, max_years + 1):
        for zone in _SOLVENT_ZONES:
            indirect_terms = (
                F.col(f"{zone}_to_{via}") * F.col(f"{via}_{horizon - 1}")
                for via in _SOLVENT_ZONES
            )
            probabilities = probabilities.withColumn(
                f"{zone}_{horizon}", sum(indirect_terms, F.col(f"{zone}_to_distress"))
            )
            forecasts.append(
                F.struct(
                    F.lit(_ZONES[zone]).alias("from_zone"),
                    F.lit(horizon).alias("horizon"),
                    F.col(f"{zone}_{horizon}").alias("distress_chance"),
                )
            )
    return probabilities.select(group_col, F.inline(F.array(*forecasts)))


def find_distress_streaks(latest_scores: DataFrame) -> DataFrame:
    """Find each company's streaks of consecutive years in distress, and whether it recovered.

    ``latest_scores`` has one score per company-year.
    """
    has_recovered = F.max("next_scored_year") == F.max("year").cast("bigint") + 1
    return (
        latest_scores.dropna(subset="z_score")
        .withColumn("next_scored_year", F.lead("year").over(_company_year_window()))
        .filter(F.col("z_score") < DISTRESS_THRESHOLD)
        .withColumn("run", _streak_id())
        .groupBy("ticker", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("years"),
            F.min("z_score").alias("lowest_z"),
            F.when(has_recovered, "recovered").otherwise("unknown").alias("outcome"),
        )
        .drop("run")
    )


def compute_score_changes(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Return each company's year-over-year score change and the score term that changed most."""
    scored = scores(reports.withColumns(score_terms()), sequence_col, *WEIGHTS)
    year_pairs = current_with_next_year(scored, sequence_col, ["z_score", *WEIGHTS])
    term_changes = [F.col(f"next_{name}") - F.col(name) for name in WEIGHTS]
    abs_changes = [F.abs(change) for change in term_changes]
    max_change_index = F.array_position(
        F.array(*abs_changes), F.greatest(*abs_changes)
    ).cast("int")
    return year_pairs.dropna(subset=["z_score", "next_z_score"]).select(
        "ticker",
        (F.col("year") + 1).alias("year"),
        F.col("next_z_score").alias("z_score"),
        F.col("z_score").alias("previous_z"),
        F.round(F.col("next_z_score") - F.col("z_score"), 2).alias("z_change"),
        F.element_at(F.lit(list(WEIGHTS)), max_change_index).alias("driver"),
        F.element_at(F.array(*term_changes), max_change_index).alias("driver_change"),
    )


def compute_leaderboard_tenure(
    latest_scores: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the number of appearances and longest streak of each company on a yearly leaderboard.

    ``latest_scores`` has one score per company-year.
    """
    return (
        leaders(materialize(latest_scores.dropna(subset="z_score")), top=top_n)
        .withColumn("run", _streak_id())
        .withColumn(
            "run_length", F.count("*").over(Window.partitionBy("ticker", "run"))
        )
        .groupBy("ticker")
        .agg(
            F.count("*").cast("int").alias("years_on_board"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("rank").alias("best_rank"),
            F.max("run_length").cast("int").alias("longest_run"),
        )
    )


def _company_year_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("year")


def _streak_id() -> Column:
    """Return a gaps-and-islands group id that is constant across a company's consecutive years."""
    return F.col("year").cast("bigint") - F.row_number().over(_company_year_window())


def _transition_probability(from_zone: str, to_zone: str) -> Column:
    """Return the fraction of transitions starting in ``from_zone`` that end in ``to_zone``.

    A zone with no observed transitions defaults to a self-transition probability of 1.
    """
    matches_from_zone = F.col("from_zone") == _ZONES[from_zone]
    matches_to_zone = F.col("to_zone") == _ZONES[to_zone]
    probability = F.try_divide(
        F.count_if(matches_from_zone & matches_to_zone), F.count_if(matches_from_zone)
    )
    return F.coalesce(probability, F.lit(float(from_zone == to_zone)))
