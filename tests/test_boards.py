"""Tests for benchmarks, peer comparisons and rankings on small groups with known results."""

import random
import statistics

import pytest

from keelwatch.functions.scoring import DISTRESS, GREY
from keelwatch.jobs.boards import write_leaderboard
from keelwatch.operators.benchmarks import (
    benchmarks,
    compare_with_peers,
    group_moments,
    merge_moments,
    score_counts,
    with_statistics,
)
from keelwatch.operators.ranking import leaderboard, with_rank
from tests.helpers import assert_same_rows, create_df, create_session


def scored(spark, scores_by_year):
    """Build a DataFrame with one row per score from a mapping of year to scores."""
    rows = [
        (f"T{n}", year, z)
        for year, scores in scores_by_year.items()
        for n, z in enumerate(scores)
    ]
    return create_df(spark, "ticker string, year int, z_score double", rows)


def test_ties_share_a_rank_and_can_exceed_top_n(either):
    board = leaderboard(
        scored(either, {2020: [9.0, 8.0, 8.0, 7.0, 6.0, 6.0, 5.0, None]})
    )
    assert_same_rows(
        board.select("rank", "z_score", "performance", "yearly_avg_z"),
        [
            (1, 9.0, "Outperforming", 7.0),
            (2, 8.0, "Outperforming", 7.0),
            (2, 8.0, "Outperforming", 7.0),
            (4, 7.0, "Underperforming", 7.0),
            (5, 6.0, "Underperforming", 7.0),
            (5, 6.0, "Underperforming", 7.0),
        ],
    )


def test_years_with_one_score_or_none(either):
    assert_same_rows(
        leaderboard(scored(either, {1: [2.99], 2: [None, None], 3: [None, -1.0]})),
        [
            (1, 1, "T0", 2.99, GREY, "Underperforming", "No", 2.99),
            (2, 1, "T0", None, DISTRESS, "Underperforming", "No", None),
            (2, 1, "T1", None, DISTRESS, "Underperforming", "No", None),
            (3, 1, "T1", -1.0, DISTRESS, "Underperforming", "No", -1.0),
            (3, 2, "T0", None, DISTRESS, "Underperforming", "No", -1.0),
        ],
    )


@pytest.mark.parametrize(
    ("rounded", "anomalies"), [(True, [(6, 100.0), (50, 5.01)]), (False, [(6, 100.0)])]
)
def test_anomalies_require_six_scores_unless_stddev_rounds_to_zero(
    spark, rounded, anomalies
):
    scores_by_year = {
        5: [1.0] * 4 + [100.0],
        6: [1.0] * 5 + [100.0],
        50: [5.0] * 4 + [5.01],
        7: [0.1] * 9,
    }
    flagged = compare_with_peers(scored(spark, scores_by_year), rounded=rounded).filter(
        "is_anomaly = 'YES'"
    )
    assert_same_rows(flagged.select("year", "z_score"), anomalies)


def test_mean_rounds_half_away_from_zero(spark):
    yearly_stats = benchmarks(
        score_counts(scored(spark, {1: [5.0, 5.01], 2: [-5.0, -5.01]}))
    )
    assert_same_rows(
        yearly_stats.select("year", "rounded_mean"), [(1, 5.01), (2, -5.01)]
    )


def test_statistics_are_numerically_stable_for_close_and_extreme_scores(spark):
    scores_by_year = {
        1: [1e9 + 0.01, 1e9 + 0.02, 1e9 + 0.03],
        2: [1.5, -2.25, 3e17, 1e40],
        3: [7e22] * 3,
    }
    yearly_stats = benchmarks(score_counts(scored(spark, scores_by_year)))
    assert_same_rows(
        yearly_stats.select("year", "mean_z", "stddev_z"),
        [
            (1, 1e9 + 0.02, 0.01),
            (
                2,
                statistics.fmean(scores_by_year[2]),
                statistics.stdev(scores_by_year[2]),
            ),
            (3, 7e22, 0.0),
        ],
    )


def test_retracting_scores_leaves_no_rounding_error(spark):
    retained = [0.1, 0.1, 0.1]
    retracted = [987654321.99, -0.07, None]
    total_moments = group_moments(scored(spark, {1: retained + retracted}))
    signed_moments = total_moments.union(
        group_moments(scored(spark, {1: retracted}), sign=-1)
    )
    stats = with_statistics(merge_moments(signed_moments, ["year"])).first()
    assert (stats.scored, stats.mean_z, stats.stddev_z) == (3, 0.1, 0.0)


@pytest.mark.parametrize("lowest_first", [False, True])
def test_rank_is_one_plus_count_of_better_scores(either, lowest_first):
    rng = random.Random(2)
    scores_by_year = {
        year: [
            rng.choice([None, 0.0, 1e30, round(rng.gauss(0, 3) ** 3, 2)])
            for _ in range(200)
        ]
        for year in (2020, 2021)
    }

    def sort_key(z):
        return (z is None, 0 if z is None else z if lowest_first else -z)

    expected = [
        (
            f"T{n}",
            year,
            z,
            1 + sum(sort_key(other) < sort_key(z) for other in peers),
            peers.count(z),
        )
        for year, peers in scores_by_year.items()
        for n, z in enumerate(peers)
    ]
    assert_same_rows(
        with_rank(scored(either, scores_by_year), lowest_first=lowest_first), expected
    )


def test_write_leaderboard_overwrites_all_year_partitions(spark, tmp_path):
    session = create_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    write_leaderboard(scored(session, {2019: [1.0], 2020: [1.0]}), str(tmp_path))
    board = write_leaderboard(
        scored(session, {2021: [1.0, 3.0, 2.0], 2020: [4.0]}), str(tmp_path), top=2
    )
    assert [(r.year, r.z_score) for r in board.collect()] == [
        (2020, 4.0),
        (2021, 3.0),
        (2021, 2.0),
    ]
    assert {path.name for path in (tmp_path / "board").glob("year=*")} == {
        "year=2020",
        "year=2021",
    }
