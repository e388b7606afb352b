"""Tests that each query matches its reference SQL, where one exists."""

import pytest

from keelwatch.plans.catalog import QUERIES
from tests.helpers import assert_matches_sql, create_session, get_reference_sql
from tests.odd_tables import write_tables

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, data_root, side_by_side, name):
    data_dir = str(data_root / "sf0.01")

    def check(name):
        assert (
            assert_matches_sql(
                QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
            )
            > 0
        )

    side_by_side(check)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_with_large_data_plans(cramped, odd_dir, side_by_side, name):
    def check(name):
        assert (
            assert_matches_sql(
                QUERIES[name](cramped, odd_dir), odd_dir, get_reference_sql(name)
            )
            > 0
        )

    side_by_side(check)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, side_by_side, name):
    def check(name):
        result = QUERIES[name](spark, empty_dir)
        if get_reference_sql(name):
            assert_matches_sql(result, empty_dir, get_reference_sql(name))
        else:
            assert result.count() <= 9

    side_by_side(check)


@pytest.mark.parametrize(
    "name",
    [
        "yearly_leaderboard",
        "decode_reports",
        "leaderboard_history",
        "stream_daily_intake",
    ],
)
def test_results_are_independent_of_session_settings(
    spark, odd_dir, side_by_side, name
):
    def check(name):
        settings = {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "3",
        }
        result = QUERIES[name](create_session(spark, settings), odd_dir)
        assert_matches_sql(result, odd_dir, get_reference_sql(name))

    side_by_side(check)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
