"""Tests for analytics on small synthetic reports, checked against hand-calculated values."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from keelwatch.analytics.daily import compute_daily_scores
from keelwatch.analytics.market import compute_book_value_scores, run_stress_test
from keelwatch.analytics.quality import find_consistency_violations
from keelwatch.functions.scoring import DISTRESS, GREY, SAFE
from keelwatch.jobs.boards import write_archive_leaderboard
from keelwatch.jobs.training import count_by_split
from keelwatch.operators import assembly
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    create_input_df,
)
from tests.odd_tables import make_amounts_for_score

# The five ratios are 0.2, 0.1, 0.1, 1.5 and 1, and x4 is 1 at book value.
VALID_AMOUNTS = {
    "total_assets": 100.0,
    "current_assets": 40.0,
    "current_liabilities": 20.0,
    "total_liabilities": 50.0,
    "stockholders_equity": 50.0,
    "retained_earnings": 10.0,
    "ebit": 10.0,
    "market_cap": 75.0,
    "total_revenue": 100.0,
}


def archive(spark, *overrides):
    rows = [
        {"report_id": n, "ticker": f"T{n}", "year": 2020, **VALID_AMOUNTS, **override}
        for n, override in enumerate(overrides)
    ]
    return create_input_df(spark, "annual_reports", rows)


def test_book_value_scores(spark):
    reports = archive(spark, {}, {"market_cap": None, "stockholders_equity": -100.0})
    assert_same_rows(
        compute_book_value_scores(reports, "report_id"),
        [
            ("T0", 2020, 2.61, GREY, 1.96, GREY, 3.36, SAFE),
            ("T1", 2020, None, DISTRESS, 0.7, DISTRESS, 0.21, DISTRESS),
        ],
    )


def test_stress_test_counts_zones_as_market_value_drops(spark):
    # The scores are 1.71 + 1.5, 1.21 + 0.9, 0.71 + 0.9 and null. Each shock reduces the second term.
    overrides = (
        {"market_cap": 125.0},
        {"total_revenue": 50.0},
        {"total_revenue": 0.0},
        {"ebit": None},
    )
    reports = archive(spark, *overrides)
    expected = [(2020, 10, 3, 0, 1, 1), (2020, 25, 3, 1, 1, 1), (2020, 50, 3, 2, 1, 2)]
    assert_same_rows(run_stress_test(reports, "report_id"), expected)


def test_reports_each_violated_consistency_rule(spark):
    reports = archive(
        spark,
        {"stockholders_equity": None},
        {"current_assets": 101.0, "current_liabilities": 81.0},
        {"stockholders_equity": 5.0},
        {"market_cap": -75.0},
    )
    assert_same_rows(
        find_consistency_violations(reports, "report_id").select(
            "ticker", "z_score", "rule"
        ),
        [
            ("T1", 2.61, "current_assets_above_total"),
            ("T1", 2.61, "current_liabilities_above_total"),
            ("T2", 2.61, "sides_do_not_balance"),
            ("T3", 0.81, "negative_total"),
        ],
    )


def test_restated_company_is_ranked_once(spark, tmp_path):
    reports = archive(
        spark,
        make_amounts_for_score(9.0),
        {**make_amounts_for_score(1.0), "ticker": "T0"},
        make_amounts_for_score(2.0),
    )
    board = write_archive_leaderboard(reports, str(tmp_path), current_only=True)
    rankings = board.select("rank", "ticker", "yearly_avg_z")
    assert_same_rows(rankings, [(1, "T2", 1.5), (2, "T0", 1.5)])


def test_counts_rows_by_train_test_split(spark):
    split = create_df(
        spark,
        "is_train boolean, label double",
        [(True, 1.0), (True, 0.0), (False, 0.0)],
    )
    assert_same_rows(count_by_split(split), [(True, 2, 1), (False, 1, 0)])


def test_skip_reasons_for_companies_and_statements(spark):
    report_date = date(2020, 12, 31)
    keys = [
        ("A", report_date, "income"),
        ("A", None, "balance_sheet"),
        ("B", report_date, "income"),
    ]
    keys += [("UNLISTED", None, "income")]
    rows = [(*key, "EBIT", 1.0, datetime(2025, 1, 1)) for key in keys]
    statements = assembly.pivot_statements(
        create_input_df(spark, "statement_lines", rows)
    )
    joined = assembly.join_universe_statements(
        create_df(spark, "ticker string", ["A", "B", "C"]), statements
    )
    expected = [
        ("A", "undated_statement"),
        ("B", "no_balance_sheet"),
        ("C", "no_statements"),
    ]
    assert_same_rows(assembly.get_skip_reasons(joined), expected)


def test_daily_scores_revalue_latest_report_at_daily_close(spark):
    reports = archive(
        spark,
        {"report_date": date(2020, 1, 2), "close_price": 10.0},
        {
            "report_date": date(2020, 1, 5),
            "close_price": 0.0,
            "ticker": "T0",
            "year": 2021,
        },
    )
    closes = [
        (1, 10.0, 1),
        (2, 10.0, 1),
        (3, 99.0, 1),
        (3, 20.0, 2),
        (4, 0.0, 1),
        (5, 10.0, 1),
    ]
    prices = [
        ("T0", date(2020, 1, day), close, datetime(2025, 1, n))
        for day, close, n in closes
    ]
    actual = compute_daily_scores(
        reports, create_input_df(spark, "daily_prices", prices)
    ).collect()
    assert_same_rows(
        [(row.price_date.day, row.year, *row[4:]) for row in actual],
        [
            (2, 2020, 75.0, 2.61, GREY),
            (3, 2020, 150.0, 3.51, SAFE),
            (5, 2021, None, None, DISTRESS),
        ],
    )


def test_daily_scores_ignore_superseded_prices_and_reports(either):
    report = {"ticker": "A", "report_date": date(2020, 1, 1), "close_price": 10.0}
    reports = archive(
        either,
        {**report, "year": 2019},
        {**report, "year": 2018},
        {**report, "year": 2020, "report_date": date(2020, 1, 2)},
        {**report, "year": 2020, "report_date": None},
        {**report, "year": 2021, "report_date": date(2020, 1, 6), "market_cap": None},
        {**report, "year": None},
        {**report, "ticker": None},
    )
    closes = [
        (1, 10.0, 1),
        (1, 99.0, None),
        (2, math.nan, 1),
        (2, 20.0, 2),
        (3, 10.0, 1),
    ]
    closes += [
        (3, None, 2),
        (4, 10.0, None),
        (5, 10.0, 1),
        (5, math.inf, 2),
        (7, 10.0, 1),
    ]
    prices = [
        ("A", date(2020, 1, d), close, n and datetime(2025, 1, n))
        for d, close, n in closes
    ]
    unmatched_keys = [(None, date(2020, 1, 1)), ("A", None), ("a", date(2020, 1, 1))]
    prices += [(*key, 10.0, datetime(2025, 1, 1)) for key in unmatched_keys]
    actual = compute_daily_scores(
        reports, create_input_df(either, "daily_prices", prices * 2)
    )
    assert_same_rows(
        actual.select(F.day("price_date"), "year", "market_value"),
        [(1, 2019, 75.0), (2, 2019, 150.0), (7, 2021, None)],
    )


def make_refetched_prices(spark, num_tickers, num_fetches, prefix="T"):
    """Build one day's price per ticker, refetched every second. ``close`` is the fetch number."""
    return spark.range(num_tickers * num_fetches).selectExpr(
        f"concat('{prefix}', id % {num_tickers}) AS ticker",
        "date'2020-01-02' AS price_date",
        f"double(id div {num_tickers} + 1) AS close",
        f"timestamp_seconds(id div {num_tickers}) AS fetched_at",
    )


def test_only_hot_tickers_are_deduplicated_early(spark):
    unskewed_prices = make_refetched_prices(spark, 3, 2)
    assert "Exchange" not in get_executed_plan(
        assembly.deduplicate_hot_tickers(unskewed_prices)
    )
    deduplicated = assembly.deduplicate_hot_tickers(
        unskewed_prices.union(make_refetched_prices(spark, 1, 5000, "HOT"))
    )
    assert_same_rows(
        deduplicated.groupBy("ticker").agg(F.count("*"), F.max("close")),
        [("HOT0", 1, 5000.0), ("T0", 2, 2.0), ("T1", 2, 2.0), ("T2", 2, 2.0)],
    )


def test_deduplicates_any_number_of_hot_tickers(spark):
    deduplicated = assembly.deduplicate_hot_tickers(
        make_refetched_prices(spark, 1200, 400)
    )
    assert_same_rows(deduplicated.groupBy("close").count(), [(400.0, 1200)])
