"""Tests for scores, ratios, labels and splits against hand-computed or pure Python results."""

import hashlib
import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from keelwatch.functions import ratios, scoring, splits
from keelwatch.functions.numeric import round_two_decimals
from keelwatch.operators.reports import with_ratios
from keelwatch.schemas import AMOUNTS, SCORING_AMOUNTS, report_schema
from tests.helpers import create_df

REPORT = {
    "total_assets": 1000.0,
    "current_assets": 400.0,
    "current_liabilities": 150.0,
    "total_liabilities": 500.0,
    "retained_earnings": 200.0,
    "ebit": 100.0,
    "market_cap": 1500.0,
    "total_revenue": 900.0,
    "net_income": 45.0,
    "stockholders_equity": -250.0,
    "interest_expense": 20.0,
}


def evaluate(spark, schema, rows, expression):
    """Evaluate the expression for each row and return the results in input order."""
    indexed_df = create_df(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(rows)]
    )
    return [value for _, value in sorted(indexed_df.select("n", expression).collect())]


def evaluate_reports(spark, reports, expression):
    rows = [[report.get(name) for name in AMOUNTS] for report in reports]
    return evaluate(spark, report_schema(AMOUNTS), rows, expression)


def test_rounding_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    ties = [
        rng.randint(-(10**n), 10**n) / 100 + 0.005
        for n in range(1, 14)
        for _ in range(100)
    ]
    values = [
        1.005,
        2.675,
        0.125,
        -1.005,
        -0.001,
        1e-300,
        1e15 + 0.125,
        1e307,
        -1e307,
        *ties,
    ]
    values += [math.nextafter(tie, limit) for tie in ties for limit in (0, math.inf)]
    values += [rng.gauss(0, 10) ** 3 for _ in range(3000)]

    def round_with_decimal(value):
        cents = Decimal(repr(value)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
        )
        return float(cents) + 0.0

    rounded = evaluate(
        spark, "x double", [[value] for value in values], round_two_decimals("x")
    )
    assert list(map(repr, rounded)) == [
        repr(round_with_decimal(value)) for value in values
    ]
    assert rounded[:4] == [1.01, 2.68, 0.13, -1.01]


def test_non_finite_values_round_to_null(spark):
    rows = [[None], [math.nan], [math.inf], [-math.inf]]
    assert evaluate(spark, "x double", rows, round_two_decimals("x")) == [None] * 4


def test_z_score_matches_hand_computed_value(spark):
    # 1.2 * 0.25 + 1.4 * 0.2 + 3.3 * 0.1 + 0.6 * 3 + 0.9
    assert evaluate_reports(spark, [REPORT], scoring.z_score()) == [3.61]
    assert evaluate_reports(
        spark, [REPORT], scoring.z_score({"x3": 10.0, "x5": 2.0})
    ) == [2.8]


def test_z_score_is_null_when_any_input_is_invalid(spark):
    cases = [
        {name: v}
        for name in SCORING_AMOUNTS
        for v in (None, math.nan, math.inf, -math.inf)
    ]
    cases += [
        {"total_assets": 0.0},
        {"total_liabilities": -0.0},
        {"total_assets": 1e-320},
    ]
    reports = [{**REPORT, **override} for override in cases]
    assert evaluate_reports(spark, reports, scoring.z_score()) == [None] * len(cases)


def test_zone_boundaries_are_grey_and_null_score_is_distress(spark):
    zones = evaluate(
        spark,
        "z_score double",
        [[3.0], [2.99], [1.81], [1.8], [None]],
        scoring.health_zone(),
    )
    assert zones == [
        scoring.SAFE,
        scoring.GREY,
        scoring.GREY,
        scoring.DISTRESS,
        scoring.DISTRESS,
    ]


def test_invalid_denominator_nulls_only_dependent_ratios(spark):
    reports_df = create_df(
        spark, report_schema(AMOUNTS), [{**REPORT, "total_assets": math.nan}]
    )
    actual = (
        with_ratios(reports_df)
        .select(*ratios.FEATURES, ratios.interest_coverage())
        .first()
    )
    assert tuple(actual) == pytest.approx(
        (400 / 150, 0.05, -0.18, None, -2.0, None, 5.0)
    )


def test_gain_label_requires_return_strictly_above_five_percent(spark):
    prices = [(100.0, 105.0), (100.0, 105.01), (100.0, 0.0), (0.0, 5.0), (100.0, None)]
    label = ratios.gain_label(ratios.price_return("now", "later"))
    assert evaluate(spark, "now double, later double", prices, label) == [
        0,
        1,
        0,
        None,
        None,
    ]


def test_stable_split_buckets_match_python_md5(spark):
    keys = [
        (ticker, year)
        for ticker in ("A", "", " a|b ", "ＺＥＴＡ")
        for year in (-5, 24, 2020)
    ]
    digests = [
        hashlib.md5(f"{ticker}|{year}".encode()).hexdigest() for ticker, year in keys
    ]
    buckets = evaluate(
        spark, "ticker string, year int", keys, splits.company_year_bucket()
    )
    assert buckets == [int(digest[:8], 16) % 100 for digest in digests]


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    def get_training_ids(num_partitions, seed):
        df = spark.range(0, 10_000, numPartitions=num_partitions)
        return {
            row.id for row in df.filter(splits.random_split("id", seed=seed)).collect()
        }

    training_ids = get_training_ids(1, 42)
    assert abs(len(training_ids) - 8000) < 200
    assert training_ids == get_training_ids(7, 42) != get_training_ids(1, 43)
