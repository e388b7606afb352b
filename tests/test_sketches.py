"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelwatch.analytics import sketches
from keelwatch.analytics.ratios import compute_ratio_drift
from keelwatch.functions.ratios import FEATURES
from keelwatch.plans import inputs_sql as sql
from keelwatch.plans import ratios
from keelwatch.plans import sketches as queries
from keelwatch.plans.ratios_sql import CURRENT_RATIO_VALUES
from tests.helpers import assert_same_rows, create_df, run_sql


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else odd_dir


def assert_quantiles(result, values, percentiles):
    """Assert a rank error within 0.1%. Each row of ``values`` holds group keys, then a value."""
    groups = defaultdict(list)
    for *group, value in sorted(values, key=lambda row: row[-1]):
        groups[tuple(group)].append(value)
    actual = {tuple(row[:-2]): row[-2:] for row in map(tuple, result.collect())}
    assert actual.keys() == {(*group, p) for group in groups for p in percentiles}
    for (*group, percentile), (count, quantile) in actual.items():
        sorted_values = groups[tuple(group)]
        min_rank = bisect_left(sorted_values, quantile) + 1
        max_rank = bisect_right(sorted_values, quantile)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_score_quantiles(spark, data_dir):
    _, values = run_sql(
        data_dir,
        f"SELECT year, z_score FROM {sql.scored(sql.VALID_ARCHIVE)} WHERE z_score IS NOT NULL",
    )
    result = queries.approx_score_quantiles(spark, data_dir)
    assert_quantiles(result, values, queries.SCORE_PERCENTILES)


def test_ratio_quantiles(spark, data_dir):
    _, values = run_sql(
        data_dir,
        f"""SELECT sector, year, ratio, ratio_value
        FROM ({CURRENT_RATIO_VALUES}) LEFT JOIN companies USING (ticker)""",
    )
    result = queries.approx_ratio_quantiles(spark, data_dir)
    assert_quantiles(result, values, queries.RATIO_PERCENTILES)


def test_quantiles_for_group_spanning_many_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=40).withColumn(
        "value", F.col("id") * F.col("id")
    )
    result = sketches.quantiles(
        df.withColumn("g", F.lit(0)), ["g"], "value", [1, 50, 99]
    )
    assert_quantiles(result, [(0, n * n) for n in range(300_000)], [1, 50, 99])


def test_distinct_company_count_is_exact_at_low_cardinality(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"SELECT year, count(*), count(DISTINCT ticker) FROM {sql.TOPIC_REPORTS} GROUP BY ROLLUP (year)",
    )
    assert_same_rows(queries.approx_distinct_companies(spark, data_dir), exact)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    messages = spark.range(400_000).selectExpr(
        "string(id) AS ticker", "int(id % 2) AS year"
    )

    def estimate_by_year(df):
        return {
            row.year: row.companies
            for row in sketches.estimate_distinct_companies(df).collect()
        }

    baseline = estimate_by_year(messages)
    assert baseline == pytest.approx({0: 200_000, 1: 200_000, None: 400_000}, rel=0.03)
    assert (
        estimate_by_year(messages.union(messages.filter("ticker < '3'")).repartition(5))
        == baseline
    )


def test_finds_heavy_hitters_in_topic(spark, data_dir):
    counts = dict(
        run_sql(
            data_dir, f"SELECT ticker, count(*) FROM {sql.TOPIC_REPORTS} GROUP BY 1"
        )[1]
    )
    assert_heavy_hitters(queries.approx_heavy_senders(spark, data_dir), counts)


def test_finds_heavy_hitters_among_many_infrequent_tickers(spark):
    counts = {"flood": 100_000, "heavy": 3_100, "between": 2_000, "light": 1_500}
    messages = spark.range(200_000).selectExpr("string(id) AS ticker")
    for ticker, count in counts.items():
        messages = messages.union(spark.range(count).select(F.lit(ticker)))
    all_counts = {**counts, **dict.fromkeys(map(str, range(200_000)), 1)}
    assert_heavy_hitters(
        sketches.find_heavy_hitters(messages.repartition(6)), all_counts
    )


def stability_index(baseline, recent):
    quantiles = np.quantile(baseline, np.arange(101) / 100, method="inverted_cdf")
    ties = [
        quantiles[n]
        for n in range(10, 100, 10)
        if quantiles[n] in (quantiles[n - 1], quantiles[n + 1])
    ]

    def compute_bin_shares(sample):
        bins = 2 * np.searchsorted(quantiles[10:100:10], sample) + np.isin(sample, ties)
        return np.maximum(np.bincount(bins, minlength=20) / len(sample), 0.0001)

    baseline_shares = compute_bin_shares(baseline)
    recent_shares = compute_bin_shares(recent)
    return float(
        np.sum(
            (recent_shares - baseline_shares) * np.log(recent_shares / baseline_shares)
        )
    )


def test_drift_for_shifted_constant_and_null_ratios(either):
    uniform_values = [float(n) for n in range(101)]
    baseline = {
        **dict.fromkeys(FEATURES, uniform_values),
        "debt_to_equity": [1.0] * 100 + [None],
    }
    recent = {
        "current_ratio": (uniform_values, "stable"),
        "net_profit_margin": ([n + 8 for n in uniform_values], "drifting"),
        "roe": ([n + 1e300 for n in uniform_values], "shifted"),
        "roa": ([None] * 101, None),
        "debt_to_equity": ([1.0] * 101, "stable"),
        "debt_to_assets": ([None] * 100 + [-5.0], "shifted"),
    }
    schema = ", ".join(f"{name} double" for name in FEATURES)
    actual = compute_ratio_drift(
        create_df(either, schema, zip(*baseline.values())),
        create_df(either, schema, zip(*(values for values, _ in recent.values()))),
    )
    expected = []
    for name, (values, verdict) in recent.items():
        before, after = (
            [v for v in sample if v is not None] for sample in (baseline[name], values)
        )
        if verdict:
            expected.append(
                (name, len(before), len(after), stability_index(before, after), verdict)
            )
    assert_same_rows(actual, expected)


def test_detects_drift_from_tied_value_in_both_directions(spark):
    schema = ", ".join(f"{name} double" for name in FEATURES)
    shifts = dict(zip(FEATURES, [-50.0, 50.0, 0.0]))
    actual = compute_ratio_drift(
        create_df(spark, schema, [[0.0] * 6] * 40),
        create_df(spark, schema, [shifts] * 40),
    )
    assert_same_rows(
        actual.select("ratio", "verdict"), zip(shifts, ["shifted", "shifted", "stable"])
    )


def test_drift_between_archive_and_topic(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    samples = [
        np.array(
            run_sql(data_dir, f"SELECT {sql.RATIO_NAMES} FROM {sql.with_ratios(r)}")[1],
            float,
        )
        for r in (sql.CURRENT, sql.latest_versions(sql.TOPIC_REPORTS, "msg_offset"))
    ]
    actual = {
        row.ratio: row[1:4] for row in ratios.ratio_drift(spark, data_dir).collect()
    }
    for col_index, name in enumerate(FEATURES):
        baseline, recent = (
            sample[~np.isnan(sample[:, col_index]), col_index] for sample in samples
        )
        exact = (len(baseline), len(recent), stability_index(baseline, recent))
        assert actual[name] == pytest.approx(exact, abs=0.001)


def assert_heavy_hitters(result, counts):
    total = sum(counts.values())
    actual = result.collect()
    heavy_hitters = {
        ticker for ticker, count in counts.items() if count >= 0.01 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.ticker for row in actual}
    for ticker, estimated_count, total_messages in actual:
        assert total_messages == total and counts[ticker] >= 0.005 * total
        assert abs(estimated_count - counts[ticker]) <= 0.005 * total
