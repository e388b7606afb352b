"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from keelwatch.jobs.statements import assemble_statements
from keelwatch.operators.benchmarks import BY_YEAR, score_counts
from keelwatch.operators.lookup import build_prefilter
from keelwatch.operators.ranking import leaderboard, get_top_scores
from keelwatch.operators.reports import scores
from keelwatch.plans import inputs
from keelwatch.plans.catalog import QUERIES
from keelwatch.schemas import SCORING_FIELDS
from keelwatch.session import spread
from keelwatch.sources.html_filings import extract_html_figures
from keelwatch.sources.tables import create_literal_df, read_table
from tests.helpers import assert_jit_compilable, get_executed_plan, create_session


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session that prints plans without truncation."""
    limit_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    return create_session(spark, dict.fromkeys(limit_keys, "5000"))


@pytest.mark.parametrize("name", ["z_score_components", "financial_ratios"])
def test_scoring_uses_single_codegen_stage(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert plan.startswith("*(1)") and "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["decode_reports", "consecutive_year_labels", "split_counts", "zone_stress_test"],
)
def test_widest_expressions_are_jit_compilable(spark, data_dir, name):
    assert_jit_compilable(QUERIES[name](spark, data_dir))


def test_leaderboard_does_not_shuffle_or_sort_reports(verbose, data_dir):
    plan = get_executed_plan(leaderboard(scores(inputs.archive(verbose, data_dir))))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Sort" not in plan
    )
    assert "IsNotNull(ticker), IsNotNull(year)" in plan
    assert "net_income" not in re.search("ReadSchema: .*", plan)[0]


def test_top_scores_apply_group_limit_before_shuffle(spark, data_dir):
    top_scores_df = get_top_scores(
        score_counts(scores(inputs.archive(spark, data_dir))), BY_YEAR, 5
    )
    assert re.search("WindowGroupLimit .* Partial", get_executed_plan(top_scores_df))


def test_lookup_above_threshold_is_not_broadcast(cramped, data_dir):
    plan = get_executed_plan(leaderboard(scores(inputs.archive(cramped, data_dir))))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("statement_pivot", 1, 1),
        ("report_price_lookup", 2, 3),
        ("consecutive_year_labels", 1, 1),
        ("score_change_drivers", 1, 1),
    ],
)
def test_each_table_is_scanned_once(cramped, data_dir, name, scans, shuffles):
    plan = get_executed_plan(QUERIES[name](cramped, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )


def test_unskewed_tickers_are_labelled_with_one_shuffle(spark, data_dir):
    assert (
        get_executed_plan(inputs.archive_examples(spark, data_dir)).count("Exchange")
        == 1
    )


def test_daily_scores_shuffle_unskewed_prices_once(spark, odd_dir):
    plan = get_executed_plan(QUERIES["daily_market_scores"](spark, odd_dir))
    assert not re.search(r"hashpartitioning\(ticker#\d+, price_date", plan)
    assert [plan.count(node) for node in ("Exchange", "Sort [", "Window [")] == [
        2,
        1,
        1,
    ]


def test_small_universe_filter_is_pushed_down(verbose, data_dir, tmp_path):
    lines = inputs.statement_lines(verbose, data_dir)
    tickers = lines.select("ticker").distinct().orderBy("ticker").take(8)
    universe = create_literal_df(verbose, tickers, "ticker string")
    prices = inputs.daily_prices(verbose, data_dir)
    plan = get_executed_plan(
        assemble_statements(universe, lines, prices, str(tmp_path))
    )
    assert re.search(r"PushedFilters: \[.*In\(ticker", plan)


def test_assembled_reports_are_priced_with_one_join(cramped, data_dir, tmp_path):
    readers = inputs.companies, inputs.statement_lines, inputs.daily_prices
    reports = assemble_statements(
        *(reader(cramped, data_dir) for reader in readers), str(tmp_path)
    )
    plan = get_executed_plan(reports)
    assert [plan.count(node) for node in ("FileScan", "Join", "Exchange hash")] == [
        1,
        1,
        5,
    ]


def test_large_universe_prefilter_avoids_shuffle(spark, cramped):
    for session, expected_count in ((spark, 2000), (cramped, 5000)):
        filtered_df = build_prefilter(session.range(2000), "id")(session.range(5000))
        assert (
            filtered_df.count() == expected_count
            and "hashpartitioning" not in get_executed_plan(filtered_df)
        )


def test_filters_do_not_reparse_messages(spark, data_dir):
    plan = get_executed_plan(
        scores(inputs.topic_reports(spark, data_dir, SCORING_FIELDS)).dropna()
    )
    assert "from_json" in plan and not re.search("Filter .*from_json", plan)


def test_decode_slow_path_has_no_hoistable_subexpressions(spark, data_dir):
    plan = get_executed_plan(inputs.topic_reports(spark, data_dir, SCORING_FIELDS))
    replace_exprs = re.findall(r"regexp_replace\(value#\d+, .{10}", plan)
    assert replace_exprs and len(replace_exprs) == len(set(replace_exprs))


def test_price_lookup_uses_codegen_without_join(spark, data_dir):
    plan = get_executed_plan(QUERIES["report_price_lookup"](spark, data_dir))
    assert not re.search("Join|ObjectHashAggregate|SortAggregate", plan)


def test_duplicate_rows_are_repartitioned_evenly_across_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    duplicates_df = spark.range(0, 100 * cores, 1, 1).select(F.lit("copy"))
    partition_counts = spread(duplicates_df).groupBy(F.spark_partition_id()).count()
    assert [count for _, count in partition_counts.collect()] == [100] * cores


def test_pages_are_parsed_before_shuffle(spark, data_dir):
    plan = get_executed_plan(
        extract_html_figures(read_table(spark, data_dir, "filing_pages"))
    )
    assert plan.count("Exchange") == 1 and "html" not in plan.split("Exchange")[0]
