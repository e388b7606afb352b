"""Tests for skew-aware operators against brute-force Python reference implementations."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from keelwatch.limits import MAX_GROUP_ROWS_KEY
from keelwatch.operators import sequences
from keelwatch.operators.benchmarks import score_counts
from keelwatch.operators.clipping import clipped_benchmarks
from keelwatch.operators.lookup import join_lookup, find_hot_keys, pruning_filter
from keelwatch.operators.medians import exact_medians
from keelwatch.operators.numbering import with_row_index
from keelwatch.operators.ranking import score_percentiles
from tests.helpers import assert_same_rows, create_df, create_session

SCHEMA = "key string, year int, n bigint, value bigint"

# No blocks, small blocks, and three levels of blocks.
SHIFTS = [[], [3], [2, 5, 30]]


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows, about half of which share one hot key.

    Sequence numbers start negative and have large gaps.
    """
    rng = random.Random(3)
    seq_nums = accumulate(rng.choices([1, 1, 1, 2, 50, 2**40], k=400), initial=-(2**41))
    keys = ["hot"] * 30 + [None] * 5 + [f"k{n}" for n in range(25)]
    return [
        (rng.choice(keys), rng.choice([1, 1, 2, 9]), n, rng.randint(0, 40))
        for n in seq_nums
    ]


def get_preceding_values(rows, row):
    return [value for key, _, n, value in rows if key == row[0] and n < row[2]]


@pytest.mark.parametrize("shifts", SHIFTS)
@pytest.mark.parametrize("backwards", [False, True])
def test_with_adjacent_row(cramped, rows, shifts, backwards):
    def find_adjacent(row):
        ordered = sorted(
            (other for other in rows if other[0] == row[0]), reverse=backwards
        )
        return next((other[2] for other in ordered[ordered.index(row) + 1 :]), None)

    result_df = sequences.with_adjacent_row(
        create_df(cramped, SCHEMA, rows),
        "next",
        ["n"],
        ["key"],
        ["year", "n"],
        shifts,
        backwards,
    )
    assert_same_rows(
        result_df.select("n", "next.n"), [(row[2], find_adjacent(row)) for row in rows]
    )


@pytest.mark.parametrize("shifts", SHIFTS)
def test_with_prefix_sums(either, rows, shifts):
    df = create_df(either, SCHEMA, rows)
    result_df = sequences.with_prefix_sums(df, ["value"], ["key"], "n", shifts)
    assert_same_rows(
        result_df, [(*row, sum(get_preceding_values(rows, row))) for row in rows]
    )


@pytest.mark.parametrize("shifts", SHIFTS)
def test_with_preceding_top_n(spark, rows, shifts):
    result_df = sequences.with_preceding_top_n(
        create_df(spark, SCHEMA, rows), "value", 3, ["key"], "n", shifts
    )
    expected = [
        (*row, sorted(get_preceding_values(rows, row), reverse=True)[:3])
        for row in rows
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("high", [0, 1000, 2**21, 2**42, 2**43, 2**63 - 1])
def test_each_block_level_spans_at_most_21_bits(high):
    levels = [0, *sequences.shifts_for_range(-high, high), (2 * high).bit_length()]
    assert all(0 <= coarser - finer <= 21 for finer, coarser in zip(levels, levels[1:]))


def test_blocks_are_only_used_above_the_group_limit(spark, cramped, rows):
    assert sequences.compute_block_shifts(create_df(spark, SCHEMA, rows), "n") == []
    assert sequences.compute_block_shifts(create_df(cramped, SCHEMA, rows), "n") != []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup(either, rows, how):
    names = {"hot": "busy", None: "unknown", "k1": "calm", "absent": "unused"}
    expected = {
        "inner": [(*row, names[row[0]]) for row in rows if row[0] in names],
        "left": [(*row, names.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in names],
        "left_anti": [row for row in rows if row[0] not in names],
    }
    lookup_df = create_df(either, "key string, name string", names.items())
    assert_same_rows(
        join_lookup(create_df(either, SCHEMA, rows), lookup_df, ["key"], how),
        expected[how],
    )


def test_find_hot_keys_returns_keys_above_the_group_limit(spark, cramped, rows):
    keys = [row[0] for row in rows]
    hot_keys = [(key,) for key in set(keys) if keys.count(key) > 8]
    assert_same_rows(find_hot_keys(create_df(cramped, SCHEMA, rows), ["key"]), hot_keys)
    assert find_hot_keys(create_df(spark, SCHEMA, rows), ["key"]) is None


@pytest.mark.parametrize(("wanted", "passed"), [(0, 0), (1000, 1000), (1001, 5000)])
def test_pruning_filter_never_drops_matching_values(spark, wanted, passed):
    assert (
        spark.range(5000).filter(pruning_filter(spark.range(wanted), "id")).count()
        == passed
    )


def test_exact_medians(either):
    rng = random.Random(4)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(4000)],
        "odd": [rng.paretovariate(0.5) for _ in range(301)],
        "copies": [1.0] * 500 + [2.0] * 500,
        "huge": [1.7e308, 1.7e308],
        None: [3.0],
    }
    values = [
        (name, value) for name, group in groups.items() for value in (*group, None)
    ]
    result_df = exact_medians(
        create_df(either, "name string, value double", values), ["name"], "value"
    )
    medians = {name: statistics.median(group) for name, group in groups.items()}
    assert_same_rows(result_df, {**medians, "huge": 1.7e308}.items())


def test_sigma_clipping(either):
    rng = random.Random(5)
    by_year = {
        2020: [rng.randint(100, 106) / 100 for _ in range(60)]
        + [3.0, 4.0, 80.0, 90.0, -900.0],
        2021: [2.5] * 20 + [9.0],
        2022: [1.0],
    }

    def sigma_clip(scores, passes=0):
        mean = statistics.fmean(scores)
        stddev = statistics.stdev(scores) if len(scores) > 1 else 0.0
        inliers = [z for z in scores if abs(z - mean) <= 2 * stddev]
        if inliers != scores:
            return sigma_clip(inliers, passes + 1)
        return len(inliers), passes, mean, stddev, min(inliers), max(inliers)

    scores_df = create_df(
        either,
        "year int, z_score double",
        [(y, z) for y in by_year for z in by_year[y]],
    )
    assert_same_rows(
        clipped_benchmarks(score_counts(scores_df)),
        [(year, len(scores), *sigma_clip(scores)) for year, scores in by_year.items()],
    )


@pytest.mark.parametrize("group_rows", [1, 50_000])
def test_sigma_clipping_is_exact_regardless_of_group_limit(spark, group_rows):
    boundary_rows = [(1, 1.69, 265_689), (1, 3.0, 1_594_135), (1, 4.31, 265_689)]
    large_score_rows = [(2, 1e10, 30), (2, 1e10 + 0.01, 30), (2, 1e10 + 5, 1)]
    extreme_score_rows = [(3, 2.0, 50), (3, 1e300, 1), (3, -1e100, 1), (3, None, 4)]
    session = create_session(spark, {MAX_GROUP_ROWS_KEY: str(group_rows)})
    rows = boundary_rows + large_score_rows + extreme_score_rows
    counts_df = create_df(session, "year int, z_score double, reports bigint", rows)
    assert sorted(
        clipped_benchmarks(counts_df).drop("mean_z", "stddev_z").collect()
    ) == [
        (1, 2_125_513, 2_125_513, 0, 1.69, 4.31),
        (2, 61, 60, 1, 1e10, 1e10 + 0.01),
        (3, 52, 50, 2, 2.0, 2.0),
    ]


def test_computes_percentiles_from_score_counts(spark):
    rows = [
        (1, -3.0, 1),
        (1, 2.0, 49),
        (1, 2.5, 49),
        (1, 90.0, 1),
        (1, None, 7),
        (2, None, 1),
    ]
    counts_df = create_df(spark, "year int, z_score double, reports bigint", rows)
    expected = {1: -3.0, 50: 2.0, 51: 2.5, 99: 2.5, 100: 90.0}
    result_df = score_percentiles(counts_df, list(expected))
    assert_same_rows(
        result_df, [(1, percentile, 100, z) for percentile, z in expected.items()]
    )


def test_row_index_is_contiguous_across_partitions(spark, rows):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    indexed_df = with_row_index(create_df(session, SCHEMA, rows), ["value", "n"])
    ordered = sorted(rows, key=lambda row: (row[3], row[2]))
    assert_same_rows(indexed_df, [(*row, index) for index, row in enumerate(ordered)])


def test_hot_key_is_distributed_across_partitions(spark):
    session = create_session(
        spark, {MAX_GROUP_ROWS_KEY: "1000", "spark.sql.adaptive.enabled": "false"}
    )
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    skewed_df = session.range(40_000).withColumns({"key": key, "value": F.lit(1)})
    shifts = sequences.compute_block_shifts(skewed_df, "id")
    for result_df in (
        sequences.with_adjacent_row(
            skewed_df, "found", ["value"], ["key"], ["id"], shifts
        ),
        sequences.with_prefix_sums(skewed_df, ["value"], ["key"], "id", shifts),
        sequences.with_preceding_top_n(skewed_df, "value", 2, ["key"], "id", shifts),
    ):
        counts_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count(result_df.columns[-1])
        )
        assert max(count for _, count in counts_df.collect()) < 40_000 / 4
