"""Tests that duplicate grouping with built-in functions matches an all-pairs comparison."""

from itertools import chain

import pytest

from keelwatch.llm.copy_groups import find_duplicate_groups
from keelwatch.llm.set_join import BlockingConfig
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    similar_by_brute_force,
    find_connected_components,
)
from tests.llm.test_jaccard import SMALL_BLOCKING, make_similarity_texts


@pytest.mark.parametrize(
    ("length", "threshold", "blocking"),
    [(5, 0.8, BlockingConfig()), (3, 0.9, SMALL_BLOCKING)],
)
def test_groups_match_brute_force(
    spark, cramped, side_by_side, length, threshold, blocking
):
    def check(length, threshold, blocking):
        near_duplicates = {
            1000 + n: replace_random_words(prose("loose", 200), n, 1 + n % 5)
            for n in range(200)
        }
        texts = (
            make_similarity_texts()
            | near_duplicates
            | {2000: "É", 2001: "é", 2002: "a\u00a0b"}
        )
        edges = similar_by_brute_force(texts, length, threshold)
        component_ids = find_connected_components(texts, edges)
        docs = documents(
            cramped if blocking == SMALL_BLOCKING else spark, texts.items(), "set_id"
        )
        expected = [(n, component_ids[n]) for n in set(chain(*edges))]
        groups_df = find_duplicate_groups(docs, length, threshold, blocking)
        assert_same_rows(groups_df, expected)
        estimated_bytes = (
            groups_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert int(str(estimated_bytes)) < 10**200

    side_by_side(check)


def test_groups_duplicate_rows_and_ignores_null_ids(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    rows = [
        (5, text),
        (5, text),
        (6, replace_random_words(text, 0, 1)),
        (7, other_text),
        (None, other_text),
        (8, None),
    ]
    assert_same_rows(
        find_duplicate_groups(documents(spark, rows)), [(5, 5), (5, 5), (6, 5)]
    )
