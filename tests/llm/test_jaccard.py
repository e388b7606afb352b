"""Tests that the Jaccard similarity join matches an all-pairs comparison."""

import random
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from keelwatch.llm.batches import Ragged
from keelwatch.llm.components import connected_components, find_local_roots
from keelwatch.llm.jaccard import (
    BlockingConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from keelwatch.llm.sparse_product import count_overlaps
from tests.helpers import assert_same_rows, create_df, leaving_no_shuffle_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    shingle_set,
    similar_by_brute_force,
    find_connected_components,
)

SMALL_BLOCKING = BlockingConfig(column_rows=3, strip_cells=600, strip_rows=6)


def make_similarity_texts():
    """Build a near-duplicate cluster, a chain, borderline pairs, shared passages and edge cases."""
    texts = [replace_random_words(prose("crowd", 120), n, n % 4) for n in range(40)]
    chain_text = prose("chain", 200)
    for n in range(12):
        texts.append(chain_text := replace_random_words(chain_text, n, 2))
    for n in range(30):
        words = prose(n, 12 + 5 * n).split(" ")
        texts += [
            " ".join(words),
            " ".join(words[: -1 - n // 2]),
            " ".join(words[: -2 - n]),
        ]
    texts += [f"{prose('passage', 60)} {prose(f'own {n}', n)}" for n in range(20)]
    texts += [
        prose("long", 20_000),
        replace_random_words(prose("long", 20_000), 0, 50),
        "One",
        "a b",
        "A\tb",
    ]
    return dict(enumerate([*texts[::-1], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))


@pytest.mark.parametrize(
    ("length", "threshold", "blocking"),
    [(3, 0.9, BlockingConfig()), (5, 0.8, SMALL_BLOCKING), (1, 0.5, SMALL_BLOCKING)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, cramped, side_by_side, length, threshold, blocking
):
    def check(length, threshold, blocking):
        texts = make_similarity_texts()
        edges = similar_by_brute_force(texts, length, threshold)
        component_ids = find_connected_components(texts, edges)
        degrees = Counter(chain(*edges))
        expected = [
            (n, len(shingle_set(texts[n], length)), component_ids[n], degrees[n])
            for n in texts
        ]
        docs = documents(
            cramped if blocking == SMALL_BLOCKING else spark, texts.items(), "set_id"
        )
        assert_same_rows(
            find_similarity_groups(docs, length, threshold, blocking), expected
        )

    side_by_side(check)


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of rows shuffled into tiles for each ``applyInArrow`` call."""
    row_counts = []
    original_apply = GroupedData.applyInArrow

    def count_and_apply(tiles, *args):
        row_counts.append(sum(tile["count"] for tile in tiles.count().collect()))
        return original_apply(tiles, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", count_and_apply)
    return row_counts


def test_texts_that_only_share_phrases_are_not_shuffled(spark, shipped):
    words = [f"word{n}" for n in range(100)]
    texts = [
        " ".join(random.Random(n).choices(words, k=300))
        + f" word1 word2 rare{n % 3} word3 word4 word5 word6 rarer{n % 10} word7 word8"
        for n in range(60)
    ]
    groups_df = find_similarity_groups(
        documents(spark, [*texts, f"{texts[0]} word9"]), 3, 0.9
    )
    assert_same_rows(
        groups_df.filter("n_links > 0").drop("n_shingles"), [(0, 0, 1), (60, 0, 1)]
    )
    assert shipped == [2]


def test_large_cluster_tiles_are_shuffled_in_batches_and_cleaned_up(spark, shipped):
    texts = {n: f"{prose('crowd', 60)} ending{n}" for n in range(30)}
    docs = documents(spark, texts.items())
    with leaving_no_shuffle_files(spark):
        groups_df = find_similarity_groups(
            docs, 3, 0.9, BlockingConfig(strip_cells=100, strip_rows=2)
        )
    assert_same_rows(groups_df.drop("n_shingles"), [(n, 0, 29) for n in texts])
    assert max(shipped) < sum(shipped) / 2


def test_pairs_are_listed_once_between_representatives(spark):
    letters = "a b c d e f g h i j"
    texts = [letters, letters.upper(), letters[:-2], letters[:-4], "x y z"]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), shingle_words=1, threshold=0.9
    )
    assert_same_rows(pairs_df, [(0, 2, 9, 0.9)])
    assert_same_rows(members_df, [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4)])


def test_keeps_one_document_per_duplicate_group(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected = [(5, text), (6, other_text), (None, text), (8, None), (9, "")]
    rows = [*expected, (5, text), (6, replace_random_words(text, 0, 1))]
    deduped_df = drop_near_duplicates(documents(spark, rows, "row", "text_hash"))
    assert_same_rows(deduped_df, [(*row, "mine", "mine") for row in expected])


@pytest.mark.parametrize("universe", [30, 5000, 200_000])
def test_count_overlaps_handles_sparse_and_dense_columns(universe):
    rng = np.random.default_rng(universe)
    sets = [
        np.unique(rng.integers(0, universe, rng.integers(0, 3000))) for _ in range(70)
    ]
    right = Ragged.from_lengths(np.concatenate(sets), [*map(len, sets)])
    left = right.take(np.arange(40))
    expected = [
        [len(np.intersect1d(a, b, assume_unique=True)) for b in sets] for a in sets[:40]
    ]
    assert count_overlaps(left, right).tolist() == expected


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(30, left, right))
    ) == find_connected_components(range(30), edges)


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((200, n) for n in range(100, 140)),
        (300, 300),
        (7, None),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 200]
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )
