"""Tests for near-duplicate vector detection against all-pairs cosine similarity."""

import math

import numpy as np

from keelwatch.llm.embedding_dedup import find_near_duplicate_vectors, estimate_passes
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import find_connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, digest string"


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def get_actual_and_expected_duplicates(spark, vectors, labels, **options):
    vectors = np.array(vectors, np.float32)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, c, c == n) for n, c in component_ids.items()
    ]
    rows = [(n, vector.tolist(), labels[n], "mine") for n, vector in enumerate(vectors)]
    return (
        find_near_duplicate_vectors(
            create_df(spark, SCHEMA, rows), **options
        ).collect(),
        expected,
    )


def test_groups_larger_than_window_and_task_are_counted_exactly(cramped):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((200, 16)))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.955, 1))
        for _ in range(120)
    ]
    vectors += [vectors[1]] * 30 + [vectors[1] * 3, vectors[250]]
    labels = [int(n % 7 == 3) for n in range(len(vectors))]
    assert_same_rows(
        *get_actual_and_expected_duplicates(
            cramped, vectors, labels, window=8, task_rows=32
        )
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((1500, 64)))
    vectors += [
        make_vector_at_cosine(rng, vectors[n], 0.931 if n < 300 else 0.929)
        for n in range(600)
    ]
    actual, expected = get_actual_and_expected_duplicates(
        spark, vectors, [0] * len(vectors), window=16
    )
    dropped, expected_dropped = (
        {row[::2] for row in rows if not row[3]} for rows in (actual, expected)
    )
    assert (
        dropped <= expected_dropped
        and len(dropped) >= 0.98 * len(expected_dropped) == 0.98 * 300
    )


def test_high_recall_for_vectors_with_shared_direction(spark):
    rng = np.random.default_rng(3)
    direction = rng.standard_normal(64)
    vectors = [
        make_vector_at_cosine(rng, direction, math.sqrt(0.8)) for _ in range(2000)
    ]
    for vector in vectors[:1000]:
        projection = vector @ direction / (direction @ direction) * direction
        basis = np.linalg.qr(
            np.stack([direction, vector, rng.standard_normal(64)], axis=1)
        )[0]
        vectors.append(
            projection
            + 0.655 * (vector - projection)
            + math.sqrt(0.2 * 0.571) * basis[:, 2]
        )
    actual, expected = get_actual_and_expected_duplicates(
        spark, vectors, [0] * len(vectors), window=16
    )
    dropped, expected_dropped = (
        {row[0] for row in rows if not row[3]} for rows in (actual, expected)
    )
    assert dropped <= expected_dropped and len(expected_dropped) >= 1000
    assert len(dropped) >= 0.997 * len(expected_dropped)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(30, [1.0, 1.0], 1)] * 2 + [(31, [1e-30, 1e-30], 1), (None, [1.0, 1.0], 1)]
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 22]]
    result_df = find_near_duplicate_vectors(create_df(spark, SCHEMA, rows))
    assert_same_rows(result_df, [*singletons, (30, 1, 30, True), (31, 1, 30, False)])


def test_pass_count_increases_with_label_group_size():
    passes = [
        estimate_passes(size, 0.93, 256, 0.999) for size in (0, 257, 10**4, 10**9)
    ]
    assert passes[:2] == [1, 1] and passes[1] < passes[2] < passes[3]
