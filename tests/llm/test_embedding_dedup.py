"""Tests for binary codes and embedding deduplication against a brute-force pairwise reference."""

import numpy as np
import pytest

from milepost.llm.binary_codes import HammingTables, learn_rotation, normalize_rows
from milepost.llm.embedding_dedup import SearchConfig, find_embedding_duplicates
from tests.builders import INF, NAN, settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    make_df,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    directions = rng.normal(size=unit_vectors.shape)
    directions = normalize_rows(
        directions
        - unit_vectors * (unit_vectors * directions).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * directions


def collect_duplicates(spark, vectors, labels, config=SearchConfig()):
    df = make_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    return sorted(find_embedding_duplicates(df, config, label_column="label").collect())


def reference_duplicates(vectors, labels):
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_id, i == component_id)
        for i, component_id in component_ids.items()
    ]


def test_rotation_is_orthogonal_and_reduces_quantisation_error():
    def compute_error(rotation):
        return np.square(np.sign(data @ rotation) - data @ rotation).sum()

    data = np.random.default_rng(0).normal(size=(2_000, 16)) * np.linspace(2, 0.2, 16)
    initial, fitted = (
        learn_rotation(data, np.random.default_rng(1), iterations)
        for iterations in (0, 20)
    )
    assert np.allclose(fitted @ fitted.T, np.eye(16)) and compute_error(
        fitted
    ) < compute_error(initial) < compute_error(np.eye(16))


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    unit_vectors = normalize_rows(
        np.random.default_rng(2).normal(0.6, size=(3_000, 96))
    )
    keys = HammingTables.learn(
        unit_vectors, key_bits=12, cosine=0.93, recall=0.99
    ).keys(unit_vectors)
    assert (
        np.abs((keys[:, :, None] >> np.arange(12) & 1).mean(axis=0) - 0.5).max() < 0.05
    )


@pytest.mark.parametrize(("dimensions", "lean"), [(64, 0), (200, 1.5), (8, 0)])
def test_matches_pairs_just_above_threshold_and_none_below(spark, dimensions, lean):
    rng = np.random.default_rng(dimensions)
    unit_vectors = normalize_rows(rng.normal(lean, size=(600, dimensions)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_to_cosine(unit_vectors[:300], 0.9301, rng),
            rotate_to_cosine(unit_vectors[300:], 0.9299, rng),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    actual = collect_duplicates(spark, vectors, labels)
    expected = reference_duplicates(vectors, labels)
    assert all(
        row.n_links <= expected_row[1] for row, expected_row in zip(actual, expected)
    )
    assert sum(row.n_links for row in actual) >= 0.97 * sum(row[1] for row in expected)


def test_tiling_large_cluster_counts_each_match_once(spark):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.normal(size=(100, 32)))
    cosines = np.repeat([[0.9995], [0.98]], 150, axis=0)
    cluster = rotate_to_cosine(np.repeat(centres[:1], 300, axis=0), cosines, rng)
    arc = np.zeros((8, 32))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(8) * 0.2), np.sin(np.arange(8) * 0.2)
    vectors = np.vstack([arc, centres, cluster, cluster[:40], 3 * cluster[:5]])
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    expected = reference_duplicates(vectors, labels)
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            collect_duplicates(
                spark, vectors, labels, SearchConfig(recall=1, tile_vectors=40)
            )
            == expected
        )


def test_counts_dense_cluster_without_pairwise_comparisons(spark):
    # Comparing these vectors in every hash table where they collide would take about ten billion dot products.
    cluster_df = spark.range(30_000).selectExpr(
        "id AS vec_id",
        "transform(sequence(1, 16), axis -> 1 + xxhash64(id, axis) % 1000 / 2e4) AS embedding",
    )
    assert find_embedding_duplicates(cluster_df).groupBy(
        "n_links", "component_id"
    ).count().collect() == [(29_999, 0, 30_000)]


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, NAN, 0.0],
        [1.0, -INF, 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0, 0.0], None),
        (2, [1.0, 0.0, 0.0], None),
        (3, [1.0, 0.0, 0.0], 2),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (4, [1e300, 0.0, 0.0], 1),
        (5, [1e-300, 1e-302, 0.0], 1),
        (5, [1e-300, 1e-302, 0.0], 1),
    ]
    rows += [(6, [1.0, 0.0], 1), (None, [1.0, 0.01], 1)]
    expected += [
        (4, 2, 4, True),
        (5, 2, 4, False),
        (5, 2, 4, False),
        (6, 1, 6, True),
        (None, 1, 6, False),
    ]
    df = with_conflicting_columns(make_df(spark, rows, SCHEMA), "vector", "kept")
    assert_same_rows(find_embedding_duplicates(df, label_column="label"), expected)


def test_handles_single_pair_and_empty_input(spark):
    pair_df = make_df(
        spark, [(1, [1.0] * 64, None), (2, [1.0] * 63 + [0.0], None)], SCHEMA
    )
    assert_same_rows(
        find_embedding_duplicates(pair_df), [(1, 1, 1, True), (2, 1, 1, False)]
    )
    assert find_embedding_duplicates(pair_df.limit(0)).isEmpty()
