"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from itertools import product
from math import inf, nan

import numpy as np
import pytest

from ordermart.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_duplicate_vectors,
)
from ordermart.llm.multi_index import MultiIndex, l2_normalize
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import collect_sorted_by_id

COLUMNS = (
    "vec_id long, embedding array<double>, node string, cell string, n_links string"
)


def embeddings(spark, rows):
    return make_df(spark, [(*row, "x", "y", None) for row in rows], COLUMNS)


def run_dedup(spark, vectors, config):
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(
            embeddings(spark, enumerate(vectors.tolist())), config
        )
    )
    return np.array([row.n_links for row in rows]), np.array(
        [row.component_id for row in rows]
    )


def brute_force_dedup(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.95
    components = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, components, len(vectors)).min(axis=1))
        < components
    ).any():
        components = min_labels
    return adjacency.sum(axis=1) - 1, components


def test_cells_are_probed_in_distance_order():
    unit_vectors = l2_normalize(np.random.default_rng(1).normal(size=(300, 9)))
    index = MultiIndex.fit(unit_vectors, centroids=5, threshold=0.95, recall=0.9)
    cell_centroids = np.array(
        [np.concatenate(codewords) for codewords in product(*index.codebooks)]
    )
    cells_by_distance = np.linalg.norm(
        unit_vectors[:, None] - cell_centroids, axis=2
    ).argsort(axis=1)
    for num_probes in (1, 4, 25):
        assert (
            index.nearest_cells(unit_vectors, num_probes)
            == cells_by_distance[:, :num_probes]
        ).all()
    assert 1 < index.visits < 10


def test_probes_needed_to_reach_cell_equal_its_rank():
    unit_vectors = l2_normalize(np.random.default_rng(1).normal(size=(300, 9)))
    index = MultiIndex.fit(unit_vectors, centroids=5, threshold=0.95, recall=0.9)
    for rank, cells in enumerate(index.nearest_cells(unit_vectors, 25).T, start=1):
        assert (index.visits_to(unit_vectors, cells) == rank).all()


@pytest.mark.parametrize("moved_directions", [64, 4])
def test_recall_on_anisotropic_embeddings(spark, moved_directions):
    rng = np.random.default_rng(4)
    scales = np.arange(1, 65) ** -0.5
    originals = l2_normalize(rng.normal(size=(2500, 64)) * scales)
    noise = (
        rng.normal(size=originals.shape) * scales * (np.arange(64) < moved_directions)
    )
    orthogonal_noise = l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    vectors = np.concatenate(
        [originals, 0.951 * originals + (1 - 0.951**2) ** 0.5 * orthogonal_noise]
    )
    config = CosineSearchConfig(cell_rows=16)
    degrees, _ = run_dedup(spark, vectors, config)
    expected_degrees, _ = brute_force_dedup(vectors)
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() >= config.recall


def test_recall_on_pairs_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1500, 64))
    noisy_copies = originals + 0.32 * rng.normal(size=originals.shape)
    vectors = np.concatenate([originals, 3 * noisy_copies])
    degrees, components = run_dedup(spark, vectors, CosineSearchConfig(cell_rows=16))
    expected_degrees, expected_components = brute_force_dedup(vectors)
    assert 1000 < expected_degrees.sum() < 2500
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.93 * expected_degrees.sum()
    assert (
        components == np.where(degrees > 0, expected_components, np.arange(3000))
    ).all()


@pytest.mark.parametrize(
    "search",
    [CosineSearchConfig(recall=1.0, block_rows=40), CosineSearchConfig(cell_rows=9999)],
)
def test_duplicates_dense_clusters_and_chains_match_brute_force(spark, search):
    rng = np.random.default_rng(3)
    centroid = rng.normal(size=16)
    cluster = centroid + rng.normal(size=(200, 16)) * rng.uniform(0.01, 0.3, (200, 1))
    angles = np.arange(8) * 0.25
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    duplicates = np.tile(-centroid, (90, 1))
    unrelated_vectors = rng.normal(size=(90, 16))
    vectors = np.concatenate(
        [cluster, cluster[:30], duplicates, chain, unrelated_vectors]
    )
    rng.shuffle(vectors)
    np.testing.assert_array_equal(
        run_dedup(spark, vectors, search), brute_force_dedup(vectors)
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    valid_vector_rows = [
        (20, [1e200] * 2),
        (21, [1e-200] * 2),
        (21, [1e-200] * 2),
        (None, [1.0, 1.0]),
    ]
    mixed_dimension_rows = [
        (22, [1.0]),
        (23, [1.0, 1.0, 0]),
        (24, [2.0, 2.0, -0.0]),
        (25, [2.0, 2.0, 0]),
    ]
    actual_df = find_near_duplicate_vectors(
        embeddings(
            spark,
            [*enumerate(invalid_vectors), *valid_vector_rows, *mixed_dimension_rows],
        )
    )
    expected = [(n, 0, n) for n in (*range(len(invalid_vectors)), 22)]
    expected += [(20, 1, 20), (21, 1, 20), (23, 2, 23), (24, 2, 23), (25, 2, 23)]
    assert_same_rows(actual_df, [(*row, row[0] == row[2]) for row in expected])
