"""Test NN-descent against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from biblake.llm import descent, embeddings, queries
from biblake.llm.descent import NNDescentSettings
from biblake.llm.embeddings import group_near_duplicate_vectors
from biblake.llm.kernels.arrays import component_roots
from tests.folders import sample_dir
from tests.llm import corpora

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(clusters):
    """Generate shuffled vectors around one random centre per ``(size, noise)`` pair."""
    rng = np.random.default_rng(10)
    cluster_vectors = [
        rng.normal(size=32) + noise * rng.normal(size=(size, 32))
        for size, noise in clusters
    ]
    return rng.permutation(np.concatenate(cluster_vectors))


def run_near_duplicate_search(spark, vectors, settings):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= settings.threshold) & ~np.eye(
        len(normalized), dtype=bool
    )
    return (
        group_near_duplicate_vectors(df, settings).sort("vec_id").collect(),
        adjacency,
    )


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_SIZE", 40)
    vectors = make_clustered_vectors(
        [(1, 0)] * 500
        + [(2, 0.2)] * 40
        + [(20, 0.15), (30, 0), (150, 0.05), (200, 0.17)]
    )
    vectors = np.concatenate([vectors, vectors[:60], 3 * vectors[60:90]])
    result, adjacency = run_near_duplicate_search(
        spark, vectors, NNDescentSettings(leaf_size=128)
    )
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()
    roots = component_roots(len(result), *adjacency.nonzero())
    assert [row.component_id for row in result] == roots.tolist()
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.recall > 0.99
        for row in result
    )


def test_descent_recovers_from_poor_seeding_and_reports_accurate_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(descent, "_SEED_MISSES", 0.4)
    vectors = make_clustered_vectors([(1, 0)] * 200 + [(30, 0.2)] * 20)
    with pytest.warns(UserWarning, match="recall is only"):
        seeded, adjacency = run_near_duplicate_search(
            spark, vectors, NNDescentSettings(leaf_size=16, max_passes=1)
        )
    refined, _ = run_near_duplicate_search(
        spark, vectors, NNDescentSettings(leaf_size=16)
    )
    for result in (seeded, refined):
        recalls = [
            row.n_links / degree
            for row, degree in zip(result, adjacency.sum(axis=1))
            if degree
        ]
        assert result[0].recall == pytest.approx(np.mean(recalls))
    assert seeded[0].recall < 0.9 and refined[0].recall > 0.98


def test_finds_single_link_into_oversized_leaf(spark, monkeypatch):
    monkeypatch.setattr(descent, "_GROUP_ROWS_PER_TASK", 500)
    orthogonal = np.random.default_rng(5).normal(size=(1500, 63))
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)

    def rotate_first_axis(angle, directions):
        return np.insert(math.sin(angle) * directions, 0, math.cos(angle), axis=1)

    # Each boundary vector just meets the similarity threshold with one vector in the dense cluster.
    cluster = rotate_first_axis(0.002, orthogonal)
    boundary = rotate_first_axis(0.0019 + math.acos(0.95), orthogonal[:20])
    result, adjacency = run_near_duplicate_search(
        spark, np.concatenate([cluster, boundary]), NNDescentSettings(leaf_size=32)
    )
    assert sum(row.kept for row in result) == 1
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()


def test_dense_cluster_does_not_suppress_low_recall_warning(spark, monkeypatch):
    monkeypatch.setattr(descent, "_SEED_MISSES", 0.9)
    vectors = make_clustered_vectors([(1500, 0.001)] + [(2, 0.2)] * 60)
    with pytest.warns(UserWarning, match="recall is only"):
        result, _ = run_near_duplicate_search(
            spark, vectors, NNDescentSettings(leaf_size=32, max_passes=1)
        )
    assert result[0].recall > 0.95


def test_expanded_neighbour_lists_find_links_missed_by_trees(spark, monkeypatch):
    # Three linked clusters of eight points. The outer two share no leaf, and each point's six
    # nearest neighbours are in its own cluster.
    centres = np.repeat([[1, -0.1, 0], [1, 0, 0], [1, 0.1, 0]], 8, axis=0)
    vectors = centres + 0.001 * np.random.default_rng(6).normal(size=centres.shape)
    leaf_exprs = [
        "explode(filter(array(-1L, 1L), side -> side * vector[1] > -0.05)) AS group",
        "node",
    ]
    monkeypatch.setattr(
        descent,
        "_leaves",
        lambda df, *_: df.selectExpr(*leaf_exprs, "0 AS rank", "true AS fresh"),
    )
    result, _ = run_near_duplicate_search(
        spark, vectors, NNDescentSettings(max_passes=2)
    )
    assert [row.n_links for row in result] == [23] * 24


def test_pairs_near_threshold_are_classified_exactly(spark):
    rng, vectors = np.random.default_rng(4), []
    for cosine in [0.95 + 1e-9, 0.95 - 1e-9] * 40:
        base, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    result, _ = run_near_duplicate_search(spark, np.array(vectors), NNDescentSettings())
    assert [row.n_links for row in result] == [1, 1, 0, 0] * 40
    assert [row.kept for row in result] == [True, False, True, True] * 40


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (None, [1.0, 1.0]),
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (4, [1.0] * 5000), *enumerate(invalid_vectors, 5)]
    input_df = corpora.with_clashing_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "node", "kept"
    )
    result = group_near_duplicate_vectors(input_df).sort("vec_id").collect()
    groups = [(row.n_links, row.component_id, row.kept) for row in result]
    assert groups[:4] == [(3, 1, False), (3, 1, True), (3, 1, False), (3, 1, False)]
    assert groups[4:] == [(0, vec_id, True) for vec_id in range(3, 17)]
    corpora.assert_clashing_columns_kept(result)
    assert group_near_duplicate_vectors(input_df.limit(0)).collect() == []


def test_sample_report_has_one_row_per_vector(spark):
    report = queries.embedding_groups(spark, sample_dir("sf0.001"))
    assert report.columns[:4] == ["vec_id", "n_links", "component_id", "kept"]
    assert report.count() == 500
