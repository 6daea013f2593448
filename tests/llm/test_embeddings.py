"""Tests for nearest-neighbour search and embedding deduplication against brute-force references."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from wardlake.llm import neighbours, queries, tiles
from wardlake.llm.embedding_dedup import group_similar_embeddings
from wardlake.llm.neighbours import HashTables, find_nearest_neighbours
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import load_table

SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
] * 2


def create_embeddings_df(spark, vectors, labels=None):
    """Create embeddings with IDs 0, 1, ..., plus invalid vectors with negative IDs, a duplicate and a null-ID row."""
    labels = [0] * len(vectors) if labels is None else labels
    rows = [
        (n, list(map(float, vector)), labels[n]) for n, vector in enumerate(vectors)
    ]
    rows += [(-n, vector, 0) for n, vector in enumerate(INVALID_VECTORS, 1)] + [
        rows[0],
        (None, *rows[0][1:]),
    ]
    return with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))


def recall_at_k(
    neighbours_df, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> float:
    results_by_query = (
        neighbours_df.toArrow()
        .to_pandas()
        .sort_values(["query_id", "rank"])
        .groupby("query_id")
    )
    assert list(results_by_query.groups) == list(query_ids)
    hits = 0
    for query_id, result in results_by_query:
        scores = dict(
            zip(ids, (vectors * vectors[ids == query_id]).sum(axis=1), strict=True)
        )
        del scores[query_id]
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        assert list(result["rank"]) == list(range(1, k + 1))
        assert list(result.vec_id) == sorted(set(result.vec_id), key=ranked_ids.index)
        assert list(result.score) == pytest.approx(
            [scores[vec_id] for vec_id in result.vec_id], rel=1e-12
        )
        hits += len(set(result.vec_id) & set(ranked_ids[:k]))
    return hits / (k * len(query_ids))


def test_recall_with_varying_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_BYTES", 2**16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.2, 2, size=(3000, 1))
    vectors[1000:1300] = 2 * vectors[0]
    vectors[1300:2000] = vectors[1] + rng.normal(size=(700, 16)) / 100
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = create_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 10 = 0"), k=10, sampled_queries=60
    )
    assert (
        recall_at_k(neighbours_df, np.arange(3000), vectors, np.arange(0, 3000, 10), 10)
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_smallest_id(spark):
    embeddings_df = create_embeddings_df(spark, [[1, 0], [-3, 0], [2, 5], [2], [2, -5]])
    actual = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id <= 0")
    ).collect()
    assert sorted(actual) == [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 4, 2), (0, 4, 1, -3)]


def test_probe_sequence_starts_at_query_bucket_and_hit_rate_decreases():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 8))
    points, perturbed = (
        v / np.linalg.norm(v, axis=1)[:, None]
        for v in (points, points + rng.normal(size=(3000, 8)) / 3)
    )
    hash_tables = HashTables.random(tables=2, hashes=4, dimension=8, radius=1.0, seed=0)
    probes = hash_tables.probe_sequence(points, 81)
    assert (probes[..., 0] == hash_tables.buckets(points)).all() and len(
        set(probes[0].ravel())
    ) == 2 * 81
    assert (hash_tables.probe_sequence(points, 5) == probes[..., :5]).all()
    hit_rates = (probes == hash_tables.buckets(perturbed)[..., None]).mean(axis=(0, 1))
    assert (np.diff(hit_rates[[0, 1, 2, 4, 8, 32]]) < 0).all()


def test_recall_on_sample_embeddings(spark, small_dir):
    table = load_table(spark, small_dir, "embeddings").toArrow().sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall_at_k(
            queries.embedding_neighbours(spark, small_dir),
            ids,
            vectors,
            ids[ids % 20 == 0],
            20,
        )
        >= 0.9
    )


@pytest.mark.usefixtures("small_tiles")
def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 32))
    near_duplicates = (
        centres[rng.integers(150, size=250)] + rng.normal(size=(250, 32)) * 0.17
    )
    dense_cluster = centres[0] + rng.normal(size=(60, 32)) * 0.13
    vectors = np.vstack(
        [
            centres,
            near_duplicates,
            dense_cluster,
            np.tile(centres[:2], (20, 1)),
            centres[:5] * 1e30,
        ]
    ).astype(np.float32)
    labels = [None if n % 50 == 49 else n % 3 // 2 for n in range(len(vectors))]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = {
        a: [
            b
            for b in np.flatnonzero(cosines >= 0.98)
            if a != b and labels[a] is not None and labels[a] == labels[b]
        ]
        for a, cosines in enumerate(unit_vectors @ unit_vectors.T)
    }
    component_ids = reference_connected_components(
        range(-len(INVALID_VECTORS), len(vectors)), adjacency
    )

    assert collect_by_id(
        group_similar_embeddings(create_embeddings_df(spark, vectors, labels)), "vec_id"
    ) == {
        n: {
            "vec_id": n,
            "n_links": len(adjacency.get(n, [])),
            "component_id": component_ids[n],
            "kept": component_ids[n] == n,
        }
        for n in component_ids
    }


def assert_link_counts_match(spark, vectors: np.ndarray, threshold: float) -> None:
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.concatenate(
        [
            (chunk @ unit_vectors.T >= threshold).sum(axis=1) - 1
            for chunk in np.array_split(unit_vectors, 20)
        ]
    )
    groups = collect_by_id(
        group_similar_embeddings(create_embeddings_df(spark, vectors), threshold),
        "vec_id",
    )
    actual = np.array([groups[n]["n_links"] for n in range(len(vectors))])
    assert actual.sum() == expected.sum() > 0
    assert (actual == expected).all()


def test_dense_cluster_spanning_many_cells_keeps_all_links(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(21_000, 64))
    vectors[:7000] = vectors[0] + rng.normal(size=(7000, 64)) * 0.05
    assert_link_counts_match(spark, vectors, 0.98)


@pytest.mark.parametrize(("dimension", "threshold"), [(3, 0.98), (32, 0.4)])
def test_links_across_cell_boundaries_are_counted_once(
    spark, monkeypatch, dimension, threshold
):
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", tiles.MIN_BLOCK_ROWS)
    assert_link_counts_match(
        spark, np.random.default_rng(5).normal(size=(3000, dimension)), threshold
    )


def test_assigns_group_to_every_sample_embedding(spark, tiny_dir):
    groups = collect_by_id(queries.embedding_duplicates(spark, tiny_dir), "vec_id")
    assert (
        groups.keys()
        == collect_by_id(load_table(spark, tiny_dir, "embeddings"), "vec_id").keys()
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert group_similar_embeddings(empty_df).collect() == []
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
    assert (
        find_nearest_neighbours(
            empty_df, create_embeddings_df(spark, [[1, 2]])
        ).collect()
        == []
    )
