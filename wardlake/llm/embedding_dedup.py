"""Near-duplicate detection for embeddings, using spherical k-means clusters to limit comparisons.

Centroids are fitted on a bounded sample. Each vector's primary cluster is that of its nearest centroid,
and vectors with the same cluster and label are compared by blocked matrix multiplication (after Abbas et al.,
"SemDeDup", 2023). A vector also probes every lower-indexed cluster whose boundary is close enough to allow
a match, and is compared with that cluster's members. Every matching pair is therefore compared exactly once,
and the centroids affect only performance. Exact duplicates are collapsed before comparison, and large
clusters are split into tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardlake.functions.sql import aggregate, derive
from wardlake.llm.batches import pack_lists
from wardlake.llm.links import (
    LINKS_SCHEMA,
    find_exact_duplicates,
    assign_components,
    summarise_links,
)
from wardlake.llm.rows import shuffle_hash_join, deduplicate_by_id
from wardlake.llm.tiles import JoinSide, compare_in_tiles, balanced_block_size
from wardlake.llm.vectors import (
    IS_VALID_VECTOR,
    as_matrix,
    bounded_sample,
    normalize_rows,
)
from wardlake.workspace import materialize

_SAMPLES_PER_CELL = 16
_KMEANS_ITERATIONS = 8
_MAX_MATRIX_ELEMENTS = 2**22
# Well above the rounding error of a cosine similarity, so rounding can add a cluster probe but never drop one.
_EPSILON = 1e-9


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, *, max_sample_bytes: int = 2**27
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected
    component) and ``kept``, which is true only for that representative. A vector has no links if its label is
    null, or if it is null, empty, zero or contains a null or non-finite element. Shorter vectors are zero-padded.
    Rows with a null ``vec_id`` are dropped, the rest are deduplicated by ``vec_id``, and other columns are ignored.
    Empty input produces empty output.

    The cluster count is the number of blocks needed for the largest label, since smaller clusters would only add
    probes. It is capped by the square root of the vector count and by what a sample of ``max_sample_bytes`` can
    support. The broadcast centroids use at most 1/16 of that limit. Results do not depend on the clustering.
    """
    vectors_df = deduplicate_by_id(embeddings, "vec_id").selectExpr(
        "bigint(vec_id) AS id", "label", "embedding AS vector"
    )
    valid_df = vectors_df.where(f"label IS NOT NULL AND {IS_VALID_VECTOR}")
    copies = find_exact_duplicates(valid_df, "label, vector")
    distinct_df = materialize(
        shuffle_hash_join(
            valid_df, copies.where("id = original").select("id", "copies"), "id"
        )
    )
    label_stats_df = aggregate(
        distinct_df, ["label"], members="count(*)", dimension="max(size(vector))"
    )
    stats_df = label_stats_df.selectExpr(
        "coalesce(sum(members), 0)",
        "coalesce(max(members), 0)",
        "coalesce(max(dimension), 1)",
    )
    vector_count, max_label_size, dimension = stats_df.first()

    cluster_count = min(
        math.isqrt(vector_count),
        math.ceil(max_label_size / balanced_block_size(distinct_df, vector_count)),
    )
    sample_size = min(
        _SAMPLES_PER_CELL * cluster_count, max(1, max_sample_bytes // (8 * dimension))
    )
    sample = normalize_rows(
        as_matrix(
            bounded_sample(distinct_df, vector_count, sample_size)["vector"], dimension
        )
    )
    centroids = (
        spherical_k_means(sample, len(sample) // _SAMPLES_PER_CELL)
        if len(sample)
        else np.eye(1, dimension)
    )
    broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def candidate_clusters_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for unit_vectors in _iter_vector_batches(
                normalize_rows(as_matrix(vectors, dimension)), broadcast_centroids.value
            ):
                yield _candidate_cells(
                    unit_vectors, broadcast_centroids.value, threshold
                )

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        unit_vectors = [
            normalize_rows(as_matrix(block["vector"], dimension))
            for block in (left, right)
        ]
        return summarise_links(
            unit_vectors[0] @ unit_vectors[1].T >= threshold, left, right
        )

    assigned_df = materialize(
        distinct_df.withColumn("cells", candidate_clusters_udf("vector"))
    )
    (exploded_count,) = assigned_df.selectExpr(
        "coalesce(sum(size(cells) + 1), 0)"
    ).first()
    # Emit each vector twice for its primary cluster: for the self-join, and as the right side for probing vectors.
    exploded_df = assigned_df.selectExpr(
        "*", "posexplode(array_prepend(cells, cells[0])) AS (place, centroid)"
    )
    side_expr = f"CASE place WHEN 0 THEN {JoinSide.BOTH} WHEN 1 THEN {JoinSide.RIGHT} ELSE {JoinSide.LEFT} END"
    candidates_df = derive(
        exploded_df,
        cell="struct(label, centroid, place = 0 AS is_within)",
        side=side_expr,
    )
    candidates_df = candidates_df.select("id", "vector", "copies", "cell", "side")
    links_df = compare_in_tiles(
        candidates_df,
        compare_blocks,
        LINKS_SCHEMA,
        balanced_block_size(assigned_df, exploded_count),
    )
    components_df = vectors_df.select("id").join(
        assign_components(copies, materialize(links_df)), "id", "left"
    )
    components_df = derive(
        components_df,
        n_links="coalesce(n_links, 0)",
        component_id="coalesce(component_id, id)",
    )
    return components_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def spherical_k_means(unit_vectors: np.ndarray, cluster_count: int) -> np.ndarray:
    """Fit one or more unit centroids to randomly ordered unit vectors. Empty clusters keep their previous centroid."""
    centroids = unit_vectors[: max(cluster_count, 1)].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in _iter_vector_batches(unit_vectors, centroids):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonempty = sums.any(axis=1)
        centroids[is_nonempty] = normalize_rows(sums[is_nonempty])
    return centroids


def _iter_vector_batches(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``unit_vectors`` in order, in batches that bound the size of the vector-centroid similarity matrix."""
    batch_size = max(1, _MAX_MATRIX_ELEMENTS // len(centroids))
    return (
        unit_vectors[start : start + batch_size]
        for start in range(0, len(unit_vectors), batch_size)
    )


def _candidate_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> pa.ListArray:
    """Return each vector's primary cluster, followed by every lower-indexed cluster that may contain a match.

    A vector x with nearest centroid h is at least (x.h - x.c) / |h - c| away from any point closer to c than to h.
    """
    similarities = unit_vectors @ centroids.T
    primary_clusters = similarities.argmax(axis=1)
    margins = similarities.max(axis=1, keepdims=True) - similarities
    is_candidate = margins <= _cosine_to_distance(threshold) * _cosine_to_distance(
        centroids[primary_clusters] @ centroids.T
    )
    is_candidate &= np.arange(len(centroids)) <= primary_clusters[:, None]
    cluster_ids_desc = len(centroids) - 1 - np.nonzero(is_candidate[:, ::-1])[1]
    return pack_lists(cluster_ids_desc.astype(np.int32), is_candidate.sum(axis=1))


def _cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, padded for rounding error."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0) + _EPSILON)
