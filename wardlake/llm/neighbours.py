"""Approximate maximum inner product search using multi-probe p-stable locality-sensitive hashing (LSH).

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product minimizes the
Euclidean distance. Each table hashes a vector by quantizing random Gaussian projections into slots (Datar et
al., 2004). A query probes its own bucket, then those with some slots perturbed by one, in order of
estimated success probability: the closest slot boundaries first (Lv et al., "Multi-probe LSH",
VLDB 2007). Candidates from all tables are merged and reranked by exact inner product.

The probe count is tuned to the minimum that reaches the target recall on a bounded sample of the
queries, measured against brute force. Buckets are partitioned into cells, each query is shuffled only to the
cells it probes, and oversized cells are split into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive
from wardlake.llm.batches import (
    batch_slices,
    concatenated_ranges,
    lengths_to_offsets,
    pack_lists,
    unpack_lists,
)
from wardlake.llm.rows import deduplicate_by_id
from wardlake.llm.tiles import JoinSide, compare_in_tiles
from wardlake.llm.vectors import (
    IS_VALID_VECTOR,
    as_matrix,
    bounded_sample,
    normalize_rows,
)
from wardlake.workspace import materialize

SLOT_WIDTH = 3.0
# Tables that need more probes than this to reach the target recall are rebuilt with fewer, larger buckets.
MAX_PROBES = 256
_ROWS_PER_BUCKET = 32
_BLOCK_BYTES = 2**24
_MAX_MATRIX_ELEMENTS = 2**20
_MAX_SCORED_PAIRS = 2**21
_HITS_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions, shaped (table, hash), with the ``probes`` per table and the measured ``recall``."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    radius: float
    probes: int = 1
    recall: float = 1.0

    @classmethod
    def random(
        cls, tables: int, hashes: int, dimension: int, radius: float, seed: int
    ) -> "HashTables":
        """Create random tables for vectors with norm at most ``radius``. Zero hashes gives one bucket per table."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((tables, hashes, dimension + 1))
        return cls(
            directions,
            rng.random((tables, hashes)),
            rng.integers(2**63, size=(tables, hashes)),
            radius,
        )

    @property
    def dimension(self) -> int:
        return self.directions.shape[2] - 1

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each indexed vector in each table."""
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return self._bucket(self._project(np.column_stack([scaled, extra_coordinate])))

    def probe_sequence(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """Return the ``probes`` lowest-cost buckets for each query and table, in ascending order of cost.

        Perturbing a slot costs the squared distance to the crossed boundary. Costs are additive, so pruning
        to the cheapest combinations after each hash still gives the exact result.
        """
        projections = self._project(
            np.column_stack([normalize_rows(queries), np.zeros(len(queries))])
        )
        buckets = self._bucket(projections)[..., None]
        costs = np.zeros(buckets.shape)
        for slot_offset, step in zip(
            np.moveaxis(projections % 1, 2, 0), self.multipliers.T, strict=True
        ):
            down_cost = slot_offset[..., None] ** 2
            up_cost = (1 - slot_offset[..., None]) ** 2
            step = step[:, None]
            costs = np.concatenate([costs, costs + down_cost, costs + up_cost], axis=2)
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=2)
            cheapest = np.argsort(costs, axis=2, stable=True)[..., :probes]
            costs = np.take_along_axis(costs, cheapest, 2)
            buckets = np.take_along_axis(buckets, cheapest, 2)
        return buckets

    def _project(self, points: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(points, self.directions, axes=(1, 2)) / SLOT_WIDTH
            + self.shifts
        )

    def _bucket(self, projections: np.ndarray) -> np.ndarray:
        # The sum wraps on overflow. The offset prevents buckets with all-zero slots from colliding across tables.
        return ((np.floor(projections).astype(np.int64) + 101) * self.multipliers).sum(
            axis=2
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 12,
    sampled_queries: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own
    ID, ties are broken by ascending ID, and all candidates are returned if there are ``k`` or fewer. Vectors that
    are null, empty, zero or have a null or non-finite component are excluded, and shorter vectors are
    zero-padded. Rows are deduplicated by ``vec_id``, and null IDs are dropped. If either input
    is empty, so is the result.

    ``sampled_queries`` limits the sample used to tune the probe count for the target ``recall``.
    """
    index_df = _select_valid_vectors(embeddings)
    query_df = _select_valid_vectors(queries)
    # Only the first k + 1 identical vectors can appear in a result; the extra one allows for an excluded self-match.
    ranked = derive(
        index_df, copy="row_number() OVER (PARTITION BY vector ORDER BY id)"
    )
    index_df = materialize(ranked.where(f"copy <= {k + 1}").drop("copy"))
    lsh = tune_tables(index_df, query_df, k, recall, tables, sampled_queries, seed)
    hits = materialize(_search(index_df, query_df, lsh, k))

    # Queries with fewer than k hits fall back to an exhaustive search using a single-bucket table.
    complete_ids = hits.where(f"rank = {k}").selectExpr("query_id AS id")
    retry_df = materialize(query_df.join(complete_ids, "id", "left_anti"))
    if not retry_df.isEmpty():
        fallback = HashTables.random(1, 0, lsh.dimension, lsh.radius, seed)
        hits = hits.join(complete_ids.toDF("query_id"), "query_id").unionByName(
            _search(index_df, retry_df, fallback, k)
        )
    return hits.selectExpr("query_id", "rank", "id AS vec_id", "score")


def tune_tables(
    index_df: DataFrame,
    query_df: DataFrame,
    k: int,
    recall: float,
    tables: int,
    sampled_queries: int,
    seed: int,
) -> HashTables:
    """Return the tables with the most hashes, then the fewest probes, that reach ``recall`` on a query sample."""
    norm_expr = "aggregate(vector, 0D, (length, x) -> hypot(length, x))"
    count, dimension, radius = index_df.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_expr})"
    ).first()
    query_count, query_dimension = query_df.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    dimension = max(dimension or 1, query_dimension or 1)
    radius = radius or 1.0
    sample = bounded_sample(query_df, query_count, sampled_queries).sort_by("id")
    max_hashes = (
        round(math.log2(max(1, count / _ROWS_PER_BUCKET))) if sample.num_rows else 0
    )

    if max_hashes:
        sample_ids = np.asarray(sample["id"])
        sample_vectors = as_matrix(sample["vector"], dimension)
        exact = _exact_neighbours(index_df, sample_ids, sample_vectors, k)
        query_idx = np.searchsorted(sample_ids, exact["query_id"])
        neighbours = as_matrix(exact["vector"], dimension)
        for hashes in range(max_hashes, 0, -1):
            lsh = HashTables.random(tables, hashes, dimension, radius, seed)
            hits = (
                lsh.probe_sequence(sample_vectors, MAX_PROBES)[query_idx]
                == lsh.buckets(neighbours)[..., None]
            )
            recall_by_probes = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
                axis=0
            )
            if recall_by_probes[-1] >= recall:
                probe_idx = int(np.searchsorted(recall_by_probes, recall))
                return replace(
                    lsh, probes=probe_idx + 1, recall=float(recall_by_probes[probe_idx])
                )
    return HashTables.random(1, 0, dimension, radius, seed)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        deduplicate_by_id(embeddings, "vec_id")
        .selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        .where(IS_VALID_VECTOR)
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    return derive(
        hits, rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)"
    ).where(f"rank <= {k}")


def _exact_neighbours(
    index_df: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> pa.Table:
    """Find the top ``k`` neighbours of a small query set by brute force, as ``query_id`` and ``vector`` rows."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"])
            scores = queries @ as_matrix(batch["vector"], queries.shape[1]).T
            best = np.argsort(-scores, axis=1)[:, : k + 1]
            hits = [
                np.repeat(query_ids, best.shape[1]),
                ids[best].ravel(),
                np.take_along_axis(scores, best, 1).ravel(),
            ]
            yield pa.record_batch(hits, names=["query_id", "id", "score"])

    nearest = materialize(
        _rank_top_k(
            index_df.mapInArrow(score_batches, _HITS_SCHEMA).where("id <> query_id"), k
        )
    )
    return index_df.join(nearest, "id").select("query_id", "vector").toArrow()


def _search(
    index_df: DataFrame, query_df: DataFrame, lsh: HashTables, k: int
) -> DataFrame:
    block_rows = max(1, _BLOCK_BYTES // (8 * lsh.dimension))
    cell_count = math.ceil(2 * index_df.count() * len(lsh.shifts) / block_rows) or 1
    routed = _route_to_cells(query_df, JoinSide.LEFT, lsh, cell_count).unionByName(
        _route_to_cells(index_df, JoinSide.RIGHT, lsh, cell_count)
    )
    candidates = compare_in_tiles(
        materialize(routed).selectExpr("id", "vector", "side", "inline(visits)"),
        lambda left, right: _tile_top_k(left, right, lsh.dimension, k),
        "query_id bigint, ids array<bigint>, scores array<double>",
        block_rows,
    )

    def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_merge_top_k(batch, k) for batch in batches)

    merged = (
        candidates.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_hits, _HITS_SCHEMA)
    )
    return _rank_top_k(
        aggregate(
            merged.repartition("query_id"), ["query_id", "id"], score="max(score)"
        ),
        k,
    )


def _route_to_cells(
    rows: DataFrame, side: JoinSide, lsh: HashTables, cell_count: int
) -> DataFrame:
    """Add ``visits``: each ``cell`` a row is routed to, with the ``buckets`` it belongs to or probes in that cell."""
    is_query = side is JoinSide.LEFT
    step = max(
        1,
        _MAX_MATRIX_ELEMENTS
        // (len(lsh.shifts) * (lsh.probes if is_query else 1) + lsh.dimension),
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            vectors = as_matrix(chunk["vector"], lsh.dimension)
            buckets = (
                lsh.probe_sequence(vectors, lsh.probes)
                if is_query
                else lsh.buckets(vectors)
            )
            buckets = buckets.reshape(len(vectors), -1)
            buckets = np.take_along_axis(
                buckets, np.argsort((buckets >> 16) % cell_count, axis=1), 1
            )
            cells = (buckets >> 16) % cell_count
            is_cell_start = np.diff(cells, axis=1, prepend=-1) != 0
            cell_buckets = pack_lists(
                buckets.ravel(),
                np.diff(np.flatnonzero(is_cell_start), append=buckets.size),
            )
            visits = pa.StructArray.from_arrays(
                [cells[is_cell_start], cell_buckets], ["cell", "buckets"]
            )
            yield chunk.append_column(
                "visits", pack_lists(visits, is_cell_start.sum(axis=1))
            )

    schema = derive(
        rows, visits="CAST(NULL AS ARRAY<STRUCT<cell: BIGINT, buckets: ARRAY<BIGINT>>>)"
    ).schema
    return derive(rows.mapInArrow(route_batches, schema), side=f"{side}")


def _tile_top_k(
    queries: pa.Table, members: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates from the buckets it probes within a tile."""
    members = members.sort_by("id")
    ids = np.asarray(members["id"])
    vectors = as_matrix(members["vector"], dimension)
    query_vectors = as_matrix(queries["vector"], dimension)
    # Over-fetch, since a candidate appears once per probed bucket it belongs to and may be the query itself.
    fetch_count = (k + 1) * unpack_lists(members["buckets"])[1].max(initial=1)

    best_ids, best_scores = [], []
    scored = _score_buckets(
        queries["buckets"], query_vectors, members["buckets"], vectors
    )
    for query_id, query, (candidates, scores) in zip(
        np.asarray(queries["id"]), query_vectors, scored, strict=True
    ):
        if len(scores) > fetch_count:
            cutoff = np.partition(scores, -fetch_count)[-fetch_count]
            candidates = candidates[scores >= cutoff - 1e-9 * abs(cutoff)]
        candidates = np.array(
            sorted(set(candidates[ids[candidates] != query_id].tolist())), np.int64
        )
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        best = np.argsort(-scores, stable=True)[:k]
        best_ids.append(ids[candidates[best]])
        best_scores.append(scores[best])
    columns = {
        "ids": pa.array(best_ids, pa.list_(pa.int64())),
        "scores": pa.array(best_scores, pa.list_(pa.float64())),
    }
    return pa.table({"query_id": queries["id"], **columns})


def _score_buckets(
    probes: pa.ChunkedArray,
    queries: np.ndarray,
    vector_buckets: pa.ChunkedArray,
    vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's candidate indices and inner products, using one matrix product per bucket."""
    bucket_ids, bucket_counts = unpack_lists(vector_buckets)
    sort_order = np.argsort(bucket_ids)
    bucket_ids = bucket_ids[sort_order]
    vector_idx = np.repeat(np.arange(len(vectors)), bucket_counts)[sort_order]
    probed_buckets, probe_counts = unpack_lists(probes)
    starts = np.searchsorted(bucket_ids, probed_buckets)
    sizes = np.searchsorted(bucket_ids, probed_buckets, side="right") - starts
    query_idx = np.repeat(np.arange(len(queries)), probe_counts)
    probe_offsets = lengths_to_offsets(probe_counts)
    pair_offsets = lengths_to_offsets(sizes)

    for query_slice in batch_slices(
        np.diff(pair_offsets[probe_offsets]), _MAX_SCORED_PAIRS
    ):
        probe_idx = np.arange(
            probe_offsets[query_slice.start], probe_offsets[query_slice.stop]
        )
        query_offsets = pair_offsets[
            probe_offsets[query_slice.start : query_slice.stop + 1]
        ]
        candidates = vector_idx[
            concatenated_ranges(starts[probe_idx], sizes[probe_idx])
        ]
        scores = np.empty(len(candidates))
        hits = probe_idx[sizes[probe_idx] > 0]
        hits = hits[np.argsort(starts[hits])]
        for bucket_probes in np.split(
            hits, np.flatnonzero(np.diff(starts[hits], prepend=-1))
        )[1:]:
            start = starts[bucket_probes[0]]
            size = sizes[bucket_probes[0]]
            score_idx = (
                pair_offsets[bucket_probes, None] - query_offsets[0] + np.arange(size)
            )
            scores[score_idx] = (
                queries[query_idx[bucket_probes]]
                @ vectors[vector_idx[start : start + size]].T
            )
        for start, stop in pairwise(query_offsets - query_offsets[0]):
            yield candidates[start:stop], scores[start:stop]


def _merge_top_k(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Merge a batch of candidate lists into the top ``k`` distinct hits per query."""
    (ids, lengths), (scores, _) = unpack_lists(batch["ids"]), unpack_lists(
        batch["scores"]
    )
    hits = pa.record_batch(
        {"query_id": np.repeat(batch["query_id"], lengths), "id": ids, "score": scores}
    )
    hits = hits.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    query_ids = np.asarray(hits["query_id"])
    ids = np.asarray(hits["id"])
    is_first = np.ones(len(ids), bool)
    is_first[1:] = (query_ids[1:] != query_ids[:-1]) | (ids[1:] != ids[:-1])
    query_ids = query_ids[is_first]
    return hits.filter(is_first).filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )
