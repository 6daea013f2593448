"""NumPy computations that the tasks of `wardlake.models.grouped_forest` run on bounded blocks of rows.

The root of a tree is node 1, and the children of node n are 2n and 2n + 1.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The trees in a group (the `grove` column) share one copy of each row, with one bitmask bit per tree.
_TREES_PER_GROUP = 30
_ROWS_PER_CHUNK = 2**14
# A row's bootstrap sample count is Poisson distributed with mean 1. These are the cumulative probabilities.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_HISTOGRAM_CELL_DTYPE = np.dtype(
    [("feature", "u1"), ("code", "i8"), ("rows", "f8"), ("mass", "f8")]
)
_SPLIT_DTYPE = np.dtype(
    [
        ("gain", "f8"),
        ("feature", "i8"),
        ("code", "i8"),
        ("left_mean", "f8"),
        ("right_mean", "f8"),
    ]
)

HISTOGRAMS_SCHEMA = "forest long, tree long, node long, members long, cells binary"
SPLITS_SCHEMA = "forest long, tree long, node long, gain double, feature long, code long, left_mean double, right_mean double"
CHUNKS_SCHEMA = "forest long, grove long, node long, parcel binary"
VOTES_SCHEMA = "forest long, row_key long, depth long, total double, trees long"


class ForestBlockTasks:
    """Task functions for forests of ``trees`` trees that predict at each of ``depths``.

    A row's feature codes are ``num_numeric`` bin indices followed by ``num_categorical`` category hashes.
    ``trunk_splits`` holds the splits of the upper tree levels, in `SPLITS_SCHEMA`.
    """

    def __init__(
        self,
        num_numeric: int,
        num_categorical: int,
        bins: int,
        trees: int,
        seed: int,
        depths: Sequence[int],
    ) -> None:
        self.numbers = num_numeric
        self.trees = trees
        self.depths = sorted(set(depths))
        self.seed = np.array([seed], "i4" if -(2**31) <= seed < 2**31 else "i8")
        code_dtypes = [np.min_scalar_type(bins)] * num_numeric + [
            "i8"
        ] * num_categorical
        self.features = [f"code_{feature}" for feature in range(len(code_dtypes))]
        base_fields = [
            ("row_key", "i8"),
            ("target", "f8"),
            ("is_test", "?"),
            ("trees", "u4"),
        ]
        self.row = np.dtype(
            [*base_fields, *zip(self.features, code_dtypes, strict=True)]
        )

    def histograms(
        self, key: tuple, block: pa.Table, trunk_splits: pa.Table
    ) -> pa.Table:
        """Compute the block's partial histograms (`HISTOGRAMS_SCHEMA`) for nodes just below the deepest trunk level."""
        rows, records = self._packed(block), []
        unique_codes, codes = self._numbered(rows)
        level = int(trunk_splits["node"].to_numpy().max(initial=0)).bit_length()
        for tree, node, row_idx, _, is_frontier in self._walk(rows, trunk_splits):
            if is_frontier and node >> level:
                weights = (
                    self._draws(rows["row_key"][row_idx], tree)
                    * ~rows["is_test"][row_idx]
                )
                sampled_idx = row_idx[weights > 0]
                weights = weights[weights > 0]
                weighted_targets = weights * rows["target"][sampled_idx]
                cells = b""
                for feature, feature_codes in enumerate(unique_codes):
                    cell_ids, *sums = _aggregate_cells(
                        codes[feature][sampled_idx],
                        len(feature_codes),
                        weights,
                        weighted_targets,
                    )
                    cells += np.rec.fromarrays(
                        [
                            np.full(len(cell_ids), feature),
                            feature_codes[cell_ids],
                            *sums,
                        ],
                        _HISTOGRAM_CELL_DTYPE,
                    ).tobytes()
                records.append((key[0].as_py(), tree, node, len(row_idx), cells))
        return _to_arrow_table(HISTOGRAMS_SCHEMA, list(zip(*records, strict=True)))

    def split(self, key: tuple, partial_histograms: pa.Table) -> pa.Table:
        """Merge one node's partial histograms and return its best split as a `SPLITS_SCHEMA` row."""
        forest, tree, node = (np.array([part.as_py()]) for part in key)
        cells = np.frombuffer(
            b"".join(partial_histograms["cells"].to_pylist()), _HISTOGRAM_CELL_DTYPE
        )
        if not len(cells):
            return _to_arrow_table(SPLITS_SCHEMA, [])
        candidates = []
        for feature in range(len(self.features)):
            feature_cells = cells[cells["feature"] == feature]
            unique_codes, codes = np.unique(feature_cells["code"], return_inverse=True)
            candidates.append(
                self._best_codes(
                    feature,
                    codes,
                    len(unique_codes),
                    1,
                    feature_cells["rows"],
                    feature_cells["mass"],
                )
            )
            candidates[-1]["code"] = unique_codes[candidates[-1]["code"]]
        best = _select_best_splits(candidates, tree, node)
        return _to_arrow_table(
            SPLITS_SCHEMA,
            [forest, tree, node, *(best[name] for name in _SPLIT_DTYPE.names)],
        )

    def parcels(self, key: tuple, block: pa.Table, trunk_splits: pa.Table) -> pa.Table:
        """Serialize the block's rows into chunks (`CHUNKS_SCHEMA`), once per tree group and frontier node reached."""
        rows = self._packed(block)
        assignments = {}
        records = []
        for tree, node, row_idx, _, is_frontier in self._walk(rows, trunk_splits):
            if is_frontier:
                tree_group, bit = divmod(tree - 1, _TREES_PER_GROUP)
                assignments.setdefault((tree_group, node), []).append((bit, row_idx))
        for shuffle_key, tree_rows in assignments.items():
            rows["trees"] = 0
            for bit, row_idx in tree_rows:
                rows["trees"][row_idx] |= 1 << bit
            node_rows = rows[rows["trees"] > 0]
            for start in range(0, len(node_rows), _ROWS_PER_CHUNK):
                records.append(
                    (
                        key[0].as_py(),
                        *shuffle_key,
                        node_rows[start : start + _ROWS_PER_CHUNK].tobytes(),
                    )
                )
        return _to_arrow_table(CHUNKS_SCHEMA, list(zip(*records, strict=True)))

    def trunk_votes(
        self, key: tuple, block: pa.Table, trunk_splits: pa.Table
    ) -> pa.Table:
        """Return votes (`VOTES_SCHEMA`) for a block of test rows at the depths that need only the trunk's splits."""
        rows = self._packed(block)
        totals, counts = np.zeros((2, len(self.depths), len(rows)))
        for _, node, row_idx, mean, is_frontier in self._walk(rows, trunk_splits):
            level = node.bit_length() - 1
            for depth_idx, depth in enumerate(self.depths):
                if depth == level or (depth > level and is_frontier is None):
                    totals[depth_idx, row_idx] += mean
                    counts[depth_idx, row_idx] += 1
        return self._votes(key, rows, totals, counts)

    def branch_votes(self, key: tuple, chunks: pa.Table) -> pa.Table:
        """Grow a tree group's subtrees from one node and return their votes (`VOTES_SCHEMA`) at the depths below it."""
        _, tree_group, root = (part.as_py() for part in key)
        rows = np.frombuffer(b"".join(chunks["parcel"].to_pylist()), self.row)
        rows = rows[np.argsort(rows["row_key"])]
        unique_codes, codes = self._numbered(rows)
        row_keys, targets, is_test, tree_masks = (
            rows[name].copy() for name in ("row_key", "target", "is_test", "trees")
        )
        totals, counts = np.zeros((2, len(self.depths), len(rows)))
        trees_per_batch = max(1, 2**16 // len(rows))
        for batch_start in range(0, _TREES_PER_GROUP, trees_per_batch):
            bits = np.arange(
                batch_start, min(batch_start + trees_per_batch, _TREES_PER_GROUP)
            )
            node_idx, row_idx = np.nonzero(tree_masks >> bits[:, None] & 1)
            trees, nodes = tree_group * _TREES_PER_GROUP + bits + 1, np.full(
                len(bits), root
            )
            weights = (
                self._draws(row_keys[row_idx], trees[node_idx]) * ~is_test[row_idx]
            )
            is_active = (np.bincount(node_idx, weights, len(bits))[node_idx] > 0) & (
                (weights > 0) | is_test[row_idx]
            )
            for level in range(root.bit_length(), self.depths[-1] + 1):
                node_idx = node_idx[is_active]
                row_idx = row_idx[is_active]
                weights = weights[is_active]
                if not len(node_idx):
                    break
                has_rows = np.bincount(node_idx, minlength=len(nodes)) > 0
                node_idx, trees, nodes = (
                    (np.cumsum(has_rows) - 1)[node_idx],
                    trees[has_rows],
                    nodes[has_rows],
                )
                train_idx = np.flatnonzero(weights > 0)
                test_idx = np.flatnonzero(weights == 0)
                train_node_idx, sampled_idx, train_weights = (
                    node_idx[train_idx],
                    row_idx[train_idx],
                    weights[train_idx],
                )
                weighted_targets = train_weights * targets[sampled_idx]
                candidates = [
                    self._best_codes(
                        feature,
                        train_node_idx * num_codes + codes[feature][sampled_idx],
                        num_codes,
                        len(nodes),
                        train_weights,
                        weighted_targets,
                    )
                    for feature, num_codes in enumerate(map(len, unique_codes))
                ]
                best = _select_best_splits(candidates, trees, nodes)
                feature, is_active = (
                    best["feature"][node_idx],
                    (best["gain"] > 0)[node_idx],
                )
                node_idx = 2 * node_idx + ~self._goes_left(
                    feature, codes[feature, row_idx], best["code"][node_idx]
                )
                means = np.column_stack([best["left_mean"], best["right_mean"]]).ravel()
                for depth_idx, depth in enumerate(self.depths):
                    if depth >= level:
                        scored_idx = (
                            test_idx
                            if depth == level
                            else test_idx[~is_active[test_idx]]
                        )
                        np.add.at(
                            totals[depth_idx],
                            row_idx[scored_idx],
                            means[node_idx[scored_idx]],
                        )
                        np.add.at(counts[depth_idx], row_idx[scored_idx], 1.0)
                trees, nodes = (
                    np.repeat(trees, 2),
                    (2 * nodes[:, None] + [0, 1]).ravel(),
                )
        return self._votes(key, rows, totals, counts)

    def _packed(self, block: pa.Table) -> np.ndarray:
        rows = np.zeros(len(block), self.row)
        for name in ("row_key", "target", "is_test", *self.features):
            rows[name] = block[name].to_numpy()
        return rows

    def _numbered(self, rows: np.ndarray) -> tuple[Sequence[np.ndarray], np.ndarray]:
        """Factorize each feature into its sorted distinct codes and each row's index into them."""
        unique_codes, codes = zip(
            *(np.unique(rows[name], return_inverse=True) for name in self.features),
            strict=True,
        )
        return unique_codes, np.stack(codes).astype(
            np.min_scalar_type(max(map(len, unique_codes)))
        )

    def _walk(self, rows: np.ndarray, trunk_splits: pa.Table) -> Iterator[tuple]:
        """Yield ``(tree, node, row_idx, mean, is_frontier)`` for every node that the rows reach.

        ``is_frontier`` is True if the node has yet to be split and False if it already has been.
        It is None at a leaf, whose mean also applies at all greater depths.
        """
        splits = {
            (split["tree"], split["node"]): split for split in trunk_splits.to_pylist()
        }
        codes = [rows[name].copy() for name in self.features]
        for tree in range(1, self.trees + 1):
            stack = [(1, np.arange(len(rows)), math.nan, False)]
            while stack:
                node, row_idx, mean, is_leaf = stack.pop()
                if not len(row_idx):
                    continue
                split = splits.get((tree, node))
                yield tree, node, row_idx, mean, (
                    None if is_leaf or node >> self.depths[-1] else split is None
                )
                if split:
                    goes_left = self._goes_left(
                        split["feature"],
                        codes[split["feature"]][row_idx],
                        split["code"],
                    )
                    stack.append(
                        (
                            2 * node,
                            row_idx[goes_left],
                            split["left_mean"],
                            split["gain"] == 0,
                        )
                    )
                    stack.append(
                        (
                            2 * node + 1,
                            row_idx[~goes_left],
                            split["right_mean"],
                            split["gain"] == 0,
                        )
                    )

    def _draws(self, row_keys: np.ndarray, tree: np.ndarray | int) -> np.ndarray:
        hashes = _xxhash64(
            self.seed, _xxhash64(np.atleast_1d(tree).astype("i4"), row_keys.view("u8"))
        )
        return np.searchsorted(_POISSON_CDF, (hashes >> 11) / 2**53).astype(float)

    def _goes_left(
        self, feature: np.ndarray | int, codes: np.ndarray, split_code: np.ndarray | int
    ) -> np.ndarray:
        """Return the left-child mask: numeric codes up to ``split_code``, or categorical codes equal to it."""
        return (codes == split_code) | ((codes < split_code) & (feature < self.numbers))

    def _best_codes(
        self,
        feature: int,
        cells: np.ndarray,
        num_codes: int,
        num_nodes: int,
        weights: np.ndarray,
        target_sums: np.ndarray,
    ) -> np.ndarray:
        """Find the split on ``feature`` that most reduces each node's squared error.

        ``cells`` holds histogram indices, computed as ``node * num_codes + code``.
        """
        cell_ids, counts, target_sums = _aggregate_cells(
            cells, num_nodes * num_codes, weights, target_sums
        )
        node_idx = cell_ids // num_codes
        node_starts = np.searchsorted(node_idx, np.arange(num_nodes))
        node_counts = np.add.reduceat(counts, node_starts)
        node_sums = np.bincount(node_idx, target_sums)
        if feature < self.numbers:
            counts = (
                np.cumsum(counts) - (np.cumsum(node_counts) - node_counts)[node_idx]
            )
            # Sum each node separately so that a huge target in one can't cause precision loss in the others.
            offsets = np.arange(len(node_idx)) - node_starts[node_idx]
            padded_sums = np.zeros((offsets.max() + 1, num_nodes))
            flat_idx = offsets * num_nodes + node_idx
            padded_sums.ravel()[flat_idx] = target_sums
            target_sums = padded_sums.cumsum(axis=0).ravel()[flat_idx]
        right_counts = node_counts[node_idx] - counts
        left_means = target_sums / counts
        right_means = np.divide(
            node_sums[node_idx] - target_sums,
            right_counts,
            out=left_means.copy(),
            where=right_counts > 0,
        )
        gain = np.fmax((left_means - right_means) ** 2 * counts * right_counts, 0)
        tied_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_starts)[node_idx]
        )
        best_idx = tied_idx[
            np.searchsorted(node_idx[tied_idx], np.arange(num_nodes), "right") - 1
        ]
        splits = np.empty(num_nodes, _SPLIT_DTYPE)
        splits["gain"], splits["feature"], splits["code"] = (
            gain[best_idx],
            feature,
            cell_ids[best_idx] % num_codes,
        )
        splits["left_mean"], splits["right_mean"] = (
            left_means[best_idx],
            right_means[best_idx],
        )
        return splits

    def _votes(
        self, key: tuple, rows: np.ndarray, totals: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        depth_idx, row_idx = np.nonzero(counts)
        forest = np.full(len(row_idx), key[0].as_py())
        depth = np.array(self.depths)[depth_idx]
        return _to_arrow_table(
            VOTES_SCHEMA,
            [
                forest,
                rows["row_key"][row_idx],
                depth,
                totals[depth_idx, row_idx],
                counts[depth_idx, row_idx].astype("i8"),
            ],
        )


def _aggregate_cells(
    cells: np.ndarray, num_cells: int, weights: np.ndarray, weighted_targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``cells`` (all below ``num_cells``) with their sums of weights and weighted targets."""
    if num_cells > 32 * len(cells):
        cell_ids, cells = np.unique(cells, return_inverse=True)
        return (
            cell_ids,
            np.bincount(cells, weights),
            np.bincount(cells, weighted_targets),
        )
    counts = np.bincount(cells, weights)
    cell_ids = np.flatnonzero(counts > 0)
    return cell_ids, counts[cell_ids], np.bincount(cells, weighted_targets)[cell_ids]


def _select_best_splits(
    candidates: Sequence[np.ndarray], trees: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Select each node's highest-gain split, breaking ties by a hash of the tree, node and feature."""
    splits = np.stack(candidates)
    features = np.arange(len(candidates), dtype="i4")[:, None]
    tiebreaker = _xxhash64(
        features, _xxhash64(nodes, _xxhash64(trees.astype("i4"), np.array([42], "u8")))
    ).view("i8")
    tiebreaker[splits["gain"] < splits["gain"].max(axis=0)] = np.iinfo("i8").min
    return splits[tiebreaker.argmax(axis=0), np.arange(len(nodes))]


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of 32-bit or 64-bit integers, each with its own seed."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    state = seeds + (prime5 + values.itemsize)
    values = values.view(f"u{values.itemsize}")
    if values.itemsize == 4:
        state = _rotate_left(state ^ values.astype("u8") * prime1, 23) * prime2 + prime3
    else:
        state = (
            _rotate_left(state ^ _rotate_left(values * prime2, 31) * prime1, 27)
            * prime1
            + prime4
        )
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _to_arrow_table(schema: str, columns: Sequence[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [tuple(field.replace(" long", " int64").split()) for field in schema.split(",")]
    )
    return (
        pa.table(list(columns), schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )
