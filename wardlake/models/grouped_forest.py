"""Distributed training of one random forest per group of rows, with all groups trained together.

MLlib fits one forest at a time, which doesn't scale to thousands of groups, and it shuffles a histogram per
partition and node, which doesn't scale to deep trees. Here only the *trunk* (the nodes with too many rows
for one task) is split using shuffled histograms, one level at a time. Rows are then shuffled to the frontier
nodes just below the trunk, whose subtrees (*branches*) are grown locally with the same split criterion, so
the trees don't depend on where the trunk ends. Test rows are included with weight 0. Subtrees are never
stored, rows are not duplicated per tree, and the rows per task are bounded regardless of group size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData

from wardlake.functions.sql import aggregate, derive, aliased_columns, evaluate_once
from wardlake.models.forest_blocks import (
    HISTOGRAMS_SCHEMA,
    CHUNKS_SCHEMA,
    SPLITS_SCHEMA,
    VOTES_SCHEMA,
    ForestBlockTasks,
)
from wardlake.models.training_rows import CATEGORIES, NUMERIC_FEATURES, TARGET
from wardlake.models.volume import ForestSettings
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum
from wardlake.session import shuffle_partitions, create_local_dataframe
from wardlake.workspace import materialize, materialize_with_count

# Nodes with more rows than this belong to the trunk.
BRANCH_ROWS = 2**18
# A row may reach a different frontier node in every tree, so the shuffle uses smaller blocks.
_SHUFFLE_BLOCK_ROWS = 2**15
_NODE_KEYS = ("forest", "tree", "node")


def predict_held_out(
    split: DataFrame, group: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Return a ``prediction`` for each test ``row_id`` from a forest fitted on the training rows of its ``group``.

    A group's predictions depend only on its own rows, and not on how they are partitioned.
    """
    return predict_at_depths(split, group, settings, [settings.depth]).drop("depth")


def predict_at_depths(
    split: DataFrame,
    group: Sequence[str],
    settings: ForestSettings,
    depths: Sequence[int],
) -> DataFrame:
    """Return the predictions of `predict_held_out` for each ``depth`` in ``depths``.

    A shallow tree is a truncated deep tree, so each tree is grown only once.
    """
    spark = split.sparkSession
    tasks = ForestBlockTasks(
        len(NUMERIC_FEATURES),
        len(CATEGORIES),
        settings.bins,
        settings.trees,
        settings.seed,
        depths,
    )
    binned_df = materialize(
        _bin_features(
            derive(split, forest=f"xxhash64({', '.join(group)})"), settings.bins
        )
    )
    group_sizes, num_large_groups = materialize_with_count(
        aggregate(binned_df, ["forest"], size="count(*)"), f"size > {BRANCH_ROWS}"
    )
    large_groups = group_sizes.where(f"size > {BRANCH_ROWS}")

    trunk_splits = create_local_dataframe(spark, [], SPLITS_SCHEMA)
    for level in range(max(depths) if num_large_groups else 0):
        partial_histograms = materialize(
            _apply_per_block(
                binned_df,
                large_groups,
                BRANCH_ROWS,
                trunk_splits,
                tasks.histograms,
                HISTOGRAMS_SCHEMA,
            )
        )
        large_nodes = aggregate(
            partial_histograms, _NODE_KEYS, size="sum(members)"
        ).where(f"size > {BRANCH_ROWS}")
        large_node_histograms = partial_histograms.join(
            materialize(large_nodes), list(_NODE_KEYS), "left_semi"
        )
        new_splits = _repartition_and_group(
            large_node_histograms, _NODE_KEYS
        ).applyInArrow(lambda key, table: tasks.split(key, table), SPLITS_SCHEMA)
        trunk_splits, num_new_splits = materialize_with_count(
            trunk_splits.union(new_splits), f"node >= {2**level}"
        )
        if not num_new_splits:
            break

    chunks = _apply_per_block(
        binned_df,
        group_sizes,
        _SHUFFLE_BLOCK_ROWS,
        trunk_splits,
        tasks.parcels,
        CHUNKS_SCHEMA,
    )
    grouped_chunks = _repartition_and_group(chunks, ["forest", "grove", "node"])
    votes = grouped_chunks.applyInArrow(
        lambda key, table: tasks.branch_votes(key, table), VOTES_SCHEMA
    )
    if num_large_groups:
        votes = votes.union(
            _apply_per_block(
                binned_df.where("is_test"),
                large_groups,
                BRANCH_ROWS,
                trunk_splits,
                tasks.trunk_votes,
                VOTES_SCHEMA,
            )
        )
    means = materialize(
        aggregate(votes, ["row_key", "depth"], mean="sum(total) / sum(trees)")
    )
    test_keys = derive(
        split.where("is_test").select("row_id").distinct(),
        row_key="xxhash64(row_id)",
        depth=f"explode(array({', '.join(map(str, tasks.depths))}))",
    )
    scored_df = test_keys.join(means, ["row_key", "depth"], "left")
    return scored_df.select(
        "row_id", "depth", *aliased_columns(prediction="greatest(mean, 0D)")
    )


def _repartition_and_group(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so that AQE can't coalesce small but compute-heavy partitions."""
    return rows.repartition(4 * shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _apply_per_block(
    rows: DataFrame,
    group_sizes: DataFrame,
    rows_per_block: int,
    trunk_splits: DataFrame,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``rows_per_block`` rows from each forest in ``group_sizes``.

    Each block is cogrouped with its forest's trunk splits.
    """
    block_counts = group_sizes.select(
        "forest", *aliased_columns(blocks=f"ceil(size / {rows_per_block})")
    )
    assigned_df = derive(
        rows.join(block_counts, "forest"), block="pmod(place, blocks)"
    ).drop("place", "blocks")
    replicated_splits = derive(
        trunk_splits.join(block_counts, "forest"),
        block="explode(sequence(0, blocks - 1))",
    ).drop("blocks")
    cogrouped = _repartition_and_group(assigned_df, ["forest", "block"]).cogroup(
        _repartition_and_group(replicated_splits, ["forest", "block"])
    )
    return cogrouped.applyInArrow(
        lambda key, block, splits: func(key, block, splits), schema
    )


def _bin_features(rows: DataFrame, bins: int) -> DataFrame:
    """Encode numeric features as quantile bins of their group's training rows, and categorical features as hashes."""
    numeric_array = f"array({', '.join(NUMERIC_FEATURES)})"
    train_values = rows.where("NOT is_test").selectExpr(
        "forest", f"posexplode({numeric_array}) AS (feature, value)"
    )
    value_counts = aggregate(
        train_values, ["forest", "feature", "value"], copies="count(*)"
    )
    ranked = Sequences.of(value_counts, ["forest", "feature"], ["value"]).scan(
        before=scan_sum("copies", ScanFrame.BEFORE),
        everything=scan_sum("copies", ScanFrame.WHOLE),
    )
    binned_values = derive(ranked.rows, bin=f"before * {bins} DIV everything")
    bin_ranges = aggregate(
        binned_values,
        ["forest", "feature", "bin"],
        span="struct(min(value) AS low, max(value) AS high)",
    )
    feature_ranges = aggregate(
        bin_ranges, ["forest", "feature"], spans="sort_array(collect_list(span))"
    )
    midpoints = "transform(slice(spans, 2, size(spans)), (span, below) -> spans[below].high / 2 + span.low / 2)"
    thresholds_expr = (
        f"sort_array(collect_list(struct(feature, {midpoints} AS borders))).borders"
    )
    thresholds = materialize(
        aggregate(feature_ranges, ["forest"], thresholds=thresholds_expr)
    )

    strides = ", ".join(str(1 << bit) for bit in reversed(range(bins.bit_length())))
    binary_search = f"""aggregate(array({strides}), 0,
        (passed, stride) -> passed + IF(try_element_at(borders, passed + stride) < x, stride, 0))"""
    bin_indices = (
        f"zip_with({numeric_array}, thresholds, (x, borders) -> {binary_search})"
    )
    binned_df = derive(rows.join(thresholds, "forest"), bins=evaluate_once(bin_indices))
    codes = [f"bins[{feature}]" for feature in range(len(NUMERIC_FEATURES))]
    codes += [f"xxhash64({name})" for name in CATEGORIES]
    columns = aliased_columns(
        row_key="xxhash64(row_id)",
        # This salt distributes even duplicate rows across blocks.
        place="hash(monotonically_increasing_id())",
        # Multiples of a power of two sum exactly, so rounding error never affects which split is chosen.
        target=f"IF(abs({TARGET}) < 1e9, rint({TARGET} * {2**20}) / {2**20}, {TARGET})",
        **{f"code_{feature}": code for feature, code in enumerate(codes)},
    )
    return binned_df.select("forest", "is_test", *columns)
