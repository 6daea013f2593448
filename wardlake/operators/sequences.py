"""Window functions for skewed keys that may be too large for one task.

``Window.partitionBy(patient)`` sends all of a patient's rows to one task, and the id shared by
unregistered walk-ins can account for a third of a table. `Sequences` detects skewed keys by sampling
and splits them into blocks of consecutive rows. It applies a regular window to each block, then
merges in one-row summaries of the key's other blocks. The result matches that of a plain window
regardless of the block boundaries. Keys that are small enough are not split.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wardlake.functions.json_values import EXACT_JSON_OPTIONS
from wardlake.functions.sql import (
    aggregate,
    derive,
    null_safe_join,
    literal,
    aliased_columns,
    evaluate_once,
)
from wardlake.session import shuffle_partitions
from wardlake.workspace import materialize_with_count

MIN_BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 4
SAMPLED_ROWS_PER_BLOCK = 32
# Limits the broadcast size to this many boundaries and twice as many block summaries.
MAX_BLOCK_BOUNDARIES = 65_536


class ScanFrame(Enum):
    """The window frame of a scan, relative to the current row. BEFORE and AFTER require an ordering without ties."""

    THROUGH = "the row, the rows that tie with it, and all earlier ones"
    BEFORE = "all earlier rows"
    ONWARD = "the row, the rows that tie with it, and all later ones"
    AFTER = "all later rows"
    WHOLE = "all rows"


class Scan(NamedTuple):
    """An associative aggregation of an expression over a window frame. Nulls are ignored."""

    fold: str
    value: str
    reach: ScanFrame


def scan_sum(value: str, reach: ScanFrame) -> Scan:
    """Return a scan for the sum of ``value``, which is 0 if the frame has no non-null values."""
    return Scan("sum", value, reach)


def scan_min(value: str, reach: ScanFrame) -> Scan:
    """Return a scan for the minimum of ``value``."""
    return Scan("min", value, reach)


def scan_max(value: str, reach: ScanFrame) -> Scan:
    """Return a scan for the maximum of ``value``."""
    return Scan("max", value, reach)


def nearest(value: str, reach: ScanFrame) -> Scan:
    """Return a scan for the nearest non-null ``value``. Without nulls, BEFORE is ``lag`` and AFTER is ``lead``."""
    return Scan("nearest", value, reach)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` (including null keys) and sorted within each key by the ``order`` columns."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Sequences":
        """Plan the blocks for ``rows``, materializing them first to avoid recomputation.

        If a stored table has the same key and sort columns with a similar distribution, pass it as ``like``
        to sample it instead. In that case ``rows`` is not materialized and must be deterministic.
        """
        if like is None:
            rows, row_count = materialize_with_count(rows)
            like = rows
        else:
            row_count = like.count()
        block_expr = _block_number_sql(like, row_count, keys, order_by)
        if block_expr is None:
            return cls(rows, tuple(keys), tuple(order_by), is_cut=False)
        return cls(
            derive(rows, _block=evaluate_once(block_expr)),
            tuple(keys),
            tuple(order_by),
            is_cut=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows plus any columns added by scans."""
        return self.blocks.drop("_block")

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column per scan. All scans, including chained ones, share a single shuffle of the rows."""
        partition_by = (*self.keys, "_block") if self.is_cut else self.keys
        window_exprs = {
            name: _window_sql(scan, partition_by, self.order)
            for name, scan in scans.items()
        }
        scanned = self.blocks.select("*", *aliased_columns(**window_exprs))
        if self.is_cut:
            joined = null_safe_join(
                scanned, broadcast(self._other_blocks(scans)), partition_by, "left"
            )
            combined_exprs = {
                name: _combine_sql(scan, name, f"_others_{name}")
                for name, scan in scans.items()
            }
            scanned = derive(joined, **combined_exprs).drop(
                *(f"_others_{name}" for name in scans)
            )
        return replace(self, blocks=scanned)

    def _other_blocks(self, scans: dict[str, Scan]) -> DataFrame:
        """For each block of a split key, aggregate each scan over the key's other blocks in its frame."""
        summaries = aggregate(
            self.blocks.where("_block IS NOT NULL"),
            [*self.keys, "_block"],
            **{
                name: _block_aggregate_sql(scan, self.order)
                for name, scan in scans.items()
            },
        )
        exclusive_frames = {
            ScanFrame.THROUGH: ScanFrame.BEFORE,
            ScanFrame.ONWARD: ScanFrame.AFTER,
        }
        cross_block_exprs = {
            f"_others_{name}": _window_sql(
                Scan(scan.fold, name, exclusive_frames.get(scan.reach, scan.reach)),
                self.keys,
                ["_block"],
            )
            for name, scan in scans.items()
        }
        return summaries.select(
            *self.keys, "_block", *aliased_columns(**cross_block_exprs)
        )


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(order_by)})"


def _looks_ahead(scan: Scan) -> bool:
    return scan.reach in (ScanFrame.ONWARD, ScanFrame.AFTER)


def _window_sql(
    scan: Scan, partition_by: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return the SQL window expression for a scan.

    Forward-looking frames reverse the sort order, because Spark evaluates a frame that ends at
    ``UNBOUNDED FOLLOWING`` in quadratic time.
    """
    window_spec = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    if scan.reach is not ScanFrame.WHOLE:
        direction = "DESC" if _looks_ahead(scan) else "ASC"
        window_spec += " ORDER BY " + ", ".join(
            f"{column} {direction}" for column in order_by
        )
        if scan.reach in (ScanFrame.BEFORE, ScanFrame.AFTER):
            window_spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    if scan.fold == "nearest":
        return f"last({scan.value}, true) OVER ({window_spec})"
    window_expr = f"{scan.fold}({scan.value}) OVER ({window_spec})"
    return f"coalesce({window_expr}, 0)" if scan.fold == "sum" else window_expr


def _block_aggregate_sql(scan: Scan, order_by: Sequence[str]) -> str:
    """Return SQL that aggregates the scan over a whole block and supports map-side partial aggregation."""
    if scan.fold != "nearest":
        return f"{scan.fold}({scan.value})"
    agg_function = "min_by" if _looks_ahead(scan) else "max_by"
    return f"{agg_function}({scan.value}, IF(({scan.value}) IS NULL, NULL, {_sort_key_sql(order_by)}))"


def _combine_sql(scan: Scan, within_block: str, others: str) -> str:
    if scan.reach is ScanFrame.WHOLE:
        return f"coalesce({others}, {within_block})"
    return {
        "sum": f"{within_block} + coalesce({others}, 0)",
        "min": f"least({within_block}, {others})",
        "max": f"greatest({within_block}, {others})",
        "nearest": f"coalesce({within_block}, {others})",
    }[scan.fold]


def _block_number_sql(
    rows: DataFrame, row_count: int, keys: Sequence[str], order_by: Sequence[str]
) -> str | None:
    """Return SQL for a row's block number (null for unsplit keys), or None if sampling finds no skewed key.

    The boundaries are embedded in the plan as a literal, so a retried task assigns the same blocks.
    Keys are identified by hash; colliding keys share boundaries, which is harmless.
    """
    target_blocks = min(
        MAX_BLOCK_BOUNDARIES // 2,
        BLOCKS_PER_TASK * shuffle_partitions(rows.sparkSession),
    )
    rows_per_block = max(MIN_BLOCK_ROWS, row_count // target_blocks)
    if row_count <= rows_per_block:
        return None
    samples_per_block = min(SAMPLED_ROWS_PER_BLOCK, rows_per_block)
    key_hash = f"xxhash64({', '.join(keys) or 0})"
    sort_key = f"struct({key_hash} AS _key, {', '.join(order_by)})"
    sample = rows.select(*keys, *order_by).sample(
        fraction=samples_per_block / rows_per_block, seed=0
    )
    ranked = sample.select(
        *aliased_columns(
            cut=sort_key,
            rank=_window_sql(scan_sum("1", ScanFrame.BEFORE), keys, order_by),
        )
    )
    boundaries = ranked.where(f"rank > 0 AND rank % {samples_per_block} = 0").limit(
        MAX_BLOCK_BOUNDARIES
    )
    boundary_count, skewed_key_hashes, boundaries_json = boundaries.selectExpr(
        "count(*)",
        "collect_set(cut._key)",
        f"to_json(collect_list(cut), {EXACT_JSON_OPTIONS})",
    ).first()
    if boundary_count == 0:
        return None

    boundaries_schema = literal(
        f"array<{ranked.schema['cut'].dataType.simpleString()}>"
    )
    boundaries_expr = f"sort_array(from_json({literal(boundaries_json)}, {boundaries_schema}, {EXACT_JSON_OPTIONS}))"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(boundary_count.bit_length()))
    )
    binary_search = f"""aggregate(array({strides}), 0,
        (_passed, _stride) -> _passed + IF(try_element_at({boundaries_expr}, _passed + _stride) <= {sort_key}, _stride, 0))"""
    return f"IF({key_hash} IN ({', '.join(f'{skewed_hash}L' for skewed_hash in skewed_key_hashes)}), {binary_search}, NULL)"


def aggregate_runs(sequences: Sequences, predicate: str, **agg_exprs: str) -> DataFrame:
    """Aggregate each maximal run of consecutive rows that satisfy ``predicate`` (gaps and islands).

    Each group also includes the row that terminates the run, so aggregates can report how it ended.
    """
    with_run_ids = sequences.scan(
        _run=scan_sum(f"IF({predicate}, 0, 1)", ScanFrame.BEFORE)
    ).rows
    grouped = aggregate(
        with_run_ids,
        [*sequences.keys, "_run"],
        _is_run=f"bool_or({predicate})",
        **agg_exprs,
    )
    return grouped.where("_is_run").drop("_run", "_is_run")
