"""Pairwise comparison of the rows in each cell, using tiles of bounded size.

A cell larger than one block is hash-partitioned into blocks by id. Each pair of blocks to compare
forms a tile, and a cell's tiles are distributed across tasks. Even a heavily skewed cell is therefore
never collected in a single task, and individual row pairs are never materialised as rows.
"""

from collections.abc import Callable
from enum import IntEnum

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive
from wardlake.llm.rows import integers
from wardlake.session import shuffle_partitions
from wardlake.workspace import materialize

MIN_BLOCK_ROWS = 128
MAX_BLOCK_ROWS = 2048


class JoinSide(IntEnum):
    """The side of the join a row belongs to. A cell has either LEFT and RIGHT rows, or only BOTH rows (a self-join)."""

    LEFT = 0
    RIGHT = 1
    BOTH = 2


def balanced_block_size(rows: DataFrame, row_count: int) -> int:
    """Return a block size that keeps a tile near the average rows per task. The size does not affect results."""
    return max(
        MIN_BLOCK_ROWS,
        min(MAX_BLOCK_ROWS, row_count // shuffle_partitions(rows.sparkSession)),
    )


def compare_in_tiles(
    rows: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
    load: str = "1",
) -> DataFrame:
    """Call ``compare(left, right)`` on block pairs, covering each pair of rows within a ``cell`` exactly once.

    ``rows`` must have ``cell``, ``side`` and ``id`` columns, and is read twice. When a `JoinSide.BOTH` block is
    compared with itself, ``left is right``. Either block may be empty. ``load`` is a SQL expression for
    a row's weight when sizing blocks, where an ordinary row has weight 1.
    """
    is_right = f"side = {JoinSide.RIGHT}"
    block_counts = aggregate(
        rows,
        ["cell"],
        left_blocks=f"int(ceil(sum(IF({is_right}, 0, {load})) / {block_rows}))",
        right_blocks=f"int(ceil(sum(IF({is_right}, {load}, 0)) / {block_rows}))",
    )
    with_counts = rows.join(
        materialize(block_counts.where("left_blocks > 1 OR right_blocks > 1")),
        "cell",
        "left",
    )
    with_counts = with_counts.fillna(1, ["left_blocks", "right_blocks"])

    block_id = f"IF({is_right}, left_blocks + pmod(xxhash64(id), right_blocks), pmod(xxhash64(id), left_blocks))"
    left_ids = integers("0", "left_blocks")
    right_ids = integers("left_blocks", "left_blocks + right_blocks")
    paired = derive(
        with_counts,
        block=f"int({block_id})",
        partner=f"explode(IF(side = {JoinSide.LEFT}, {right_ids}, {left_ids}))",
    )
    tiled = derive(paired, low="least(block, partner)", high="greatest(block, partner)")

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        is_low = pc.equal(tile["block"], tile["low"])
        return compare(tile.filter(is_low), tile.filter(pc.invert(is_low)))

    tiles = tiled.drop("left_blocks", "right_blocks", "partner", "side").groupBy(
        "cell", "low", "high"
    )
    return tiles.applyInArrow(compare_tile, schema)
