"""Group near duplicates into connected components using the links found in each tile.

Exact duplicates are represented by one canonical row, the *original*. Instead of emitting every pair,
a tile emits one row per linked item with its link count and the minimum ID reachable within the tile.
These rows produce the same connected components as the full edge list.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive
from wardlake.llm.rows import with_group_first
from wardlake.operators.components import connected_components
from wardlake.workspace import materialize

LINKS_SCHEMA = "id bigint, links bigint, root bigint"


def find_exact_duplicates(df: DataFrame, content: str) -> DataFrame:
    """Group rows by ``content`` and return a materialized table with one row per ``id``.

    ``original`` is the minimum ID in the group and ``copies`` is the group size.
    """
    digests = materialize(
        df.selectExpr(
            "id", f"xxhash64({content}) AS hash", f"xxhash64(1, {content}) AS check"
        )
    )
    grouped = with_group_first(digests, ["hash", "check"], "id")
    return materialize(
        grouped.selectExpr("id", "group_first AS original", "group_size AS copies")
    )


def summarise_links(adjacency: np.ndarray, left: pa.Table, right: pa.Table) -> pa.Table:
    """Convert a tile's adjacency matrix to `LINKS_SCHEMA` rows. Both blocks must have ``id`` and ``copies``."""
    rows, columns = np.nonzero(np.triu(adjacency, 1) if left is right else adjacency)
    ids, node_indices = np.unique(
        np.concatenate([left["id"], right["id"]]), return_inverse=True
    )
    src = node_indices[rows]
    dst = node_indices[left.num_rows + columns]
    link_counts = np.bincount(src, np.asarray(right["copies"])[columns], len(ids))
    link_counts += np.bincount(dst, np.asarray(left["copies"])[rows], len(ids))

    root = np.arange(len(ids))
    while (unmerged := root[src] != root[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    linked = link_counts > 0
    return pa.table(
        {
            "id": ids[linked],
            "links": link_counts[linked].astype(np.int64),
            "root": ids[root[linked]],
        }
    )


def assign_components(duplicates: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``id`` from `find_exact_duplicates`.

    ``links`` is a materialized table with schema `LINKS_SCHEMA`.
    """
    components = connected_components(links.selectExpr("id AS a", "root AS b")).toDF(
        "original", "component"
    )
    link_counts = aggregate(links, ["id"], links="sum(links)").withColumnRenamed(
        "id", "original"
    )
    joined = duplicates.join(
        materialize(link_counts.join(components, "original")), "original", "left"
    )
    grouped = derive(
        joined,
        component_id="coalesce(component, original)",
        n_links="coalesce(links, 0) + copies - 1",
    )
    return grouped.select("id", "component_id", "n_links")
