"""Connected components by iterative graph contraction.

In each iteration, every node is merged into the lowest-ranked node among itself and its neighbours,
until no edges remain. The first iterations rank by id, which resolves stars and cliques quickly.
Later ones rank by hash, which shrinks any graph by a constant factor, so even a long chain takes a
logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). The neighbours of a high-degree node are never collected: representatives are
chosen by aggregation, and relabelling joins two materialized tables.
"""

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive
from wardlake.workspace import materialize, materialize_with_count

_PASSES_BY_ID = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the bigint edges ``(a, b)`` with its ``component``, the smallest reachable node id.

    Nodes with only self-loops are omitted. ``edges`` is read twice, so it should be materialized.
    """
    edges = edges.select("a", "b").where("a <> b")
    edge_count = None
    contractions: list[DataFrame] = []
    while edge_count != 0:
        representatives = materialize(_choose_representatives(edges, len(contractions)))
        contractions.append(representatives)
        edges, edge_count = materialize_with_count(
            _normalize_edges(
                _relabel(_relabel(edges, "a", representatives), "b", representatives)
            )
        )

    labels = contractions[-1]
    for representatives in reversed(contractions[:-1]):
        labels = materialize(_relabel(representatives, "component", labels))
    if len(contractions) <= _PASSES_BY_ID:
        return labels
    # Only hash-ranked iterations can pick a representative other than the component's smallest node id.
    return _relabel(
        labels,
        "component",
        materialize(aggregate(labels, ["component"], least_node="min(node)")),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node: str) -> str:
        return node if iteration < _PASSES_BY_ID else f"xxhash64({node}, {iteration})"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF({sort_key('a')} < {sort_key('b')}, a, b) AS leader",
    )
    return aggregate(
        candidates, ["node"], component=f"min_by(leader, {sort_key('leader')})"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.toDF(column, "_label"), column, "left")
    return derive(labelled, **{column: f"coalesce(_label, {column})"}).select(
        *df.columns
    )
