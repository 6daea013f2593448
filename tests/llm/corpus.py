"""Helpers for building small test corpora and collecting results."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.session import create_local_dataframe

# Names that could collide with the operators' intermediate columns and lambda variables.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "size",
    "lines",
    "hash",
    "cell",
    "copies",
    "spans",
    "found",
    "rank",
    "_salt",
    "a.b `c`",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create documents with IDs 0, 1, ..., plus a duplicate row, a null-ID row and conflicting column names."""
    rows = [
        *enumerate(texts),
        *enumerate(texts[:1]),
        *((None, text) for text in texts[:1]),
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def reference_connected_components(
    ids: Iterable[int], adjacency: Mapping[int, Iterable[int]]
) -> dict[int, int]:
    labels: dict[int, int] = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency.get(node, [])
    return labels


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
