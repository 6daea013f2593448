"""Tests for source mixing: targets against an iterative redistribution reference, plus sampling invariants."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    with_conflicting_columns,
)
from wardlake.llm import mixing, queries
from wardlake.session import create_local_dataframe

SCHEMA = "doc_id bigint, source string, text string"


def reference_source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets: dict[str | None, float] = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in sources_over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_valid_plan(rows: list[dict]) -> None:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    for source, target in reference_source_targets(sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
            for row in source_rows
        )
        assert (
            max(row["copies"] for row in source_rows)
            - min(row["copies"] for row in source_rows)
            <= 1
        )


@pytest.mark.usefixtures("small_blocks")
def test_edge_case_sources_meet_targets_deterministically(spark):
    rng = Random(3)
    sources = ["hot"] * 150 + ["B", "a", "", None, "é", "～"] * 12 + ["😀", "tiny"]
    rows = [
        (doc_id, source, "word\t" * rng.randrange(1, 80))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, "hot", "long " * 3000),
        (901, "hot", None),
        (902, "silent", " "),
        rows[0],
        (None, "hot", "no id"),
    ]
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))

    plan_df = mixing.plan_mix(docs, queries.SOURCE_WEIGHTS)
    plan_by_id = collect_by_id(plan_df)
    assert_no_python_udfs(plan_df)
    assert {n: row["size"] for n, row in plan_by_id.items()} == {
        n: len((text or "").split()) for n, _, text in rows[:-1]
    }
    assert_valid_plan(list(plan_by_id.values()))

    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(docs.repartition(5), queries.SOURCE_WEIGHTS)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {n: row["copies"] for n, row in plan_by_id.items()}
    )


def test_samples_documents_in_proportion_to_merit(spark):
    sizes_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'only' AS source", "10L AS size"
    )
    targets_df = create_local_dataframe(
        spark,
        [("only", 80_000, 112_000.0)],
        "source string, source_size bigint, target double",
    )
    plan_df = mixing.pareto_sample(
        sizes_df, targets_df, merit="IF(doc_id % 2 = 0, 1, 3)"
    )
    avg_copies = dict(
        plan_df.selectExpr("doc_id % 2 AS odd", "copies")
        .groupBy("odd")
        .avg("copies")
        .collect()
    )
    assert avg_copies == pytest.approx({0: 1.2, 1: 1.6}, abs=0.02) and sum(
        avg_copies.values()
    ) == pytest.approx(2.8)


def test_targets_are_capped_and_zero_for_sources_without_weight(spark):
    sizes_df = create_local_dataframe(
        spark,
        [(0, "a", 1), (1, None, 2), (2, "b", 97)],
        "doc_id bigint, source string, size bigint",
    )
    weights_df = create_local_dataframe(
        spark, [("a", 1.0), (None, 1.0), ("gone", 9.0)], "source string, weight double"
    )
    targets_df = mixing.compute_source_targets(sizes_df, weights_df).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == {"a": 3, None: 6, "b": 0}


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.plan_mix(create_local_dataframe(spark, [], SCHEMA), [1]).collect() == []
    )


def test_sample_documents_produce_valid_plan(spark, small_dir):
    assert_valid_plan(
        list(collect_by_id(queries.source_mix(spark, small_dir)).values())
    )
