"""Tests for grouped random forests: intermediate table sizes and invariance to how training is partitioned."""

from random import Random
from unittest import mock

import pytest

from wardlake import workspace
from wardlake.models import grouped_forest
from wardlake.models.training_rows import CATEGORIES, NUMERIC_FEATURES, TARGET
from wardlake.models.volume import ForestSettings
from wardlake.session import create_local_dataframe


def create_synthetic_df(spark, num_rows):
    """Create synthetic training data. One site has a constant target, so each of its trees is a single leaf."""
    rng, rows = Random(1), []
    for row_id in range(num_rows):
        numeric_values = [float(rng.randrange(40)) for _ in NUMERIC_FEATURES]
        site = "b" if row_id % 3 else "a"
        categories = [rng.choice("xyz") for _ in CATEGORIES]
        target = (
            2.0
            if site == "a"
            else numeric_values[0] * (categories[0] == "x") + numeric_values[1] // 10
        )
        rows.append(
            (row_id, site, row_id % 4 == 0, target, *numeric_values, *categories)
        )
    columns = [f"{name} double" for name in (TARGET, *NUMERIC_FEATURES)] + [
        f"{name} string" for name in CATEGORIES
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"row_id bigint, site string, is_test boolean, {', '.join(columns)}",
    )


def test_rows_are_not_materialized_per_tree_and_branch_size_does_not_affect_predictions(
    spark, monkeypatch
):
    df = create_synthetic_df(spark, 300)
    settings = ForestSettings(trees=32, depth=4)
    paths = [workspace.scratch_path(spark, "table") for _ in range(50)]
    with mock.patch.object(workspace, "scratch_path", side_effect=paths) as path_mock:
        deep = dict(grouped_forest.predict_held_out(df, ["site"], settings).collect())
    assert max(
        spark.read.parquet(path).count() for path in paths[: path_mock.call_count]
    ) <= 300 * len(NUMERIC_FEATURES)
    shallow = dict(
        grouped_forest.predict_held_out(
            df, ["site"], ForestSettings(trees=32, depth=1)
        ).collect()
    )

    monkeypatch.setattr(grouped_forest, "BRANCH_ROWS", 90)
    actual = grouped_forest.predict_at_depths(df, ["site"], settings, [1, 4]).collect()
    for depth, expected in ((1, shallow), (4, deep)):
        assert {
            row.row_id: row.prediction for row in actual if row.depth == depth
        } == pytest.approx(expected, rel=1e-12)
