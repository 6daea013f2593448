"""Test that cross-validation avoids redundant training."""

from unittest import mock

from tests.test_grouped_forest import create_synthetic_df
from wardlake.models import tuning
from wardlake.models.volume import ForestSettings


def test_trains_all_folds_and_depths_in_one_call(spark):
    with mock.patch.object(
        tuning, "predict_at_depths", wraps=tuning.predict_at_depths
    ) as spy:
        errors = tuning.cross_validate_depth(
            create_synthetic_df(spark, 200), (1, 3), settings=ForestSettings(trees=5)
        )
    assert spy.call_count == 1
    assert dict(errors.select("max_depth", "validated_rows").collect()) == {
        1: 150,
        3: 150,
    }
    split_counts = (
        spy.call_args.args[0]
        .groupBy("row_id", "is_test")
        .count()
        .select("is_test", "count")
        .distinct()
    )
    assert sorted(split_counts.collect()) == [(False, 2), (True, 1)]
