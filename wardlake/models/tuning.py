"""Cross-validation for tuning the volume model's maximum tree depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.functions.sql import derive, aliased_columns
from wardlake.models.grouped_forest import predict_at_depths
from wardlake.models.metrics import regression_metrics
from wardlake.models.training_rows import FEATURES, TARGET, prepare_and_split
from wardlake.models.volume import DEFAULT_FOREST, ForestSettings
from wardlake.workspace import materialize


def cross_validate_depth(
    features: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    num_folds: int = 3,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compute the out-of-fold error over all training rows for each depth.

    Held-out rows are excluded. MLlib's ``CrossValidator`` is avoided because its folds depend on the
    partitioning and it reports only one metric. The forests of all folds are trained together, and only
    at the maximum depth, since truncating those trees gives the shallower ones.
    """
    split = prepare_and_split(features)
    # The holdout is determined by the leading digits of the `draw` hash, so its trailing digits are still uniform.
    train_df = derive(
        split.train, fold=f"pmod(bigint(conv(right(draw, 8), 16, 10)), {num_folds})"
    )
    train_df = materialize(
        derive(
            train_df, row_id=f"xxhash64(draw, {', '.join(FEATURES)}, {TARGET})"
        ).drop("draw")
    )

    folds_df = derive(
        derive(train_df, left_out=f"explode(sequence(0, {num_folds - 1}))"),
        is_test="fold = left_out",
    )
    predictions = predict_at_depths(
        folds_df, ["left_out"], settings, depths
    ).withColumnRenamed("depth", "max_depth")
    metrics_df = materialize(
        regression_metrics(
            train_df.select("row_id", TARGET).join(predictions, "row_id"), ["max_depth"]
        )
    )
    best_depth = metrics_df.orderBy("rmse", "max_depth").first().max_depth
    result_columns = aliased_columns(
        validated_rows="test_rows",
        cv_mae="mae",
        cv_rmse="rmse",
        is_best=f"max_depth = {best_depth}",
    )
    return metrics_df.select("max_depth", *result_columns)
