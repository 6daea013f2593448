"""Training and scoring of a separate volume model for each site's export, in a single job."""

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive, null_safe_join
from wardlake.models.grouped_forest import predict_held_out
from wardlake.models.training_rows import (
    FEATURES,
    MIN_LABELLED_ROWS,
    NUMERIC_FEATURES,
    TARGET,
    clean_features,
    coerce_numeric,
    compute_feature_medians,
    mark_holdout,
    require_columns,
)
from wardlake.models.volume import DEFAULT_FOREST, ForestSettings
from wardlake.workspace import materialize

EXPORT_COLUMN = "export_name"


def score_per_export(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> tuple[DataFrame, DataFrame]:
    """Prepare, split and model each ``export_name`` independently.

    Returns the held-out rows with their ``prediction`` and their export's ``rows_used``, and the
    exports that have too few labelled rows for a model.
    """
    selected_df = require_columns(
        features, ["row_id", EXPORT_COLUMN, *FEATURES, TARGET]
    )
    cleaned_df = materialize(clean_features(coerce_numeric(selected_df, [TARGET])))
    export_sizes = materialize(
        aggregate(cleaned_df, [EXPORT_COLUMN], rows_used=f"count({TARGET})")
    )
    eligible_exports = export_sizes.where(f"rows_used >= {MIN_LABELLED_ROWS}")
    labelled_df = null_safe_join(
        cleaned_df.where(f"{TARGET} IS NOT NULL"), eligible_exports, [EXPORT_COLUMN]
    )
    split_df = materialize(
        mark_holdout(
            _impute_per_export_medians(labelled_df), ["row_id"], within=[EXPORT_COLUMN]
        )
    )

    predictions = predict_held_out(split_df, [EXPORT_COLUMN], settings)
    scored_df = (
        split_df.where("is_test")
        .select(EXPORT_COLUMN, "row_id", TARGET, "rows_used")
        .join(predictions, "row_id")
    )
    return materialize(scored_df), export_sizes.where(
        f"rows_used < {MIN_LABELLED_ROWS}"
    )


def _impute_per_export_medians(labelled_df: DataFrame) -> DataFrame:
    """Impute missing numeric features with their export's median.

    A feature that is entirely null in an export becomes a constant 0, so that export's model never uses it.
    """
    median_map_expr = "map_from_entries(collect_list(struct(feature, median)))"
    export_medians = materialize(
        aggregate(
            compute_feature_medians(labelled_df, [EXPORT_COLUMN]),
            [EXPORT_COLUMN],
            medians=median_map_expr,
        )
    )
    impute_exprs = {
        name: f"coalesce({name}, medians['{name}'], 0)" for name in NUMERIC_FEATURES
    }
    return derive(
        null_safe_join(labelled_df, export_medians, [EXPORT_COLUMN], "left"),
        **impute_exprs,
    ).drop("medians")
