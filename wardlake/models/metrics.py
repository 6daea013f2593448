"""Regression metrics and the evaluation report published with a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wardlake.functions.sql import aggregate, literal, aliased_columns
from wardlake.models.training_rows import CATEGORIES, TARGET
from wardlake.workspace import materialize

# The rows of the model report, in order, as (metric, value expression, description).
_REPORT_METRICS = (
    ("Rows used", "rows_used", "Total rows used by the forecasting model"),
    ("Training rows", "rows_used - test_rows", "Rows used for training"),
    ("Testing rows", "test_rows", "Rows used for testing"),
    ("MAE", "bround(mae, 4)", "Mean absolute error"),
    ("RMSE", "bround(rmse, 4)", "Root mean squared error"),
    ("R2 score", "bround(r2, 4)", "Model explanatory power"),
)
REPORT_COLUMNS = ("metric", "value", "description")


def error_metric_expressions(
    actual: str = TARGET, predicted: str = "prediction"
) -> dict[str, str]:
    """Return SQL aggregates for row count, MAE, RMSE and R2. With constant targets R2 is 1 for a perfect fit, else 0."""
    mse = f"avg(pow({predicted} - {actual}, 2))"
    return {
        "test_rows": "count(*)",
        "mae": f"avg(abs({predicted} - {actual}))",
        "rmse": f"sqrt({mse})",
        "r2": f"""IF(min({actual}) = max({actual}),
            double({mse} = 0), 1 - try_divide({mse}, var_pop({actual})))""",
    }


def regression_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Evaluate `error_metric_expressions` for ``prediction`` against the target, grouped by ``keys``."""
    return aggregate(scored_df, keys, **error_metric_expressions())


def model_report(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report six named metrics per model, numbered by ``line``, from its held-out rows and their ``rows_used``."""
    stack_args = ", ".join(
        f"{line}, {literal(metric)}, double({value}), {literal(description)}"
        for line, (metric, value, description) in enumerate(_REPORT_METRICS)
    )
    return regression_metrics(scored_df, [*keys, "rows_used"]).selectExpr(
        *keys,
        f"stack({len(_REPORT_METRICS)}, {stack_args}) AS (line, {', '.join(REPORT_COLUMNS)})",
    )


def group_mean_baseline(split_df: DataFrame) -> DataFrame:
    """Evaluate a baseline that predicts each category's mean training target, per department and overall."""
    split_df = materialize(split_df.select(*CATEGORIES, TARGET, "is_test"))
    train_df = split_df.where("NOT is_test")
    # Clamp the mean so that rounding error can't prevent a perfect fit on constant targets.
    mean_expr = f"greatest(least(avg({TARGET}), max({TARGET})), min({TARGET}), 0)"
    group_means = materialize(aggregate(train_df, CATEGORIES, group_mean=mean_expr))
    scored_df = split_df.where("is_test").join(group_means, list(CATEGORIES), "left")
    scored_df = scored_df.withColumn(
        "prediction", coalesce("group_mean", train_df.selectExpr(mean_expr).scalar())
    )
    return scored_df.rollup("department").agg(
        *aliased_columns(**error_metric_expressions())
    )
