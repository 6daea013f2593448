"""Scheduled forecast job: build hourly features, train the volume model and publish the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlake.models.backtest import backtest, backtest_errors
from wardlake.models.metrics import REPORT_COLUMNS, model_report
from wardlake.models.per_export import score_per_export
from wardlake.models.training_rows import FEATURES
from wardlake.models.volume import (
    DEFAULT_FOREST,
    ForestSettings,
    VolumeModel,
    format_forecast_results,
    train,
)
from wardlake.operators.features import build_hourly_features
from wardlake.operators.silver import cast_columns
from wardlake.schema import FEATURE_KEYS
from wardlake.sources.exports import publish_csv, read_text_csv
from wardlake.sources.partitioned import restore_partition_values
from wardlake.workspace import materialize

logger = logging.getLogger(__name__)

FEATURES_FILE = "features.csv"
PREDICTIONS_FILE = "predictions.csv"
METRICS_FILE = "metrics.csv"
SKIPPED_FILE = "skipped_exports.csv"


@dataclass(frozen=True)
class Forecast:
    """A trained model with its published predictions and metrics report."""

    model: VolumeModel
    predictions: DataFrame
    report: DataFrame


def publish_features(spark: SparkSession, silver_table: str, path: str) -> DataFrame:
    """Build hourly features from the catalog table ``silver_table``, publish them as CSV and return them."""
    features_df = materialize(
        build_hourly_features(restore_partition_values(spark.table(silver_table)))
    )
    publish_csv(features_df, path, FEATURE_KEYS)
    return features_df


def _publish_report(
    scored_df: DataFrame, output: str, keys: Sequence[str] = ()
) -> DataFrame:
    report_df = model_report(scored_df, keys)
    publish_csv(
        report_df, f"{output}/{METRICS_FILE}", [*keys, "line"], [*keys, *REPORT_COLUMNS]
    )
    return report_df.drop("line")


def publish_model(
    features: DataFrame, output: str, settings: ForestSettings = DEFAULT_FOREST
) -> Forecast:
    """Train the volume model and publish its holdout predictions and metrics to the ``output`` directory."""
    training = train(features, settings)
    scored_df = training.score_held_out()
    forecast_df = format_forecast_results(
        scored_df, [name for name in ("row_id", *FEATURES) if name in scored_df.columns]
    )
    publish_csv(
        forecast_df,
        f"{output}/{PREDICTIONS_FILE}",
        list(dict.fromkeys([*FEATURE_KEYS, *forecast_df.columns])),
    )
    return Forecast(training.model, forecast_df, _publish_report(scored_df, output))


def train_from_csv(
    spark: SparkSession,
    path: str,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Forecast:
    """Run `publish_model` on features read from a CSV file or directory. A header row is required."""
    return publish_model(
        cast_columns(read_text_csv(spark, path), {"row_id": "bigint"}), output, settings
    )


def forecast(
    spark: SparkSession,
    silver_table: str,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Forecast:
    """Run the forecast pipeline on the catalog table ``silver_table``, overwriting all three files in ``output``."""
    return publish_model(
        publish_features(spark, silver_table, f"{output}/{FEATURES_FILE}"),
        output,
        settings,
    )


def publish_export_models(
    features: DataFrame, output: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train one model per export and return the forecasts.

    Publishes the metrics and the list of exports skipped for insufficient data.
    """
    scored_df, skipped_df = score_per_export(features, settings)
    _publish_report(scored_df, output, ["export_name"])
    publish_csv(skipped_df, f"{output}/{SKIPPED_FILE}", ["export_name"])
    return format_forecast_results(scored_df, ["row_id", "export_name"])


def publish_backtest(silver: DataFrame, output: str) -> DataFrame:
    """Run the day-ahead backtest, publish model and baseline error metrics, and return the forecasts."""
    forecast_df = backtest(silver)
    publish_csv(backtest_errors(forecast_df), f"{output}/{METRICS_FILE}", ["method"])
    return forecast_df.drop("repeated_cases")
