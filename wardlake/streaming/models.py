"""Streaming inference with a saved volume model, and retraining as new observations arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.files import HadoopFileSystem, escape_glob
from wardlake.functions.sql import aggregate, derive
from wardlake.models.training_rows import (
    FEATURES,
    TARGET,
    InsufficientDataError,
    coerce_numeric,
)
from wardlake.models.volume import (
    DEFAULT_FOREST,
    ForestSettings,
    VolumeModel,
    format_forecast_results,
)
from wardlake.operators.features import build_hourly_features
from wardlake.plans.forecast import METRICS_FILE, publish_model
from wardlake.session import create_local_dataframe
from wardlake.streaming.runner import BatchId, append_to_parquet, for_each_batch
from wardlake.workspace import materialize

logger = logging.getLogger(__name__)

_COVERAGE_DIR = "coverage"
_COVERAGE_SCHEMA = "cutoff_time timestamp_ltz, observations bigint"
_METRICS_SCHEMA = "metric string, value double, description string"


def score_features(
    features: DataFrame,
    model: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each feature row with the model saved at ``model`` and append the forecasts to ``table``.

    Non-feature columns pass through. The target column may be null or missing.
    """
    missing_columns = {} if TARGET in features.columns else {TARGET: "double(NULL)"}
    labelled_df = coerce_numeric(derive(features, **missing_columns), [TARGET])
    scored_df = VolumeModel.load(features.sparkSession, model).predict(labelled_df)
    passthrough_columns = [
        name for name in features.columns if name not in (*FEATURES, TARGET)
    ]
    return append_to_parquet(
        format_forecast_results(scored_df, passthrough_columns),
        table,
        checkpoint,
        every=every,
    )


def retrain_volume_model(
    observations: DataFrame,
    output: str,
    checkpoint: str,
    settings: ForestSettings = DEFAULT_FOREST,
    every: str | None = "1 hour",
) -> StreamingQuery:
    """Retrain on the full history when new observations arrive, and publish to ``output/version=<n>``.

    Each version contains predictions, metrics and training data coverage: the latest ingestion time
    (``cutoff_time``) and the record count (``observations``). Hourly features are kept in streaming state,
    so old observations are never reread. No version is published until there is enough data to train.
    """

    def retrain(features_df: DataFrame, batch_id: BatchId) -> None:
        features_df = materialize(features_df)
        version_path = f"{output}/version={batch_id.number}"
        try:
            publish_model(features_df, version_path, settings)
        except InsufficientDataError as error:
            logger.warning("Version %d is skipped: %s", batch_id.number, error)
            return
        coverage_df = aggregate(
            features_df,
            [],
            cutoff_time="max(last_delivery)",
            observations="sum(total_records)",
        )
        coverage_df.write.parquet(f"{version_path}/{_COVERAGE_DIR}", mode="overwrite")

    features = build_hourly_features(observations, last_delivery="max(ingestion_time)")
    return for_each_batch(features, retrain, checkpoint, every, mode="complete")


def read_version_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return the metrics of every fully published model version, joined with its training data coverage."""
    if not HadoopFileSystem(spark, output).find(output, f"version=*/{_COVERAGE_DIR}"):
        return create_local_dataframe(
            spark, [], f"version bigint, {_COVERAGE_SCHEMA}, {_METRICS_SCHEMA}"
        )

    def read(name: str, file_format: str, schema: str) -> DataFrame:
        path = f"{escape_glob(output)}/version=*/{name}"
        return spark.read.load(
            path, file_format, f"{schema}, version bigint", basePath=output, header=True
        )

    return read(_COVERAGE_DIR, "parquet", _COVERAGE_SCHEMA).join(
        read(METRICS_FILE, "csv", _METRICS_SCHEMA), "version"
    )
