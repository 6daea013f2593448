"""Feature engineering, model training and evaluation queries."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from wardlake.models import classifier, clusters, metrics, training_rows, tuning, volume
from wardlake.models.encoding import fit_encoder
from wardlake.models.training_rows import CATEGORIES, NUMERIC_FEATURES, TARGET
from wardlake.operators.features import build_calendar_features
from wardlake.plans import forecast
from wardlake.queries.inputs import load_observations, observations_in_catalog
from wardlake.sources.datasets import load_table
from wardlake.sources.exports import write_csv_parts
from wardlake.workspace import scratch_path


def _load_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feature_rows")


def export_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model's feature CSV from the observations and return the published rows."""
    with observations_in_catalog(spark, data_dir) as table:
        return forecast.publish_features(
            spark, table, f"{scratch_path(spark, 'forecast')}/{forecast.FEATURES_FILE}"
        )


def calendar_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series per department, with lag features and a future target."""
    return build_calendar_features(load_observations(spark, data_dir))


def run_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full forecast pipeline on the observations and return the published predictions."""
    with observations_in_catalog(spark, data_dir) as table:
        return forecast.forecast(
            spark, table, scratch_path(spark, "forecast")
        ).predictions


def _train_from_export(spark: SparkSession, data_dir: str) -> forecast.Forecast:
    export_path = scratch_path(spark, "features")
    write_csv_parts(_load_feature_rows(spark, data_dir), export_path)
    return forecast.train_from_csv(spark, export_path, scratch_path(spark, "forecast"))


def train_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the volume model on a CSV export of the feature rows and return the published predictions."""
    return _train_from_export(spark, data_dir).predictions


def volume_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the volume model on a CSV export of the feature rows and return the published report."""
    return _train_from_export(spark, data_dir).report


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature rows with types cast and missing values imputed."""
    return training_rows.prepare_training_data(
        _load_feature_rows(spark, data_dir), keep=["row_id"]
    ).rows


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled feature row to the train or test set."""
    labelled_df = training_rows.drop_unlabelled(
        _load_feature_rows(spark, data_dir)
    ).select("row_id")
    return training_rows.mark_holdout(labelled_df, ["row_id"]).selectExpr(
        "row_id", "IF(is_test, 'test', 'train') AS subset"
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded feature vector for each labelled row."""
    split = training_rows.prepare_and_split(_load_feature_rows(spark, data_dir))
    encoded_df = fit_encoder(split.train, CATEGORIES, NUMERIC_FEATURES).transform(
        split.rows
    )
    return encoded_df.select(
        "row_id", "is_test", vector_to_array("features").alias("features")
    )


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for the group-mean baseline that a model should outperform."""
    labelled_df = training_rows.drop_unlabelled(
        _load_feature_rows(spark, data_dir).select("row_id", *CATEGORIES, TARGET)
    )
    return metrics.group_mean_baseline(
        training_rows.mark_holdout(
            training_rows.fill_missing_categories(labelled_df), ["row_id"]
        )
    )


def volume_models_per_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model on each site's export and return the holdout forecasts."""
    return forecast.publish_export_models(
        _load_feature_rows(spark, data_dir), scratch_path(spark, "forecast")
    )


def tune_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validation error for random forests of depth 4, 8 and 12."""
    return tuning.cross_validate_depth(_load_feature_rows(spark, data_dir))


def volume_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the volume model's twelve inputs."""
    return volume.train(_load_feature_rows(spark, data_dir)).model.feature_importances(
        spark
    )


def forecast_backtest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day-ahead forecasts of each department's hourly deterioration volume over the last week."""
    return forecast.publish_backtest(
        load_observations(spark, data_dir), scratch_path(spark, "backtest")
    )


def deterioration_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of deterioration for readings from held-out patients."""
    return classifier.score_held_out_patients(load_observations(spark, data_dir))


def patient_vital_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into four clusters by their median vitals."""
    return clusters.cluster_patients(load_observations(spark, data_dir))
