"""Model tests for train/test splits, holdout accuracy and data leakage."""

import math
from datetime import timedelta
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, query_duckdb
from tests.helpers import read_csv_rows, list_data_files, create_observations_df
from tests.odd_tables import START, make_observation
from wardlake.functions.sql import derive
from wardlake.models import per_export, volume
from wardlake.models.backtest import backtest, backtest_errors
from wardlake.models.clusters import MEDIAN_COLUMNS, cluster_patients
from wardlake.models.metrics import regression_metrics
from wardlake.models.training_rows import (
    CATEGORIES,
    FEATURES,
    TARGET,
    InsufficientDataError,
    prepare_training_data,
)
from wardlake.plans import forecast
from wardlake.queries import models
from wardlake.queries.expected import expected_sql
from wardlake.schema import FEATURE_KEYS
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import load_table
from wardlake.sources.exports import write_csv_parts
from wardlake.workspace import scratch_path

ACTUAL = "actual_deterioration_cases"
FORECAST = "forecasted_deterioration_cases"

# Sufficient for testing pipeline logic; accuracy tests use the default forest.
SMALL_FOREST = volume.ForestSettings(trees=10, depth=4)


@pytest.fixture
def features(spark, small_dir):
    return load_table(spark, small_dir, "feature_rows")


def mean_absolute_error(pdf: pd.DataFrame, prediction_col: str) -> float:
    return (pdf[ACTUAL] - pdf[prediction_col]).abs().mean()


def check_held_out(predictions_df, expected) -> pd.DataFrame:
    assert_same_rows(
        predictions_df.drop(FORECAST), expected.drop_columns("training_mean")
    )
    pdf = expected.to_pandas().merge(
        predictions_df.select("row_id", FORECAST).toArrow().to_pandas()
    )
    assert (pdf[FORECAST] >= 0).all() and (
        pdf[FORECAST] == pdf[FORECAST].round(2)
    ).all()
    return pdf


@pytest.fixture
def output(monkeypatch, tmp_path):
    """Redirect model query output to a temporary directory and return its path."""

    def fake_scratch_path(spark, label):
        return str(tmp_path) if label == "forecast" else scratch_path(spark, label)

    monkeypatch.setattr(models, "scratch_path", fake_scratch_path)
    return tmp_path


def test_volume_model_beats_mean_baseline_and_publishes_results(
    spark, small_dir, output
):
    predictions_df = models.train_volume_model(spark, small_dir)
    pdf = check_held_out(
        predictions_df, query_duckdb(small_dir, expected_sql("held_out_feature_rows"))
    )
    assert mean_absolute_error(pdf, FORECAST) <= 0.7 * mean_absolute_error(
        pdf, "training_mean"
    )
    published = read_csv_rows(output / "predictions.csv")
    sort_keys = [
        (float(row["time_index"]), row["department"], row["admission_type"])
        for row in published
    ]
    assert len(sort_keys) == len(pdf) and sort_keys == sorted(sort_keys)

    report = {
        row["metric"]: float(row["value"])
        for row in read_csv_rows(output / "metrics.csv")
    }
    num_rows = query_duckdb(small_dir, expected_sql("split_holdout")).num_rows
    assert list(report) == [
        "Rows used",
        "Training rows",
        "Testing rows",
        "MAE",
        "RMSE",
        "R2 score",
    ]
    assert list(report.values())[:3] == [num_rows, num_rows - len(pdf), len(pdf)]
    assert (
        report["MAE"] == pytest.approx(mean_absolute_error(pdf, FORECAST), abs=0.006)
        and report["MAE"] <= report["RMSE"]
    )
    assert report == dict(
        models.volume_model_report(spark, small_dir).select("metric", "value").collect()
    )


def test_edge_case_features_round_trip_through_csv(spark, odd_dir, tmp_path):
    write_csv_parts(load_table(spark, odd_dir, "feature_rows"), str(tmp_path / "input"))
    result = forecast.train_from_csv(
        spark, str(tmp_path / "input"), str(tmp_path / "output"), SMALL_FOREST
    )
    check_held_out(
        result.predictions, query_duckdb(odd_dir, expected_sql("held_out_feature_rows"))
    )


def test_forecast_from_silver_writes_features_predictions_and_metrics(
    spark, small_dir, output
):
    pdf = models.run_forecast(spark, small_dir).toArrow().to_pandas()
    assert list_data_files(output) == {"features.csv", "predictions.csv", "metrics.csv"}
    hourly_pdf = (
        query_duckdb(small_dir, expected_sql("export_hourly_features"))
        .to_pandas()
        .dropna(subset=TARGET)
    )
    hourly_pdf = hourly_pdf.fillna(dict.fromkeys(CATEGORIES, "Unknown"))
    split_keys = [
        ":".join(map(str, [42, *key])) for key in hourly_pdf[list(FEATURE_KEYS)].values
    ]
    hourly_pdf = hourly_pdf.iloc[
        np.argsort([sha256(split_key.encode()).hexdigest() for split_key in split_keys])
    ]
    holdout_size = math.ceil(len(hourly_pdf) / 4)
    expected = hourly_pdf[:holdout_size][[*FEATURE_KEYS, TARGET]]
    assert sorted(pdf[[*FEATURE_KEYS, ACTUAL]].values.tolist()) == sorted(
        expected.values.tolist()
    )
    pdf["training_mean"] = hourly_pdf[holdout_size:][TARGET].mean()
    assert mean_absolute_error(pdf, FORECAST) <= 0.7 * mean_absolute_error(
        pdf, "training_mean"
    )


def test_predictions_are_independent_of_holdout_targets_and_partitioning(features):
    expected = dict(
        volume.train(features, SMALL_FOREST)
        .score_held_out()
        .select("row_id", "prediction")
        .collect()
    )
    perturbed_df = derive(
        features, **{TARGET: f"IF(row_id IN {tuple(expected)}, '999', {TARGET})"}
    ).repartition(5)
    assert (
        dict(
            volume.train(perturbed_df, SMALL_FOREST)
            .score_held_out()
            .select("row_id", "prediction")
            .collect()
        )
        == expected
    )


def test_importances_sum_to_one_and_are_zero_for_constant_features(
    spark, tiny_dir, tmp_path
):
    features_df = derive(
        load_table(spark, tiny_dir, "feature_rows"),
        avg_spo2_pct="'97'",
        department="'ICU'",
    )
    features_df.write.parquet(f"{tmp_path}/feature_rows.parquet")
    ranked = (
        models.volume_feature_importance(spark, str(tmp_path))
        .orderBy("importance_rank")
        .collect()
    )
    importances = {row.feature: row.importance for row in ranked}
    assert set(importances) == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert importances["avg_spo2_pct"] == importances["department"] == 0
    assert list(importances) == sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )


def test_invalid_training_data_raises_descriptive_errors(features):
    with pytest.raises(ValueError, match="time_index, department"):
        prepare_training_data(features.drop("time_index", "department"))
    with pytest.raises(InsufficientDataError, match="at least 10"):
        prepare_training_data(features.limit(9))
    with pytest.raises(InsufficientDataError, match="avg_heart_rate"):
        prepare_training_data(derive(features, avg_heart_rate="'n/a'"))


def test_regression_metrics(spark):
    rows = [
        ("a", 0.0, 0.0),
        ("a", 2.0, 2.0),
        ("a", 4.0, 3.0),
        ("perfect", 1.0, 1.0),
        ("wrong", 1.0, 3.0),
    ]
    scored_df = create_local_dataframe(
        spark, rows, f"model string, {TARGET} double, prediction double"
    )
    assert {
        row.model: row[2:] for row in regression_metrics(scored_df, ["model"]).collect()
    } == {
        "a": pytest.approx((1 / 3, 3**-0.5, 0.875)),
        "perfect": (0, 0, 1),
        "wrong": (2, 2, 0),
    }


def test_per_export_models_beat_mean_baseline_and_are_independent(
    spark, features, small_dir, tmp_path
):
    expected = query_duckdb(small_dir, expected_sql("held_out_rows_per_export"))
    pdf = check_held_out(models.volume_models_per_export(spark, small_dir), expected)
    assert mean_absolute_error(pdf, FORECAST) <= 0.7 * mean_absolute_error(
        pdf, "training_mean"
    )

    name = pdf.export_name[0]
    single_export_df = forecast.publish_export_models(
        features.where(features.export_name == name), str(tmp_path)
    )
    assert (
        dict(single_export_df.select("row_id", FORECAST).collect())
        == pdf[pdf.export_name == name].set_index("row_id")[FORECAST].to_dict()
    )


def test_export_with_too_few_rows_is_reported_as_skipped(spark, odd_dir, tmp_path):
    features_df = derive(
        load_table(spark, odd_dir, "feature_rows"),
        time_index="IF(export_name IS NULL, '', time_index)",
    )
    predictions_df = forecast.publish_export_models(
        features_df, str(tmp_path), SMALL_FOREST
    )
    check_held_out(
        predictions_df, query_duckdb(odd_dir, expected_sql("held_out_rows_per_export"))
    )
    assert [
        row["export_name"] for row in read_csv_rows(tmp_path / "skipped_exports.csv")
    ] == ["tiny"]
    assert [row["export_name"] for row in read_csv_rows(tmp_path / "metrics.csv")] == [
        "north"
    ] * 6 + [""] * 6


def test_cross_validation_predicts_every_training_row_once(spark, small_dir):
    candidates = (
        models.tune_volume_model(spark, small_dir)
        .orderBy("cv_rmse", "max_depth")
        .collect()
    )
    features_pdf, splits_pdf = (
        query_duckdb(small_dir, expected_sql(name)).to_pandas()
        for name in ("prepare_training_rows", "split_holdout")
    )
    targets = features_pdf.merge(splits_pdf).query("subset == 'train'")[TARGET]
    assert sorted(row.max_depth for row in candidates) == [4, 8, 12]
    assert [row.is_best for row in candidates] == [True, False, False]
    assert all(
        row.validated_rows == len(targets) and row.cv_mae <= row.cv_rmse
        for row in candidates
    )
    assert candidates[0].cv_mae <= 0.7 * np.abs(targets - targets.mean()).mean()


def test_grouped_forest_matches_mllib_accuracy(features):
    settings = volume.ForestSettings(trees=40)
    grouped_metrics_df = regression_metrics(
        per_export.score_per_export(
            derive(features, export_name="string(NULL)"), settings
        )[0]
    )
    mllib_metrics_df = regression_metrics(
        volume.train(features, settings).score_held_out()
    )
    assert grouped_metrics_df.first().test_rows == mllib_metrics_df.first().test_rows
    assert grouped_metrics_df.first().mae == pytest.approx(
        mllib_metrics_df.first().mae, rel=0.05
    )


def test_backtest_beats_seasonal_naive_baseline_without_leakage(spark, small_dir):
    observations_df = load_table(spark, small_dir, "observations")
    forecasts_df = backtest(observations_df)
    series_sql = expected_sql("calendar_hour_features")
    last_week_sql = f"""
        SELECT department, hour_start, deterioration_cases AS actual_cases, cases_24h_before AS repeated_cases
        FROM ({series_sql}) QUALIFY dense_rank() OVER (ORDER BY hour_start DESC) <= 168"""
    assert_same_rows(
        forecasts_df.drop("forecasted_cases"), query_duckdb(small_dir, last_week_sql)
    )
    rmse_by_method = dict(
        backtest_errors(forecasts_df).select("method", "rmse").collect()
    )
    assert rmse_by_method["model"] < rmse_by_method["repeat_previous_day"]

    (last_hour,) = forecasts_df.selectExpr("unix_seconds(max(hour_start))").first()
    in_last_day = f"unix_seconds(event_timestamp) >= {last_hour - 23 * 3600}"
    perturbed_df = backtest(
        derive(
            observations_df,
            deterioration_next_12h=f"IF({in_last_day}, 1, deterioration_next_12h)",
        )
    )
    assert_same_rows(
        perturbed_df.drop("actual_cases"), forecasts_df.drop("actual_cases")
    )
    assert_same_rows(
        models.forecast_backtest_by_time(spark, small_dir),
        forecasts_df.drop("repeated_cases"),
    )


def test_backtest_requires_training_history_but_allows_zero_cases(spark):
    def create_df_spanning(hours):
        return create_observations_df(
            spark,
            [
                make_observation(0),
                make_observation(1, event_timestamp=START + timedelta(hours=hours - 1)),
            ],
        )

    with pytest.raises(ValueError, match="none for training"):
        backtest(create_df_spanning(168))
    assert [
        row.forecasted_cases for row in backtest(create_df_spanning(169)).collect()
    ] == [0] * 168


@pytest.mark.parametrize(("folder", "least_auc"), [("small_dir", 0.8), ("odd_dir", 0)])
def test_classifier_scores_exactly_the_holdout_patients(
    spark, request, folder, least_auc
):
    data_dir = request.getfixturevalue(folder)
    scored = models.deterioration_classifier(spark, data_dir).toArrow()
    assert_same_rows(
        scored.drop_columns("probability"),
        query_duckdb(data_dir, expected_sql("held_out_readings")),
    )
    pdf = scored.to_pandas()
    assert pdf.probability.between(0, 1).all()
    num_positives = pdf.actual.sum()
    mann_whitney_u = (
        pdf.probability.rank()[pdf.actual == 1].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert mann_whitney_u / (num_positives * (len(pdf) - num_positives)) >= least_auc


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "odd_dir"])
def test_within_cluster_variance_is_low(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clustered = models.patient_vital_clusters(spark, data_dir).toArrow()
    assert_same_rows(
        clustered.drop_columns("cluster_id"),
        query_duckdb(data_dir, expected_sql("patient_median_vitals")),
    )
    pdf = clustered.to_pandas()
    medians = pdf[list(MEDIAN_COLUMNS)]
    points = (medians - medians.mean()) / medians.std()
    centroids = points.groupby(pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster_id].sum()
        <= 0.6 * (points.values**2).sum()
    )


def test_patients_with_identical_vitals_share_cluster(spark):
    clustered_df = cluster_patients(
        create_observations_df(
            spark, [make_observation(i, patient_id=i) for i in range(3)]
        )
    )
    assert [row.cluster_id for row in clustered_df.collect()] == [0, 0, 0]
