"""Streaming queries. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.models import volume
from wardlake.operators.gold import CORE_COLUMNS
from wardlake.operators.uploads import describe_events
from wardlake.plans.lake import LakePaths
from wardlake.queries.inputs import (
    RUN_TIME,
    keeps_only_its_result,
    create_lake_with_bronze,
    create_landing_folder,
    stream_observations,
)
from wardlake.schema import DELIVERY_KEYS, EVENT_FIELDS, SILVER_DERIVED
from wardlake.sources.bronze import read_bronze_lines
from wardlake.sources.datasets import load_table, stream_parquet, table_path
from wardlake.sources.partitioned import daily_table, silver_table
from wardlake.streaming import aggregates, alarms, ingest, models, silver
from wardlake.workspace import scratch_path, scratch_scope


def _scratch_paths(spark: SparkSession, *labels: str) -> list[str]:
    return [scratch_path(spark, label) for label in labels]


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads from the landing folder into bronze and return the ingested events."""
    bronze_path, ledger_path, checkpoint = _scratch_paths(
        spark, "bronze", "ledger", "checkpoint"
    )
    with scratch_scope(spark):
        landing_path = create_landing_folder(spark, data_dir)
        ingest.ingest_landing(
            spark, landing_path, bronze_path, ledger_path, checkpoint, now=RUN_TIME
        ).awaitTermination()
    keys = ("dataset_name", "csv_row_number", "source_dataset", "sim_patient_id")
    return describe_events(read_bronze_lines(spark, bronze_path)).select(
        *keys, "patient_id", "heart_rate", "admission_type"
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all bronze JSON files as a stream and return the silver table."""
    silver_path, checkpoint = _scratch_paths(spark, "silver", "checkpoint")
    with scratch_scope(spark):
        bronze_path = LakePaths(create_lake_with_bronze(spark, data_dir)).bronze
        silver.clean_bronze(
            spark, bronze_path, silver_path, checkpoint, now=RUN_TIME
        ).awaitTermination()
    return (
        silver_table(spark, silver_path).read().select(*EVENT_FIELDS, *SILVER_DERIVED)
    )


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily metrics from the observation stream into gold and return them."""
    gold_path, checkpoint = _scratch_paths(spark, "gold", "checkpoint")
    aggregates.maintain_gold(
        stream_observations(spark, data_dir), gold_path, checkpoint
    ).awaitTermination()
    return daily_table(spark, gold_path).read().select(*CORE_COLUMNS)


def stream_dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to one delivery per source row and cycle."""
    sink_path, checkpoint = _scratch_paths(spark, "deliveries", "checkpoint")
    silver.pass_once(
        stream_observations(spark, data_dir), sink_path, checkpoint
    ).awaitTermination()
    return spark.read.parquet(sink_path).select(
        *DELIVERY_KEYS,
        "sim_patient_id",
        "batch_id",
        "patient_id",
        "event_timestamp",
        "ingestion_time"
    )


def stream_department_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each department's load and warnings over one-hour windows sliding every 30 minutes."""
    sink_path, checkpoint = _scratch_paths(spark, "windows", "checkpoint")
    aggregates.maintain_department_windows(
        stream_observations(spark, data_dir), sink_path, checkpoint
    ).awaitTermination()
    return daily_table(spark, sink_path).read().drop("event_date")


def stream_patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest department, risk band and vitals flag for each patient."""
    sink_path, checkpoint = _scratch_paths(spark, "status", "checkpoint")
    aggregates.maintain_patient_status(
        stream_observations(spark, data_dir), sink_path, checkpoint
    ).awaitTermination()
    return daily_table(spark, sink_path).read().drop("event_date")


def stream_alarm_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of abnormal readings per device."""
    sink_path, checkpoint = _scratch_paths(spark, "bursts", "checkpoint")
    alarms.maintain_alarm_bursts(
        stream_observations(spark, data_dir), sink_path, checkpoint
    ).awaitTermination()
    return daily_table(spark, sink_path).read().drop("event_date")


def stream_alert_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each abnormal reading to its follow-up nurse alert within two hours, if any."""
    sink_path, checkpoint = _scratch_paths(spark, "followups", "checkpoint")
    alarms.maintain_alert_followups(
        stream_observations(spark, data_dir), sink_path, checkpoint
    ).awaitTermination()
    return alarms.read_followups(spark, sink_path)


@keeps_only_its_result
def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving readings that lag their ``feed_clock`` by more than six hours."""
    on_time_path, late_path, checkpoint = _scratch_paths(
        spark, "silver", "late", "checkpoint"
    )
    silver.divert_late_readings(
        stream_observations(spark, data_dir), on_time_path, late_path, checkpoint
    ).awaitTermination()
    columns = (
        "sim_patient_id",
        "ingestion_time",
        "source_dataset",
        "event_timestamp",
        "feed_clock",
        "minutes_behind",
    )
    return daily_table(spark, late_path).read().select(*columns).distinct()


def stream_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the volume model, then reload it to score all feature rows as a stream."""
    model_path, sink_path, checkpoint = _scratch_paths(
        spark, "model", "forecasts", "checkpoint"
    )
    volume.train(load_table(spark, data_dir, "feature_rows")).model.save(
        spark, model_path
    )
    features_df = stream_parquet(spark, table_path(data_dir, "feature_rows"))
    models.score_features(
        features_df, model_path, sink_path, checkpoint
    ).awaitTermination()
    return spark.read.parquet(sink_path).select(
        "row_id", "actual_deterioration_cases", "forecasted_deterioration_cases"
    )


@keeps_only_its_result
def stream_retrain_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the observation stream and return the report, cutoff time and size of each model version.

    Each trigger trains one version on all data received so far, so a fully loaded table yields a single version.
    """
    versions_path, checkpoint = _scratch_paths(spark, "versions", "checkpoint")
    models.retrain_volume_model(
        stream_observations(spark, data_dir), versions_path, checkpoint, every=None
    ).awaitTermination()
    return models.read_version_metrics(spark, versions_path)
