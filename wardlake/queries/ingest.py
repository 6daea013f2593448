"""Queries for parsing uploads, ingesting them into bronze and auditing ingest runs."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import aggregate, aliased_columns
from wardlake.functions.times import parse_iso_time
from wardlake.operators import ingest_audit, lineage, uploads
from wardlake.operators.events import parse_events
from wardlake.plans.ingest import (
    ingest_records,
    ingest_uploads,
    record_ingest_runs,
    state_table,
)
from wardlake.queries.inputs import (
    RUN_TIME,
    keeps_only_its_result,
    create_landing_folder,
    load_observations,
)
from wardlake.sources.bronze import hour_folder, read_bronze_lines, write_bronze
from wardlake.sources.datasets import load_table
from wardlake.sources.uploads import read_uploads, parse_archived_records
from wardlake.workspace import scratch_path, scratch_scope


def ingest_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads into a new bronze zone and describe each resulting event."""
    bronze_path = scratch_path(spark, "bronze")
    with scratch_scope(spark):
        ingest_uploads(
            spark, create_landing_folder(spark, data_dir), bronze_path, now=RUN_TIME
        )
    return uploads.describe_events_and_cells(read_bronze_lines(spark, bronze_path))


def _create_state_table(spark: SparkSession, data_dir: str) -> str:
    state_path = scratch_path(spark, "ingest-state")
    state_table(spark, state_path).commit(load_table(spark, data_dir, "ingest_state"))
    return state_path


@keeps_only_its_result
def ingest_resume_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion from the saved cursors and return each dataset's updated state."""
    records_df = parse_archived_records(load_table(spark, data_dir, "csv_lines"))
    state_path = _create_state_table(spark, data_dir)
    return ingest_records(
        records_df, scratch_path(spark, "bronze"), state_path, now=RUN_TIME
    ).select(
        "dataset_name",
        "sent_rows",
        "next_row",
        "batch_id",
        "cycle",
        "last_status",
        "last_sent_count",
        "total_sent",
    )


def ingest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run log into the ingest state table and return the updated state."""
    return record_ingest_runs(
        load_table(spark, data_dir, "ingest_runs"), _create_state_table(spark, data_dir)
    )


def normalize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw name and the unique normalized name of each column in each upload."""
    return uploads.parse_header_columns(load_table(spark, data_dir, "csv_lines"))


def read_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploads into one table of cleaned strings, even if their headers differ."""
    return uploads.build_source_table(
        read_uploads(spark, create_landing_folder(spark, data_dir))
    )


@keeps_only_its_result
def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, value count and null count of each column in each upload."""
    return uploads.column_types(
        parse_archived_records(load_table(spark, data_dir, "csv_lines"))
    )


def number_rows_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all observations in ingestion order and assign batch IDs, as for a replay."""
    order_by = ["ingestion_time", "sim_patient_id"]
    batched_df = lineage.assign_batch_ids(
        load_observations(spark, data_dir).select(*order_by), order_by
    )
    return batched_df.select(
        "row_index", "new_batch_id", "sim_patient_id", "ingestion_time"
    )


def patient_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable surrogate key for each real patient in each feed."""
    return lineage.build_patient_keys(load_observations(spark, data_dir))


@keeps_only_its_result
def write_bronze_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all observations to bronze partitioned by ingestion hour, then read back and summarize each partition."""
    bronze_path = scratch_path(spark, "bronze")
    write_bronze(
        load_observations(spark, data_dir), bronze_path, "backfill", compression="gzip"
    )
    events_df = parse_events(
        read_bronze_lines(spark, bronze_path),
        ["source_dataset", "batch_id", "event_timestamp"],
    ).select(
        *aliased_columns(
            hour_folder=hour_folder("file_path"),
            feed="string(source_dataset)",
            batch="bigint(batch_id)",
            measured_at=parse_iso_time("string(event_timestamp)"),
        )
    )
    return aggregate(
        events_df,
        ["hour_folder"],
        event_count="count(*)",
        batch_count="count(DISTINCT feed, batch)",
        untimed_events="count_if(measured_at IS NULL)",
        first_event_at="min(measured_at)",
        last_event_at="max(measured_at)",
    )


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored batch with its size, its cursor and its feed's running total."""
    return ingest_audit.summarize_batches(load_observations(spark, data_dir))


def reconcile_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts reported by each ingest run with the rows stored in the lake."""
    return ingest_audit.reconcile_batches(
        load_table(spark, data_dir, "ingest_runs"), load_observations(spark, data_dir)
    )


def ingest_row_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of source rows missing from the lake."""
    return ingest_audit.find_missing_row_ranges(load_observations(spark, data_dir))


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a dataset's runs ingested no rows."""
    return ingest_audit.find_idle_periods(load_table(spark, data_dir, "ingest_runs"))


def ingestion_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion lag per gateway and day."""
    return ingest_audit.compute_daily_lag(load_observations(spark, data_dir))
