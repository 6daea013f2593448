"""Ingest uploaded CSV files into bronze and track the ingest state."""

import logging
from collections.abc import Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from wardlake.files import HadoopFileSystem
from wardlake.functions.keys import surrogate_key
from wardlake.functions.sql import aggregate, derive, literal, literals
from wardlake.functions.times import resolve_run_time, run_timestamp
from wardlake.operators.ingest_state import (
    STATE_SCHEMA,
    apply_run_reports,
    plan_ingest,
    advance_state,
    select_pending_records,
)
from wardlake.operators.lineage import add_lineage, batch_number, number_rows
from wardlake.operators.uploads import (
    cast_to_inferred_types,
    clean_null_tokens,
    serialize_events,
    normalize_column_names,
    build_upload_report,
)
from wardlake.schema import DEFAULT_BATCH_SIZE
from wardlake.session import create_local_dataframe
from wardlake.sources.bronze import write_bronze, write_bronze_lines, get_write_folder
from wardlake.sources.snapshots import SnapshotTable
from wardlake.sources.text_files import TextFiles
from wardlake.sources.uploads import (
    DATASET_NAME_SQL,
    RECORDS_SCHEMA,
    read_uploads,
    parse_file_records,
)
from wardlake.workspace import materialize_with_count, scratch_scope

logger = logging.getLogger(__name__)


def state_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the ingest state table, which includes the fingerprints of fully ingested files."""
    return SnapshotTable(spark, path, f"{STATE_SCHEMA}, finished_stamp bigint")


def ingest_uploads(
    spark: SparkSession,
    source: str,
    bronze: str,
    state: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Append the rows after each file's cursor to bronze, then advance the cursors.

    ``source`` is a CSV file or directory; a missing path is treated as empty. Fully ingested files are
    skipped until their size or modification time changes. ``state`` is the state table path and
    defaults to a subdirectory of bronze. ``max_batches`` limits the rate at which a backlog is ingested.

    Returns the updated state, with each dataset's ``sent_rows`` for this run.
    """
    state = state or f"{bronze}/_ingest_state"
    records_df = create_local_dataframe(spark, [], RECORDS_SCHEMA)
    fingerprints_df = None
    with scratch_scope(spark):
        if HadoopFileSystem(spark, source).exists(source):
            files = TextFiles.below(spark, source)
            fingerprints_df = aggregate(
                files.stamps(), ["file_path"], file_stamp="bit_xor(stamp)"
            )
            fingerprints_df = derive(fingerprints_df, dataset_name=DATASET_NAME_SQL)
            records_df = parse_file_records(
                _filter_pending_files(files, fingerprints_df, state_table(spark, state))
            )
        return ingest_records(
            records_df, bronze, state, batch_size, now, max_batches, fingerprints_df
        )


def _filter_pending_files(
    files: TextFiles, fingerprints_df: DataFrame, cursor_table: SnapshotTable
) -> TextFiles:
    """Return the files that are new, modified or only partially ingested.

    Their paths are collected to the driver because Spark only prunes files on literals in the query plan.
    """
    if not cursor_table.exists():
        return files
    ingested_df = cursor_table.read().selectExpr(
        "dataset_name", "finished_stamp AS file_stamp"
    )
    pending = (
        fingerprints_df.join(ingested_df, ingested_df.columns, "left_anti")
        .select("file_path")
        .collect()
    )
    return files.where(
        f"{files.file_path} IN ({literals(path for (path,) in pending)})"
        if pending
        else "false"
    )


def ingest_records(
    records_df: DataFrame,
    bronze: str,
    state: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime | None = None,
    max_batches: int | None = None,
    fingerprints_df: DataFrame | None = None,
) -> DataFrame:
    """Ingest records from any reader, as `ingest_uploads` does for CSV files.

    ``fingerprints_df`` holds the ``file_stamp`` of each ``dataset_name``.

    Retries are idempotent: the write ID is the starting state version, so if a run fails before
    committing its cursors, the next run overwrites its output instead of duplicating it.
    """
    spark = records_df.sparkSession
    now = resolve_run_time(now)
    batch_size = max(1, batch_size)
    cursor_table = state_table(spark, state)
    fs = HadoopFileSystem(spark, bronze)
    write_id = cursor_table.version()
    fs.make_folder(bronze)
    fingerprints_df = fingerprints_df or create_local_dataframe(
        spark, [], "dataset_name string, file_stamp bigint"
    )
    state_df = cursor_table.read().join(fingerprints_df, "dataset_name", "full")
    with scratch_scope(spark):
        plan_df, dataset_count = materialize_with_count(
            plan_ingest(records_df, state_df, batch_size, max_batches), "sent_rows > 0"
        )
        if dataset_count or fs.exists(get_write_folder(bronze, write_id)):
            events_df = serialize_events(
                select_pending_records(records_df, plan_df, batch_size), now
            )
            row_count = write_bronze_lines(
                events_df, bronze, write_id, run_timestamp(now)
            )
            logger.info("Ingested %d rows of %d datasets", row_count, dataset_count)
        return cursor_table.commit(advance_state(plan_df, batch_size, now))


def report_uploads(spark: SparkSession, source: str, report: str) -> DataFrame:
    """Overwrite ``report`` with each upload's line ending and the rows that ingestion skips, pads or truncates."""
    report_df = build_upload_report(read_uploads(spark, source))
    report_df.write.parquet(report, mode="overwrite")
    return spark.read.schema(report_df.schema).parquet(report)


def ingest_table(
    table: DataFrame,
    dataset_name: str,
    order_by: Sequence[str],
    bronze: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime | None = None,
) -> int:
    """Backfill bronze from a non-CSV table, such as a database extract, and return the row count.

    Column names and string values are normalized as for uploads. ``order_by`` lists the normalized
    column names that determine row numbering. Re-ingesting a ``dataset_name`` overwrites its events.
    """
    now = resolve_run_time(now)
    typed_df = cast_to_inferred_types(clean_null_tokens(normalize_column_names(table)))
    lineage_exprs = {
        "source_dataset": literal(dataset_name),
        "batch_id": batch_number("_row", batch_size),
        "cycle": "0",
        "csv_row_number": "_row",
        "sim_patient_id": surrogate_key(literal(dataset_name), "_row"),
    }
    with scratch_scope(table.sparkSession):
        events_df = add_lineage(
            number_rows(typed_df, order_by, "_row"), lineage_exprs, now
        ).drop("_row")
        return write_bronze(
            events_df,
            bronze,
            f"table-{sha256(dataset_name.encode()).hexdigest()[:32]}",
            run_timestamp(now),
        )


def record_ingest_runs(run_reports: DataFrame, state: str) -> DataFrame:
    """Upsert reports from external ingest runs into the state table and return the updated state."""
    table = state_table(run_reports.sparkSession, state)
    return table.commit(
        apply_run_reports(table.read().drop("finished_stamp"), run_reports)
    )
