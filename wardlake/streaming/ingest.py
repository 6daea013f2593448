"""Continuous ingestion of CSV files from a landing directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.files import HadoopFileSystem
from wardlake.functions.times import resolve_run_time, run_timestamp
from wardlake.operators.uploads import serialize_events, assign_initial_batches
from wardlake.schema import DEFAULT_BATCH_SIZE
from wardlake.session import (
    default_settings,
    small_file_settings,
    create_local_dataframe,
)
from wardlake.sources.bronze import write_bronze_lines
from wardlake.sources.datasets import MAX_FILE_AGE
from wardlake.sources.text_files import TextFiles, resolve_file_part
from wardlake.sources.uploads import parse_file_records
from wardlake.streaming.runner import BatchId, for_each_batch, open_small_file_stream

FILES_PER_RUN = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LEDGER_SCHEMA = (
    "run_at timestamp_ltz, files bigint, sent_count bigint, total_sent bigint"
)


def ingest_landing(
    spark: SparkSession,
    landing: str,
    bronze: str,
    ledger: str,
    checkpoint: str,
    files_per_run: int = FILES_PER_RUN,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new file in ``landing`` to bronze exactly once, and record each run in the ``ledger`` table.

    Each micro-batch contains only the paths of up to ``files_per_run`` new files. These are read like
    any other upload: each with its own header, and large files in parallel. A file must be complete
    when it appears, so upload it under a hidden name or to another location, then rename it. A
    multipart file is ingested in full by the run that discovers its first part.
    """
    for folder in (landing, bronze):
        HadoopFileSystem(spark, folder).make_folder(folder)
    options = {
        "maxFilesPerTrigger": files_per_run,
        "recursiveFileLookup": True,
        "maxFileAge": MAX_FILE_AGE,
    }
    file_stream = open_small_file_stream(
        spark,
        lambda reader: reader.load(landing, "binaryFile", _FILE_SCHEMA, **options),
    )

    def ingest_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        session = batch_df.sparkSession
        run_at = resolve_run_time(now)
        upload_paths = [
            upload_path
            for upload_path, part in (
                resolve_file_part(path) for (path,) in batch_df.collect()
            )
            if part == 0
        ]
        sent_count = 0
        if upload_paths:
            records_df = assign_initial_batches(
                parse_file_records(TextFiles.below(session, landing, upload_paths)),
                batch_size,
            )
            sent_count = write_bronze_lines(
                serialize_events(records_df, run_at),
                bronze,
                str(batch_id),
                run_timestamp(run_at),
            )
        previous_total = (
            read_ledger(session, f"{ledger}/run={batch_id.number - 1}")
            .first()
            .total_sent
            if batch_id.number
            else 0
        )
        entry_df = create_local_dataframe(
            session,
            [(run_at, len(upload_paths), sent_count, previous_total + sent_count)],
            _LEDGER_SCHEMA,
        )
        entry_df.write.parquet(f"{ledger}/run={batch_id.number}", mode="overwrite")

    with default_settings(spark, small_file_settings(spark)):
        return for_each_batch(
            file_stream.select("path"), ingest_batch, checkpoint, every
        )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read one row per ``run`` of `ingest_landing`, with its time, file count, row count and cumulative row count."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger)
