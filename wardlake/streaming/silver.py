"""Streaming queries for the silver layer: bronze cleaning, deduplication and late data routing."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from wardlake.files import HadoopFileSystem
from wardlake.functions.sql import aggregate, derive
from wardlake.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between
from wardlake.operators.events import parse_known_events
from wardlake.operators.sequences import ScanFrame, Sequences, scan_max
from wardlake.operators.silver import add_missing_derived_columns, to_silver
from wardlake.schema import DELIVERY_KEYS
from wardlake.sources.datasets import MAX_FILE_AGE
from wardlake.sources.partitioned import daily_table, silver_table
from wardlake.sources.snapshots import SnapshotTable
from wardlake.streaming.runner import (
    BatchId,
    append_to_parquet,
    for_each_batch,
    open_small_file_stream,
)
from wardlake.workspace import materialize

_FEED_TIME_COLUMNS = ["source_dataset", "ingestion_time", "event_timestamp"]
_WATERMARK_SCHEMA = (
    "source_dataset string, ingestion_time timestamp_ltz, event_timestamp timestamp_ltz"
)


def clean_bronze(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    files_per_batch: int = 100_000,
    now: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Parse new bronze files with the declared schema of known fields and append the cleaned events to silver."""
    HadoopFileSystem(spark, bronze).make_folder(bronze)
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": MAX_FILE_AGE,
    }
    lines_df = open_small_file_stream(
        spark, lambda reader: reader.options(**options).text(bronze, lineSep="\n")
    )
    cleaned_df = to_silver(parse_known_events(lines_df.toDF("raw_line")), now)
    silver_table(spark, silver).add_columns(cleaned_df.schema)

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        silver_table(batch_df.sparkSession, silver).append_once(batch_df, str(batch_id))

    return for_each_batch(cleaned_df, append_batch, checkpoint, every)


def pass_once(
    observations: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by source row and cycle, however far apart the duplicates arrive, and append to ``table``.

    Streaming deduplication has no map-side step, so all duplicates of a row are shuffled to one task.
    Deduplicating within each Arrow batch first prevents a retry storm from causing skew. Only the keys
    are sent to Python; a streaming aggregation would keep entire rows in state indefinitely.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(*keys: pa.Array) -> pa.Array:
        names = [f"key_{i}" for i in range(len(keys))]
        row_ids = np.arange(len(keys[0]))
        first_rows = (
            pa.table([*keys, row_ids], [*names, "row"])
            .group_by(names, use_threads=False)
            .aggregate([("row", "min")])
        )
        return pa.array(np.isin(row_ids, first_rows["row_min"]))

    deduplicated_df = observations.where(
        is_first_occurrence(*DELIVERY_KEYS)
    ).dropDuplicates(list(DELIVERY_KEYS))
    return append_to_parquet(deduplicated_df, table, checkpoint, every=every)


def divert_late_readings(
    observations: DataFrame,
    silver: str,
    late: str,
    checkpoint: str,
    late_after_hours: int = 6,
    every: str | None = None,
) -> StreamingQuery:
    """Route readings more than ``late_after_hours`` behind their feed's watermark to ``late``, the rest to silver.

    A feed's watermark is the maximum event time among its previously ingested records, so the stream must
    arrive in ``ingestion_time`` order. The last two advances of each watermark are persisted between
    micro-batches, because records with the same ingestion time can span a batch boundary.
    """

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        spark = batch_df.sparkSession
        watermarks = SnapshotTable(
            spark, f"{checkpoint}/feed_clocks", _WATERMARK_SCHEMA
        )
        if watermarks.version() == str(batch_id):
            return
        times_df = (
            batch_df.select(*_FEED_TIME_COLUMNS)
            .where("event_timestamp IS NOT NULL")
            .union(watermarks.read())
            .distinct()
        )
        late_or_advancing_df = _filter_late_or_advancing(times_df, late_after_hours)
        late_df = late_or_advancing_df.where("minutes_behind > 0")
        daily_table(spark, late).append_once(
            add_missing_derived_columns(batch_df.join(late_df, _FEED_TIME_COLUMNS)),
            str(batch_id),
        )
        on_time_df = add_missing_derived_columns(
            batch_df.join(late_df, _FEED_TIME_COLUMNS, "left_anti")
        )
        silver_table(spark, silver).append_once(on_time_df, str(batch_id))
        watermarks.commit(_get_last_two_advances(late_or_advancing_df), str(batch_id))

    return for_each_batch(observations, route_batch, checkpoint, every)


def _filter_late_or_advancing(times_df: DataFrame, late_after_hours: int) -> DataFrame:
    """Return the few rows that are late or advance their feed's watermark, with ``feed_clock`` and ``minutes_behind``."""
    # Rows with the same ingestion time are sorted by event time, so they cannot cause each other to be marked late.
    sequences = Sequences.of(
        times_df, ["source_dataset"], ["ingestion_time", "event_timestamp"]
    )
    watermarked_df = sequences.scan(
        feed_clock=scan_max("event_timestamp", ScanFrame.BEFORE)
    ).rows
    lag_micros = micros_between("event_timestamp", "feed_clock")
    filtered_df = watermarked_df.where(
        f"feed_clock IS NULL OR {lag_micros} NOT BETWEEN 0 AND {late_after_hours * MICROS_PER_HOUR}"
    )
    return materialize(
        derive(filtered_df, minutes_behind=f"{lag_micros} / {MICROS_PER_MINUTE}")
    )


def _get_last_two_advances(times_df: DataFrame) -> DataFrame:
    advancing_df = times_df.where("feed_clock IS NULL OR event_timestamp > feed_clock")
    watermarks_df = aggregate(
        advancing_df,
        ["source_dataset", "ingestion_time"],
        event_timestamp="max(event_timestamp)",
    )
    recency_rank = (
        "row_number() OVER (PARTITION BY source_dataset ORDER BY ingestion_time DESC)"
    )
    return (
        derive(watermarks_df, recency=recency_rank)
        .where("recency <= 2")
        .drop("recency")
    )
