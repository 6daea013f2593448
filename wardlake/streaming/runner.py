"""Helpers for starting streaming queries."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from wardlake.files import HadoopFileSystem
from wardlake.session import default_settings, listing_settings, small_file_settings
from wardlake.workspace import scratch_scope

# Use RocksDB to keep unbounded state off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchId(NamedTuple):
    """Micro-batch identifier that is stable across retries and never reused by a query with a new checkpoint."""

    query: str
    number: int

    def __str__(self) -> str:
        return f"{self.query}-{self.number:08d}"


def open_small_file_stream(
    spark: SparkSession, read_stream: Callable[[DataStreamReader], DataFrame]
) -> DataFrame:
    """Open a file stream using ``read_stream``, with `small_file_settings` applied for its lifetime.

    On each micro-batch, a file source reads the config of the session that created it, not the query's
    copy. The stream is therefore created in an isolated session and shared through a global temp view.
    """
    source_session = spark.newSession()
    view_name = f"stream_{uuid4().hex}"
    for key, value in (
        small_file_settings(spark) | spark.conf.getAll
    ).items() - source_session.conf.getAll.items():
        source_session.conf.set(key, value)
    read_stream(source_session.readStream).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch, then deletes the batch's scratch tables."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        spark = batch_df.sparkSession
        query_id = json.loads(
            HadoopFileSystem(spark, checkpoint).read_text(f"{checkpoint}/metadata")
        )["id"]
        with scratch_scope(spark):
            batch_handler(batch_df, BatchId(query_id, batch_number))

    return _start(
        stream_df,
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        every,
    )


def append_to_parquet(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends to a dedicated Parquet table, using the file sink log for exactly-once writes."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start(
        stream_df,
        writer.partitionBy(*partition_by) if partition_by else writer,
        checkpoint,
        every,
    )


def _start(
    stream_df: DataFrame, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with default_settings(spark, _STATE_SETTINGS | listing_settings(spark)):
        return writer.option("checkpointLocation", checkpoint).start()
