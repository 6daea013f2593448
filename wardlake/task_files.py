"""Executor-side file operations using Arrow file systems (local, HDFS, S3, GCS and Azure).

Operations that access data file contents, or run once per data file, run in tasks rather than on the driver.
"""

import re
import shutil
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wardlake.session import default_settings

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 2**20
# Keep Arrow batches small: a Python worker holds several copies of each and retains its peak memory allocation.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# File extensions of the Hadoop codecs whose framing is compatible with Arrow.
_CODECS_BY_EXTENSION = {
    "gz": "gzip",
    "gzip": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
}


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))


def write_files(pieces: DataFrame, root: str) -> None:
    """Write ``(file_path, content)`` rows to files under the fully qualified ``root``.

    Consecutive rows with the same path form one file. Each file is written to a temporary path and
    renamed when complete, so task retries are safe.
    """

    def write_partition(rows: Iterator[tuple]) -> None:
        file_system, base_path = resolve_file_system(root)
        for file_path, chunks in groupby(rows, itemgetter(0)):
            temp_path = _make_sibling_temp_path(file_system, f"{base_path}/{file_path}")
            with file_system.open_output_stream(temp_path, buffer_size=2**16) as stream:
                for _, content in chunks:
                    stream.write(content)
            file_system.move(temp_path, f"{base_path}/{file_path}")

    with default_settings(pieces.sparkSession, _SMALL_ARROW_BATCH_CONF):
        _run_in_tasks(pieces.select("file_path", "content"), write_partition)


def move_files(paths_df: DataFrame, source: str, target: str) -> None:
    """Idempotently move each relative ``file_path`` from ``source`` to ``target``, both fully qualified."""

    def move_partition(rows: Iterator[tuple]) -> None:
        (file_system, source_dir), (_, target_dir) = resolve_file_system(
            source
        ), resolve_file_system(target)
        for (file_path,) in rows:
            if (
                file_system.get_file_info(f"{target_dir}/{file_path}").type
                == FileType.NotFound
            ):
                file_system.create_dir(dirname(f"{target_dir}/{file_path}"))
                file_system.move(
                    f"{source_dir}/{file_path}", f"{target_dir}/{file_path}"
                )

    _run_in_tasks(paths_df.select("file_path"), move_partition)


def concatenate_files(
    spark: SparkSession, folder: str, parts: Sequence[str], target: str
) -> None:
    """Concatenate ``parts`` into ``target`` in one task. All names are relative to the fully qualified ``folder``."""

    def concatenate(_: Iterator[tuple]) -> None:
        file_system, base_path = resolve_file_system(folder)
        temp_path = _make_sibling_temp_path(file_system, f"{base_path}/{target}")
        with file_system.open_output_stream(temp_path) as output_stream:
            for name in parts:
                with file_system.open_input_stream(
                    f"{base_path}/{name}", compression=None
                ) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
        file_system.move(temp_path, f"{base_path}/{target}")

    _run_in_tasks(spark.range(1, numPartitions=1), concatenate)


def read_file_heads(locations_df: DataFrame, size: int) -> DataFrame:
    """Return each fully qualified ``location`` with the file's first ``size`` decompressed bytes as ``head``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (location,) in _rows(batches):
            file_system, path = resolve_file_system(location)
            with file_system.open_input_stream(
                path, compression=_CODECS_BY_EXTENSION.get(path.rpartition(".")[2])
            ) as file:
                yield pa.record_batch(
                    {
                        "location": [location],
                        "head": pa.array([file.read(size)], pa.binary()),
                    }
                )

    return locations_df.select("location").mapInArrow(
        read_partition, "location string, head binary"
    )


def filter_non_empty_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """Return each ``folder``, relative to the fully qualified ``root``, that contains a non-hidden, non-empty file."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(root)

        def has_data_files(folder: str) -> bool:
            entries = file_system.get_file_info(
                FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            return any(
                entry.size and not entry.base_name.startswith(("_", "."))
                for entry in entries
            )

        for batch in batches:
            yield batch.filter(
                pa.array(map(has_data_files, batch["folder"].to_pylist()), pa.bool_())
            )

    return folders_df.select("folder").mapInArrow(filter_partition, "folder string")


def _make_sibling_temp_path(file_system: FileSystem, path: str) -> str:
    file_system.create_dir(dirname(path))
    return f"{dirname(path)}/.{uuid4().hex}.draft"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


def _run_in_tasks(
    rows: DataFrame, partition_handler: Callable[[Iterator[tuple]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_handler(_rows(batches))
        # Drain the iterator: Spark does not reuse a Python worker that leaves input unread.
        yield from (batch[:0] for batch in batches)

    rows.mapInArrow(process_partition, rows.schema).write.format("noop").mode(
        "append"
    ).save()
