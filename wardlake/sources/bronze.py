"""The bronze zone: raw events stored as JSON lines, partitioned by UTC hour.

Each write overwrites its own folder, ``write=<id>/year=YYYY/month=MM/day=DD/hour=HH``.
A retry therefore replaces its own output, even in a later hour, and never affects other writes.
Files in hour folders without a ``write=<id>`` prefix are also read.

Compacted copies of hour partitions are stored in the hidden ``_compacted`` folder, whose manifest
records a fingerprint of each copy's source files. Readers use the copy while those files are
unchanged, and fall back to the originals as soon as anything in that hour changes.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlake.files import (
    HadoopFileSystem,
    validate_folder_name,
    parent_folder,
    relative_file_path,
)
from wardlake.functions.json_values import EXACT_JSON_OPTIONS
from wardlake.functions.sql import (
    aggregate,
    derive,
    literals,
    aliased_columns,
    evaluate_once,
)
from wardlake.functions.times import epoch_hour, utc_date
from wardlake.operators.events import EventSchema
from wardlake.session import create_local_dataframe
from wardlake.sources.partitioned import write_partitioned
from wardlake.sources.text_files import WHOLE_FILE_BYTES, TextFiles

HOUR_PARTS = ("year", "month", "day", "hour")
# Compaction output is partitioned by the SHA-256 of the hour folder path and by file number.
COMPACTED_KEYS = ("hour_key", "file")


class CompactedHour(NamedTuple):
    """Manifest entry: the fingerprint (``stamp``) of an hour's files and the ``run`` that compacted them."""

    stamp: int
    run: str


class BronzeZone:
    """A snapshot of the bronze zone at ``path``, so all steps of a job can share one file listing.

    If ``only`` is given, the listing is restricted to those folders, relative to ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        only: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.compacted_root = f"{path}/_compacted"
        self.is_partial = bool(only)
        self.files = TextFiles.below(
            spark, path, [f"{path}/{folder}" for folder in only], whole_file_bytes
        )
        self._manifest = f"{self.compacted_root}/manifest.json"

    @cached_property
    def lines(self) -> DataFrame:
        """Every line, byte for byte, as ``raw_line`` with a ``file_path`` in its hour folder."""
        lines_df = self.uncompacted_lines()
        return (
            lines_df.union(self.compacted_lines(self.compacted_hours))
            if self.compacted_hours
            else lines_df
        )

    @cached_property
    def schema(self) -> EventSchema:
        """The merged schema of all events."""
        return EventSchema.discover(self.lines)

    def events(self) -> DataFrame:
        """Return all events with all their fields. Schema inference requires an extra pass over the data."""
        return self.schema.events(self.lines)

    def folders(self) -> DataFrame:
        """Return the ``file_path`` and physical parent ``folder`` of each original file."""
        folder_expr = parent_folder(relative_file_path(self.spark, self.path))
        return self.files.listing.select(
            *aliased_columns(file_path=self.files.file_path, folder=folder_expr)
        )

    @cached_property
    def hour_stamps(self) -> dict[str, int]:
        """A fingerprint per hour folder that changes whenever a file is added, removed or modified."""
        fingerprints_df = aggregate(
            self.files.stamps(),
            aliased_columns(hour=hour_folder("file_path")),
            stamp="bit_xor(stamp)",
        )
        return dict(fingerprints_df.collect())

    @cached_property
    def compacted_hours(self) -> dict[str, CompactedHour]:
        """Manifest entries for the hours whose compacted copy is up to date."""
        manifest = json.loads(
            HadoopFileSystem(self.spark, self.path).read_text(self._manifest) or "{}"
        )
        entries = {hour: CompactedHour(*entry) for hour, entry in manifest.items()}
        return {
            hour: entry
            for hour, entry in entries.items()
            if entry.stamp == self.hour_stamps.get(hour)
        }

    def write_manifest(self, hours: Mapping[str, CompactedHour]) -> None:
        """Write the manifest so that subsequent reads use the compacted copies of ``hours``."""
        HadoopFileSystem(self.spark, self.path).write_text(
            self._manifest, json.dumps(hours)
        )

    def uncompacted_lines(self) -> DataFrame:
        """Read lines from hours with no up-to-date compacted copy, without opening files from other hours."""
        if not self.compacted_hours:
            return read_raw_lines(self.files)
        hour_expr = hour_folder(self.files.file_path)
        return read_raw_lines(
            self.files.where(f"{hour_expr} NOT IN ({literals(self.compacted_hours)})")
        )

    def compacted_lines(self, hours: Mapping[str, CompactedHour]) -> DataFrame:
        """Read lines from the compacted copies of ``hours``."""
        if not hours:
            return read_raw_lines(self.files.where("false"))
        key = COMPACTED_KEYS[0]
        hour_by_folder = {
            f"{entry.run}/{key}={sha256(hour.encode()).hexdigest()}": hour
            for hour, entry in hours.items()
        }
        run_paths = sorted(
            {f"{self.compacted_root}/{entry.run}" for entry in hours.values()}
        )
        files = TextFiles.below(
            self.spark, self.compacted_root, run_paths, self.files.whole_file_bytes
        )
        lines_df = read_raw_lines(
            files.where(
                f"substring_index({files.file_path}, '/', 2) IN ({literals(hour_by_folder)})"
            )
        )
        hour_lookup_df = create_local_dataframe(
            self.spark, list(hour_by_folder.items()), "place string, hour string"
        )
        joined_df = derive(lines_df, place="substring_index(file_path, '/', 2)").join(
            hour_lookup_df, "place"
        )
        return joined_df.selectExpr(
            "concat_ws('/', nullif(hour, ''), split(file_path, '/')[2]) AS file_path",
            "raw_line",
        )


def read_raw_lines(files: TextFiles) -> DataFrame:
    """Read ``files`` into one row per line, with ``file_path`` and ``raw_line`` columns."""
    split_df = derive(files.whole(), pieces=evaluate_once(r"split(content, '\n')"))
    lines_df = split_df.selectExpr(
        "file_path",
        "explode(slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = '')))",
    )
    if (large_file_lines_df := files.lines()) is not None:
        lines_df = lines_df.union(large_file_lines_df.select("file_path", "text"))
    return lines_df.toDF("file_path", "raw_line")


def read_bronze_lines(
    spark: SparkSession, bronze_path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read every line under ``bronze_path`` as ``raw_line``, with its relative ``file_path``."""
    return BronzeZone(spark, bronze_path, whole_file_bytes).lines


def hour_folder(file_path: str) -> str:
    """Return a SQL expression for a bronze file's hour folder, without the ``write=<id>`` prefix."""
    return parent_folder(f"regexp_replace({file_path}, '^write=[^/]*/(?=year=)', '')")


def write_bronze(
    events_df: DataFrame,
    bronze_path: str,
    write_id: str,
    write_time: str = "ingestion_time",
    compression: str | None = None,
) -> int:
    """Append typed events as JSON, including null fields, partitioned by hour of the SQL expression ``write_time``.

    Every line repeats all keys, so large writes should set ``compression`` (e.g. gzip). Readers decompress it.
    """

    def to_json_lines(df: DataFrame) -> DataFrame:
        return df.select(
            *aliased_columns(raw_line=f"to_json(event, {EXACT_JSON_OPTIONS})"),
            *HOUR_PARTS,
        )

    # Shuffle and sort before serializing, since events are several times larger as JSON.
    output_df = events_df.select(
        *aliased_columns(event="struct(*)", **_hour_partition_expressions(write_time))
    )
    folder = get_write_folder(bronze_path, write_id)
    return write_partitioned(
        output_df,
        folder,
        HOUR_PARTS,
        "text",
        expand=to_json_lines,
        compression=compression,
    )


def write_bronze_lines(
    lines_df: DataFrame, bronze_path: str, write_id: str, write_time: str
) -> int:
    """Append JSON lines to the single hour partition of the SQL timestamp ``write_time``, without a shuffle."""
    output_df = lines_df.select(
        "raw_line", *aliased_columns(**_hour_partition_expressions(write_time))
    )
    return write_partitioned(
        output_df,
        get_write_folder(bronze_path, write_id),
        HOUR_PARTS,
        "text",
        rebalance=False,
    )


def get_write_folder(bronze_path: str, write_id: str) -> str:
    """Return the output folder for ``write_id``."""
    return f"{bronze_path}/write={validate_folder_name(write_id)}"


def _hour_partition_expressions(write_time: str) -> dict[str, str]:
    date_expr = utc_date(write_time)
    return {
        "year": f"lpad(year({date_expr}), 4, '0')",
        "month": f"lpad(month({date_expr}), 2, '0')",
        "day": f"lpad(day({date_expr}), 2, '0')",
        "hour": f"lpad(pmod({epoch_hour(write_time)}, 24), 2, '0')",
    }
