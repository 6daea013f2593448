"""Compact the small files in each hourly bronze partition into fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.files import HadoopFileSystem
from wardlake.functions.json_values import is_blank
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.session import MANY_FILES_SETTINGS, default_settings
from wardlake.sources.bronze import (
    COMPACTED_KEYS,
    BronzeZone,
    CompactedHour,
    hour_folder,
)
from wardlake.workspace import materialize

TARGET_FILE_BYTES = 128 * 2**20


def compact_bronze(
    spark: SparkSession, bronze: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each new or modified hourly partition into files of about ``target_bytes``.

    Blank lines are dropped and all others are preserved byte for byte. The compacted files are read
    back and validated before being committed to the manifest, at which point readers switch to them.
    An interrupted run therefore cannot lose or duplicate lines. No files are deleted.

    Returns the file counts before and after, and the lines read back, for each partition in this run.
    """
    zone = BronzeZone(spark, bronze)
    lines_df = zone.uncompacted_lines()
    before_df = materialize(_summarize_hour_partitions(lines_df))
    changed_hours = {
        hour: stamp
        for hour, stamp in zone.hour_stamps.items()
        if hour not in zone.compacted_hours
    }
    new_entries = {}
    if changed_hours:
        run_path = (
            HadoopFileSystem(spark, bronze).new_folder(zone.compacted_root, "run").path
        )
        with default_settings(spark, MANY_FILES_SETTINGS):
            partitioned_df = _assign_files(
                lines_df, before_df, target_bytes
            ).repartition(*COMPACTED_KEYS)
            partitioned_df.write.partitionBy(*COMPACTED_KEYS).mode("append").text(
                run_path
            )
        new_entries = {
            hour: CompactedHour(stamp, run_path.rpartition("/")[2])
            for hour, stamp in changed_hours.items()
        }

    report_df = materialize(
        _compare_hours(
            before_df, _summarize_hour_partitions(zone.compacted_lines(new_entries))
        )
    )
    if mismatch := report_df.where("NOT intact").first():
        raise OSError(
            f"The lines of {mismatch.hour_folder!r} in {bronze} changed while they were being compacted"
        )
    zone.write_manifest(zone.compacted_hours | new_entries)
    return report_df.drop("intact")


def _summarize_hour_partitions(lines_df: DataFrame) -> DataFrame:
    file_stats_df = aggregate(
        derive(lines_df, blank=is_blank("raw_line")),
        ["file_path"],
        blank_lines="count_if(blank)",
        line_count="count_if(NOT blank)",
        line_bytes="sum(IF(blank, 0, octet_length(raw_line)))",
    )
    totals = {
        name: f"sum({name})" for name in ("blank_lines", "line_count", "line_bytes")
    }
    return aggregate(
        file_stats_df,
        aliased_columns(hour_folder=hour_folder("file_path")),
        files="count(*)",
        **totals,
    )


def _assign_files(
    lines_df: DataFrame, hour_stats_df: DataFrame, target_bytes: int
) -> DataFrame:
    """Hash-partition each hour's lines into files of about ``target_bytes``, capped at its original file count."""
    file_counts_df = derive(
        hour_stats_df,
        parts=f"least(files, ceil((line_bytes + line_count) / {target_bytes}))",
    )
    non_blank_df = derive(
        lines_df.where(f"NOT {is_blank('raw_line')}"),
        hour_folder=hour_folder("file_path"),
    )
    joined_df = non_blank_df.join(
        file_counts_df.select("hour_folder", "parts"), "hour_folder"
    )
    key_exprs = ("sha2(hour_folder, 256)", "pmod(xxhash64(file_path, raw_line), parts)")
    return joined_df.select(
        "raw_line",
        *aliased_columns(**dict(zip(COMPACTED_KEYS, key_exprs, strict=True))),
    )


def _compare_hours(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    count_expr = "coalesce(new.line_count, 0)"
    bytes_expr = "coalesce(new.line_bytes, 0)"
    columns = aliased_columns(
        files_before="old.files",
        files_after="coalesce(new.files, 0)",
        blank_lines="old.blank_lines",
        line_count=count_expr,
        line_bytes=bytes_expr,
        intact=f"old.line_count <=> {count_expr} AND old.line_bytes <=> {bytes_expr}",
    )
    return (
        before_df.alias("old")
        .join(after_df.alias("new"), "hour_folder", "full")
        .select("hour_folder", *columns)
    )
