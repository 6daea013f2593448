"""Restore raw files from archive tables that store one row per line.

File names come from the data, which Spark's built-in writers don't support, so tasks write the files directly.
"""

from pyspark.sql import DataFrame

from wardlake.files import HadoopFileSystem
from wardlake.functions.sql import derive, literal, aliased_columns
from wardlake.session import MANY_FILES_SETTINGS, default_settings
from wardlake.sources.text_files import ENCODED_NAMES_MARKER, PARTS_SUFFIX
from wardlake.task_files import write_files
from wardlake.workspace import materialize

LINES_PER_CHUNK = 1024
CHUNKS_PER_PART = 256


def restore_files(lines: DataFrame, root: str, line_end: str = r"'\n'") -> None:
    """Recreate files under ``root`` from a table of ``(file_path, line_no, raw_line)``.

    Lines are shuffled once and streamed into their files. A file with more than `CHUNKS_PER_PART` chunks of
    lines is written in parallel as numbered parts, which `TextFiles` reads as one file. Characters that
    would hide a file from Spark, break Hadoop paths or allow path traversal out of ``root`` are
    percent-encoded, and a marker file signals this to readers. ``line_end`` is a SQL expression for the
    line terminator.
    """
    chunked_df = derive(lines, chunk=f"floor(line_no / {LINES_PER_CHUNK})").select(
        "file_path",
        "chunk",
        "line_no",
        *aliased_columns(content=f"binary(coalesce(concat(raw_line, {line_end}), ''))"),
    )
    chunk_parts_df = derive(
        chunked_df.select("file_path", "chunk").distinct(),
        part=f"(row_number() OVER (PARTITION BY file_path ORDER BY chunk) - 1) DIV {CHUNKS_PER_PART}",
        chunks="count(*) OVER (PARTITION BY file_path)",
    )
    output_df = chunked_df.join(
        materialize(chunk_parts_df.where(f"chunks > {CHUNKS_PER_PART}")),
        ["file_path", "chunk"],
        "left",
    )
    output_df = derive(
        output_df,
        file_path=f"concat_ws('{PARTS_SUFFIX}/', {_encode_path_sql('file_path')}, part)",
    )
    sorted_df = output_df.repartition("file_path").sortWithinPartitions(
        "file_path", "line_no", "content"
    )

    spark = lines.sparkSession
    fs = HadoopFileSystem(spark, root)
    fs.write_text(f"{root}/{ENCODED_NAMES_MARKER}", "")
    with default_settings(spark, MANY_FILES_SETTINGS):
        write_files(sorted_df, fs.qualified(root))


def restore_uploads(
    lines: DataFrame, landing_dir: str, line_end: str = r"'\n'"
) -> None:
    """Recreate ``<dataset_name>.csv`` files from a table of ``(dataset_name, line_no, raw_line)``."""
    restore_files(
        derive(lines, file_path="dataset_name || '.csv'"), landing_dir, line_end
    )


def _encode_path_sql(path_expr: str) -> str:
    unsafe_pattern = literal(
        rf"[%:\x00-\x1f]|(?<![^/])[_./]|/\z|\.(?={PARTS_SUFFIX[1:]}/)"
    )
    encode_lambda = "(kept, found) -> concat_ws('%', kept, lpad(hex(found), 2, '0'))"
    return f"array_join(zip_with(split({path_expr}, {unsafe_pattern}), regexp_extract_all({path_expr}, {unsafe_pattern}, 0), {encode_lambda}), '')"
