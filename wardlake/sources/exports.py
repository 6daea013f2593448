"""CSV exports for downstream users and tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from wardlake.files import HadoopFileSystem
from wardlake.functions.csv_text import split_cells
from wardlake.functions.sql import aliased_columns, evaluate_once
from wardlake.sources.text_files import WHOLE_FILE_BYTES
from wardlake.sources.uploads import read_uploads

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_nulls_last(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort in the order used by all published files: ascending, strings by code point, nulls last."""
    return df.orderBy(*map(asc_nulls_last, order_by))


def publish_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> None:
    """Publish ``columns`` (default: all) as a single sorted CSV file with a header, replacing any existing file.

    Executors sort and format their range partitions in parallel, and the part files are then
    concatenated. The result is moved into place last, so a failed run leaves the previous file intact.
    """
    columns = columns or df.columns
    fs = HadoopFileSystem(df.sparkSession, path)
    with fs.new_folder(fs.parent(path), "_publishing") as staging_dir:
        parts_dir = f"{staging_dir}/pieces"
        sort_nulls_last(df, order_by).select(*columns).write.csv(
            parts_dir, **_CSV_OPTIONS
        )
        fs.write_text(f"{parts_dir}/header", ",".join(columns) + "\n")
        part_files = [
            "header",
            *sorted(
                fs.find(parts_dir, "part-*"), key=lambda name: int(name.split("-")[1])
            ),
        ]
        fs.concatenate(parts_dir, part_files, "whole.csv")
        fs.move(f"{parts_dir}/whole.csv", path)


def write_csv_parts(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, each with a header, for exports that do not need sorting."""
    df.write.csv(path, mode="overwrite", header=True, **_CSV_OPTIONS)


def read_text_csv(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a CSV file or folder with a shared header as strings, with normalized column names and empty cells as null.

    Unlike Spark's built-in reader, this splits a large file across tasks even if it has multiline fields.
    """
    records_df = read_uploads(spark, path, whole_file_bytes)
    headers = [
        names
        for (names,) in records_df.where("record IS NULL")
        .select("column_names")
        .distinct()
        .take(2)
    ]
    if len(headers) != 1:
        raise ValueError(f"{path} must have one common header, but has {headers}")
    cells_df = records_df.where("record IS NOT NULL").select(
        *aliased_columns(cells=evaluate_once(split_cells("record")))
    )
    return cells_df.select(
        *aliased_columns(
            **{
                name: f"nullif(get(cells, {index}), '')"
                for index, name in enumerate(headers[0])
            }
        )
    )
