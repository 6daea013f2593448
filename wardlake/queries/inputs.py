"""Expose the input tables in a data directory as DataFrames, raw files, streams and catalog tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlake.files import HadoopFileSystem
from wardlake.functions.sql import derive
from wardlake.sources import catalog
from wardlake.sources.datasets import load_table, stream_parquet, table_path
from wardlake.sources.line_files import restore_files, restore_uploads
from wardlake.workspace import materialize, scratch_path, scratch_scope

Query = Callable[[SparkSession, str], DataFrame]

# Fixed run timestamp, so that results can be compared across runs.
RUN_TIME = datetime(2024, 2, 2, tzinfo=UTC)


def keeps_only_its_result(query: Query) -> Query:
    """Decorate a query to materialize its result and then delete its scratch files. Intended for small results."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        result_path = scratch_path(spark, "result")
        with scratch_scope(spark):
            return materialize(query(spark, data_dir), result_path)

    return wrapper


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed observations table."""
    return load_table(spark, data_dir, "observations")


def stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed observations table as a stream."""
    return stream_parquet(spark, table_path(data_dir, "observations"))


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV uploads archived in ``csv_lines`` to a new landing directory and return its path."""
    landing_path = scratch_path(spark, "landing")
    restore_uploads(load_table(spark, data_dir, "csv_lines"), landing_path)
    return landing_path


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in ``bronze_lines`` to a new lake's bronze zone and return the lake root."""
    root = scratch_path(spark, "lake")
    restore_files(load_table(spark, data_dir, "bronze_lines"), f"{root}/bronze")
    return root


def land_bronze_by_day(
    spark: SparkSession, data_dir: str, bronze_path: str
) -> Iterator[tuple[str, str]]:
    """Land the ``bronze_lines`` files in ``bronze_path`` one day at a time, yielding each day and its write folder."""
    day_folder_expr = (
        "IF(contains(file_path, '/hour='), substring_index(file_path, '/hour=', 1), '')"
    )
    lines_df = derive(
        load_table(spark, data_dir, "bronze_lines"), day_folder=day_folder_expr
    )
    lines_df = derive(lines_df, write_folder="concat('write=', sha2(day_folder, 256))")
    staging_path = scratch_path(spark, "waiting")
    restore_files(
        derive(lines_df, file_path="concat(write_folder, '/', file_path)"), staging_path
    )
    for day_folder, write_folder in sorted(
        lines_df.select("day_folder", "write_folder").distinct().collect()
    ):
        HadoopFileSystem(spark, bronze_path).move(
            f"{staging_path}/{write_folder}", f"{bronze_path}/{write_folder}"
        )
        yield day_folder, write_folder


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary database name and drop the database on exit. Its tables are external, so their files remain."""
    database = f"wardlake_{uuid4().hex}"
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


@contextmanager
def observations_in_catalog(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Register the typed observations as a catalog table, yield its name and drop it on exit."""
    with scratch_database(spark) as database:
        catalog.create_database(spark, database, scratch_path(spark, "database"))
        table = catalog.table_name(database, "silver_observations")
        path = table_path(data_dir, "observations")
        spark.catalog.createTable(
            table, HadoopFileSystem(spark, path).qualified(path), "parquet"
        )
        yield table
