"""Catalog table registration. Tables are external and updated in place, so these operations cannot lose data."""

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wardlake.files import HadoopFileSystem, list_data_folders, percent_decode
from wardlake.functions.sql import (
    derive,
    distinct_names,
    identifier,
    literal,
    aliased_columns,
)
from wardlake.operators.events import merge_types
from wardlake.sources.bronze import HOUR_PARTS, BronzeZone
from wardlake.sources.partitioned import (
    NULL_PARTITION,
    PartitionedTable,
    merged_parquet_schema,
    restore_partition_values,
)
from wardlake.task_files import filter_non_empty_folders

logger = logging.getLogger(__name__)

# Prefix the partition columns to avoid collisions with event fields such as ``year`` or ``hour``.
BRONZE_PARTITIONS = tuple(f"write_{name}" for name in (*HOUR_PARTS, "folder"))

_COLUMN_TYPES = {"boolean": BooleanType(), "long": LongType(), "double": DoubleType()}
_PARTITIONS_PER_STATEMENT = 1000

Partition = Mapping[str, str | None]


def table_name(database: str, name: str) -> str:
    """Return the qualified table name."""
    return f"{identifier(database)}.{identifier(name)}"


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a catalog table and restore its partition values."""
    return restore_partition_values(spark.table(table_name(database, name)))


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    location = HadoopFileSystem(spark, location).qualified(location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {literal(location)}"
    )


def register_parquet_table(table: str, dataset: PartitionedTable) -> None:
    """Create or update a catalog table with the merged Parquet schema and partitions of ``dataset``."""
    spark = dataset.spark
    schema = merged_parquet_schema(spark, dataset.path) or dataset.read().schema
    columns = [
        StructField(field.name, field.dataType)
        for field in schema
        if field.name not in dataset.partition_by
    ]
    _define_table(spark, table, "parquet", dataset.path, columns, dataset.partition_by)
    registered_df = spark.sql(f"SHOW PARTITIONS {table}").toDF("folder")
    _add_partitions(
        table,
        dataset.path,
        list_data_folders(spark, dataset.path),
        registered_df,
        _parse_partition_values,
    )


def register_bronze_table(
    table: str, zone: BronzeZone, inferred_types: Mapping[str, str | None]
) -> None:
    """Create or update a JSON table with one partition per data folder and one column per field.

    ``inferred_types`` is merged with the table's existing types, so it only needs to cover the newest
    files. Several writes can have folders for the same hour at different depths, which Spark's partition
    discovery rejects, so each partition is added with an explicit location. If the zone listing is
    partial, executor tasks check whether the table's other partitions still contain files.
    """
    spark = zone.spark
    column_names = {
        column.metadata["field"]: column.name
        for column in _get_field_columns(spark, table)
    }
    column_names |= distinct_names(
        [key for key in inferred_types if key not in column_names],
        [*BRONZE_PARTITIONS, *column_names.values()],
    )
    existing_types = bronze_field_types(spark, table)
    columns = [
        _build_struct_field(
            key, name, merge_types(existing_types.get(key), inferred_types.get(key))
        )
        for key, name in column_names.items()
    ]
    if renamed := [
        key
        for key in inferred_types
        if key not in existing_types and column_names[key] != key
    ]:
        logger.warning(
            "Spark can't read these fields of %s apart from others; silver has them: %s",
            table,
            renamed,
        )

    # A table needs at least one non-partition column, even before any events arrive.
    columns = columns or [StructField("sim_patient_id", StringType())]
    _define_table(
        spark,
        table,
        "json",
        zone.path,
        columns,
        dict.fromkeys(BRONZE_PARTITIONS, StringType()),
    )
    folders_df = zone.folders().select("folder")
    registered_df = bronze_folders(spark, table)
    if zone.is_partial:
        folders_df = folders_df.union(
            filter_non_empty_folders(
                registered_df, HadoopFileSystem(spark, zone.path).qualified(zone.path)
            )
        )
    _add_partitions(
        table, zone.path, folders_df.distinct(), registered_df, _parse_bronze_partition
    )


def bronze_field_types(spark: SparkSession, table: str) -> dict[str, str | None]:
    """Return each field's type in a bronze table, if it exists. Fields that have only been null map to None."""
    return {
        column.metadata["field"]: (
            column.dataType.typeName() if column.metadata["has_values"] else None
        )
        for column in _get_field_columns(spark, table)
    }


def bronze_folders(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``folder`` of each partition registered for a bronze table."""
    folder_expr = (
        f"replace(substring_index(partition, '=', -1), '{NULL_PARTITION}', '')"
    )
    return spark.sql(f"SHOW PARTITIONS {table}").select(
        *aliased_columns(folder=percent_decode(folder_expr))
    )


def _build_struct_field(key: str, name: str, data_type: str | None) -> StructField:
    return StructField(
        name,
        _COLUMN_TYPES.get(data_type, StringType()),
        metadata={"field": key, "has_values": bool(data_type)},
    )


def _get_field_columns(spark: SparkSession, table: str) -> list[StructField]:
    columns = spark.table(table).schema if spark.catalog.tableExists(table) else []
    return [column for column in columns if "field" in column.metadata]


def _parse_partition_values(folder: str) -> Partition:
    pairs = (segment.split("=", 1) for segment in folder.split("/") if "=" in segment)
    return {
        name: None if value in ("", NULL_PARTITION) else unquote(value)
        for name, value in pairs
    }


def _parse_bronze_partition(folder: str) -> Partition:
    values = [*map(_parse_partition_values(folder).get, HOUR_PARTS), folder or None]
    return dict(zip(BRONZE_PARTITIONS, values, strict=True))


def _define_table(
    spark: SparkSession,
    table: str,
    file_format: str,
    path: str,
    columns: Sequence[StructField],
    partition_by: Mapping[str, DataType],
) -> None:
    """Create the table, or evolve its schema by adding columns and updating types. Columns are never dropped."""
    if not spark.catalog.tableExists(table):
        schema_ddl = StructType(
            [*columns, *(StructField(*column) for column in partition_by.items())]
        ).toDDL()
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING {file_format} "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {literal(HadoopFileSystem(spark, path).qualified(path))}"
        )
    existing_columns = {
        column.name.lower(): column
        for column in spark.table(table).schema
        if column.name not in partition_by
    }
    incoming_columns = {column.name.lower(): column for column in columns}
    if missing_columns := [
        column.name
        for name, column in existing_columns.items()
        if name not in incoming_columns
    ]:
        logger.warning(
            "Columns of %s are no longer in its files and are kept: %s",
            table,
            ", ".join(missing_columns),
        )
    if existing_columns | incoming_columns != existing_columns:
        # ALTER COLUMN cannot change types in a file-based table, so use the underlying session catalog.
        jvm_session = spark._jsparkSession
        schema = jvm_session.parseDataType(
            StructType(list((existing_columns | incoming_columns).values())).json()
        )
        session_state = jvm_session.sessionState()
        session_state.catalog().alterTableDataSchema(
            session_state.sqlParser().parseTableIdentifier(table), schema
        )


def _add_partitions(
    table: str,
    path: str,
    folders_df: DataFrame,
    registered_df: DataFrame,
    parse_partition: Callable[[str], Partition],
) -> None:
    """Register new folders as partitions and warn about partitions with no files. Only the diff is collected."""
    spark = folders_df.sparkSession
    root = HadoopFileSystem(spark, path).qualified(path)

    def build_partition_clause(folder: str) -> str:
        values = (
            f"{name} = {literal(value) if value else 'NULL'}"
            for name, value in parse_partition(folder).items()
        )
        return f"PARTITION ({', '.join(values)}) LOCATION {literal(f'{root}/{folder}')}"

    joined_df = derive(folders_df, is_stored="true").join(
        derive(registered_df, is_known="true"), "folder", "full"
    )
    differences = joined_df.where(
        "is_stored IS NULL OR is_known IS NULL"
    ).toLocalIterator()
    for batch in batched(differences, _PARTITIONS_PER_STATEMENT):
        for stale_row in (row for row in batch if row.is_known):
            logger.warning(
                "Partition %s of %s has no files any more and is kept",
                parse_partition(stale_row.folder),
                table,
            )
        if clauses := [
            build_partition_clause(row.folder) for row in batch if row.is_stored
        ]:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")
    spark.catalog.refreshTable(table)
