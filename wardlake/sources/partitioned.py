"""Partitioned Parquet tables with restart-safe overwrite, append and upsert.

Tables use Hive-style ``key=value`` directories that any Parquet reader supports. Only one writer at
a time is supported, and a concurrent reader may see a partially applied update.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from wardlake.files import (
    HadoopFileSystem,
    validate_folder_name,
    parent_folder,
    relative_file_path,
)
from wardlake.functions.sql import derive, null_safe_join, literals, aliased_columns
from wardlake.session import MANY_FILES_SETTINGS, default_settings
from wardlake.workspace import materialize

DATE_PARTITIONING = {"event_date": DateType()}
DATE_DEPARTMENT_PARTITIONING = {**DATE_PARTITIONING, "department": StringType()}

# Spark's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_EXACT_VALUE_PREFIX = "_exact_"
# Escaping can triple a value's length, and directory names are limited to 255 bytes.
_MAX_FOLDER_TEXT_BYTES = 72


def encode_partition_value(text: str) -> str:
    """Return SQL that encodes ``text`` as a safe partition value.

    The value is hashed if it is empty, is too long, contains a control character or would be read as null.
    """
    is_safe = (
        f"octet_length({text}) BETWEEN 1 AND {_MAX_FOLDER_TEXT_BYTES}"
        rf" AND {text} <> '{NULL_PARTITION}' AND {text} NOT RLIKE r'\p{{Cntrl}}'"
    )
    return f"IF({is_safe}, {text}, concat('~', sha2({text}, 256)))"


def restore_partition_values(
    rows: DataFrame, partition_by: Collection[str] = DATE_DEPARTMENT_PARTITIONING
) -> DataFrame:
    """Reverse `encode_partition_value` on rows from a `PartitionedTable`, regardless of how they were read."""
    exact_cols = {
        name: f"{_EXACT_VALUE_PREFIX}{name}"
        for name in partition_by
        if f"{_EXACT_VALUE_PREFIX}{name}" in rows.columns
    }
    restored_df = derive(
        rows,
        **{
            name: f"coalesce({exact_col}, {name})"
            for name, exact_col in exact_cols.items()
        },
    )
    return restored_df.drop(*exact_cols.values())


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Collection[str],
    file_format: str = "parquet",
    keep_other_partitions: bool = False,
    rebalance: bool = True,
    expand: Callable[[DataFrame], DataFrame] | None = None,
    compression: str | None = None,
) -> int:
    """Overwrite ``path``, or only the partitions present in ``rows``, and return the row count.

    Rebalancing writes one file per small partition and splits large partitions across tasks. Pass a
    projection that greatly increases row size as ``expand`` to apply it after the shuffle and sort.
    """
    if rebalance:
        rows = rows.hint("rebalance", *partition_by)
    write_metrics = Observation()
    # Observe before sorting; otherwise the writer can't detect the ordering and sorts again.
    rows = rows.observe(write_metrics, *aliased_columns(rows="count(*)"))
    if expand:
        rows = expand(rows.sortWithinPartitions(*partition_by))
    with default_settings(rows.sparkSession, MANY_FILES_SETTINGS):
        rows.write.save(
            path,
            format=file_format,
            mode="overwrite",
            partitionBy=list(partition_by),
            partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
            **({"compression": compression} if compression else {}),
        )
    return write_metrics.get["rows"]


class PartitionedTable:
    """A Parquet table at ``path``, where ``partition_by`` maps partition columns to their types.

    The schema is stored alongside the data so that empty tables are readable and columns present only
    in newer files are not missed. Strings that are unsafe as directory names are encoded with
    `encode_partition_value`. The original value is stored in a separate column and restored by `read`.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Mapping[str, DataType]
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = dict(partition_by)
        self._texts = [
            name
            for name, data_type in partition_by.items()
            if data_type == StringType()
        ]
        self._files = HadoopFileSystem(spark, path)
        self._schema_file = f"{path}/_schema.json"
        self._update_file = f"{path}/_updates/last.json"

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._schema() is not None

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions``, as returned by `partitions_of`."""
        return restore_partition_values(self._scan(partitions), self.partition_by)

    def partitions_of(self, *dfs: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``dfs``."""
        names_df = reduce(
            DataFrame.union, (df.selectExpr(self._partition_name()) for df in dfs)
        )
        return [name for (name,) in names_df.distinct().collect()]

    def is_in(self, partitions: Sequence[str]) -> str:
        """Return a SQL predicate matching ``partitions``. It uses only partition columns, enabling partition pruning."""
        return (
            f"{self._partition_name()} IN ({literals(partitions)})"
            if partitions
            else "false"
        )

    def add_columns(self, schema: StructType) -> None:
        """Merge new columns from ``schema`` into the table schema, creating it if needed. Type changes are rejected."""
        existing_fields = {field.name: field for field in self._schema() or []}
        for field in schema:
            stored_type = existing_fields.get(field.name, field).dataType.simpleString()
            incoming_type = field.dataType.simpleString()
            if stored_type != incoming_type:
                raise TypeError(
                    f"Column {field.name} of {self.path} is {stored_type}, not {incoming_type}"
                )
        if new_fields := [
            field for field in schema if field.name not in existing_fields
        ]:
            self._files.write_text(
                self._schema_file,
                StructType([*existing_fields.values(), *new_fields]).json(),
            )

    def overwrite(
        self, rows: DataFrame, expand: Callable[[DataFrame], DataFrame] | None = None
    ) -> int:
        """Overwrite the whole table, removing stale partitions, and return the row count.

        ``expand`` is passed to `write_partitioned` and must preserve any columns it doesn't recognize.
        """
        rows = self._stored_form(rows)
        row_count = write_partitioned(rows, self.path, self.partition_by, expand=expand)
        self._files.write_text(
            self._schema_file, (expand(rows) if expand else rows).schema.json()
        )
        return row_count

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. ``rows`` must not be read from this table."""
        write_partitioned(
            self._admit(rows), self.path, self.partition_by, keep_other_partitions=True
        )

    def append_once(self, rows: DataFrame, delivery_id: str) -> None:
        """Append ``rows``, using ``delivery_id`` as the idempotency key.

        Files are written to a staging directory and then moved into their partitions. The directory is
        retained as a record of the delivery, so a retry only moves files left by an interrupted run.
        """
        staging_dir = f"{self.path}/_deliveries/{validate_folder_name(delivery_id)}"
        if not self._files.exists(f"{staging_dir}/_complete"):
            write_partitioned(self._admit(rows), staging_dir, self.partition_by)
            self._files.write_text(f"{staging_dir}/_complete", "")
        self._files.move_all(staging_dir, self.path)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], rows_can_move: bool = False
    ) -> None:
        """Replace rows that match ``changes_df`` on ``keys`` and insert the unmatched changes. Idempotent.

        Set ``rows_can_move`` unless the keys determine a row's partition. Existing keys are then
        scanned to find the partitions that currently hold the matched rows.
        """
        self.finish_update()
        if not self.exists():
            self.overwrite(changes_df)
            return
        changes_df = materialize(changes_df)
        replaced_df = (
            null_safe_join(self.read(), changes_df.select(*keys), keys, "left_semi")
            if rows_can_move
            else changes_df
        )
        self.update(
            changes_df,
            changes_df.select(*keys),
            self.partitions_of(changes_df, replaced_df),
        )

    def update(
        self,
        inserts_df: DataFrame,
        delete_keys_df: DataFrame,
        partitions: Sequence[str],
        update_id: str | None = None,
    ) -> None:
        """Rewrite ``partitions``, deleting rows that match ``delete_keys_df`` and inserting ``inserts_df``.

        ``partitions`` must include every partition in ``inserts_df``. The new contents are journaled before
        any partition is modified, so `finish_update` can complete the update if the job is interrupted.
        """
        inserts_df = self._admit(inserts_df)
        retained_df = self._stored_form(
            null_safe_join(
                self.read(partitions),
                delete_keys_df,
                delete_keys_df.columns,
                "left_anti",
            )
        )
        journal = self._files.new_folder(f"{self.path}/_updates", "journal")
        retained_df.unionByName(inserts_df, allowMissingColumns=True).write.parquet(
            journal.path, mode="append"
        )

        emptied_partitions = set(partitions) - set(
            self.partitions_of(self._read_journal(journal.path))
        )
        manifest = {
            "id": update_id,
            "journal": journal.path,
            "emptied": self._folders(sorted(emptied_partitions)),
        }
        self._files.write_text(self._update_file, json.dumps(manifest))
        self.finish_update()
        journal.remove()

    def finish_update(self) -> str | None:
        """Replay the journal of an incomplete `update`, if any, and return the last update's ID."""
        manifest = json.loads(self._files.read_text(self._update_file) or "{}")
        if "journal" in manifest:
            journal_df = self._read_journal(manifest["journal"])
            write_partitioned(
                journal_df, self.path, self.partition_by, keep_other_partitions=True
            )
            for folder in manifest["emptied"]:
                journal_df.drop(*self.partition_by).limit(0).write.parquet(
                    f"{self.path}/{folder}", mode="overwrite"
                )
            self._files.write_text(
                self._update_file, json.dumps({"id": manifest["id"]})
            )
        return manifest.get("id")

    def _read_journal(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(path)

    def _folders(self, partitions: Sequence[str]) -> list[str]:
        if not partitions:
            return []
        folders_df = self._scan(partitions).selectExpr(
            parent_folder(relative_file_path(self.spark, self.path))
        )
        return [folder for (folder,) in folders_df.distinct().collect()]

    def _schema(self) -> StructType | None:
        """Return the stored schema, or infer it from the files if another tool wrote them."""
        if schema_json := self._files.read_text(self._schema_file):
            return StructType.fromJson(json.loads(schema_json))
        if (
            not self._files.exists(self.path)
            or (inferred_schema := merged_parquet_schema(self.spark, self.path)) is None
        ):
            return None
        # Spark infers partition types from directory names and would parse ward "007" as a number.
        return StructType(
            [
                StructField(f.name, self.partition_by.get(f.name, f.dataType))
                for f in inferred_schema
            ]
        )

    def _scan(self, partitions: Sequence[str] | None) -> DataFrame:
        if (schema := self._schema()) is None:
            raise FileNotFoundError(f"No table at {self.path}")
        df = self.spark.read.schema(schema).parquet(self.path)
        return df if partitions is None else df.where(self.is_in(partitions))

    def _partition_name(self) -> str:
        value_exprs = (
            f"{encode_partition_value(name)} AS {name}" if name in self._texts else name
            for name in self.partition_by
        )
        return f"to_json(struct({', '.join(value_exprs)}))"

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        exact_exprs = {
            f"{_EXACT_VALUE_PREFIX}{name}": f"nullif({name}, {encode_partition_value(name)})"
            for name in self._texts
        }
        return derive(
            rows,
            **exact_exprs,
            **{name: encode_partition_value(name) for name in self._texts},
        )

    def _admit(self, rows: DataFrame) -> DataFrame:
        rows = self._stored_form(rows)
        self.add_columns(rows.schema)
        return rows


def merged_parquet_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the merged schema of all Parquet files under ``path``, or None if there are none."""
    try:
        return spark.read.parquet(path, mergeSchema=True).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of cleaned observations, partitioned by event date and department."""
    return PartitionedTable(spark, path, DATE_DEPARTMENT_PARTITIONING)


def daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table partitioned by event date, such as the gold metrics table."""
    return PartitionedTable(spark, path, DATE_PARTITIONING)
