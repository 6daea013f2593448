"""Scheduled refresh job: build silver and gold from bronze, register catalog tables and publish the dashboard."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.json_values import is_blank
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import resolve_run_time
from wardlake.operators.bronze_audit import profile_populated_columns
from wardlake.operators.dashboard import dashboard_metrics
from wardlake.operators.events import EventSchema, map_extra_columns
from wardlake.operators.gold import to_gold
from wardlake.operators.silver import to_silver
from wardlake.plans.ingest import ingest_uploads
from wardlake.schema import DASHBOARD_KEYS, DEFAULT_BATCH_SIZE, SILVER_COLUMNS
from wardlake.session import run_concurrently, default_settings, small_file_settings
from wardlake.sources import catalog
from wardlake.sources.bronze import BronzeZone, hour_folder, read_raw_lines
from wardlake.sources.exports import publish_csv
from wardlake.sources.partitioned import (
    DATE_PARTITIONING,
    DATE_DEPARTMENT_PARTITIONING,
    daily_table,
    silver_table,
)
from wardlake.workspace import materialize

logger = logging.getLogger(__name__)

BRONZE_TABLE = "bronze_events"
SILVER_TABLE = "silver_observations"
GOLD_TABLE = "gold_daily_metrics"


@dataclass(frozen=True)
class LakePaths:
    """Storage paths under a lake's root directory."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def database(self) -> str:
        return f"{self.root}/database"

    @property
    def ingest_state(self) -> str:
        return f"{self.root}/ingest_state"

    @property
    def dashboard(self) -> str:
        return f"{self.root}/exports/dashboard.csv"


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: row counts per stage and the published dashboard."""

    row_counts: dict[str, int]
    dashboard: DataFrame


class ColumnChange(NamedTuple):
    """An added column or type change in the bronze table. ``previous_type`` is None for added columns."""

    field_name: str
    previous_type: str | None
    column_type: str


def build_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    now: datetime | None = None,
    zone: BronzeZone | None = None,
) -> dict[str, int]:
    """Overwrite silver with the cleaned events from all bronze files and return both row counts.

    Pass ``zone`` to reuse an existing file listing of ``bronze``.
    """
    zone = zone or BronzeZone(spark, bronze)
    with default_settings(spark, small_file_settings(spark)):
        cleaned_df = to_silver(
            zone.schema.packed_events(zone.lines), resolve_run_time(now)
        )
        silver_count = silver_table(spark, silver).overwrite(
            cleaned_df, zone.schema.unpack
        )
    logger.info(
        "Silver keeps %d of %d bronze rows", silver_count, zone.schema.line_count
    )
    return {"bronze": zone.schema.line_count, "silver": silver_count}


def build_gold(
    spark: SparkSession, silver: str, gold: str, now: datetime | None = None
) -> dict[str, int]:
    """Overwrite gold with daily metrics from silver (partitioned or not) and return both row counts."""
    table = daily_table(spark, gold)
    gold_count = table.overwrite(
        to_gold(silver_table(spark, silver).read(), resolve_run_time(now))
    )
    (silver_count,) = table.read().selectExpr("coalesce(sum(total_records), 0)").first()
    logger.info("Gold has %d rows for %d silver rows", gold_count, silver_count)
    return {"silver": silver_count, "gold": gold_count}


def register_lake(
    spark: SparkSession, root: str, database: str, zone: BronzeZone | None = None
) -> None:
    """Create or update the database and its bronze, silver and gold tables from the files."""
    paths = LakePaths(root)
    zone = zone or BronzeZone(spark, paths.bronze)
    catalog.create_database(spark, database, paths.database)
    bronze, silver, gold = (
        catalog.table_name(database, name)
        for name in (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE)
    )
    if (
        missing := catalog.bronze_field_types(spark, bronze).keys()
        - zone.schema.merged_types.keys()
    ):
        logger.warning(
            "Fields of %s are no longer in its files and are kept: %s",
            bronze,
            ", ".join(sorted(missing)),
        )
    registrations = [
        lambda: catalog.register_bronze_table(bronze, zone, zone.schema.merged_types),
        lambda: catalog.register_parquet_table(
            silver, silver_table(spark, paths.silver)
        ),
        lambda: catalog.register_parquet_table(gold, daily_table(spark, paths.gold)),
    ]
    with default_settings(spark, small_file_settings(spark)):
        run_concurrently(spark, registrations)


def update_bronze_table(
    spark: SparkSession, root: str, database: str, landed: str
) -> list[ColumnChange]:
    """Update the bronze catalog table with newly landed files and return the schema changes.

    Only the files in ``landed``, a directory relative to bronze, are read and added. Types are changed
    in place, and columns and partitions are never dropped. The update is idempotent.
    """
    paths = LakePaths(root)
    table = catalog.table_name(database, BRONZE_TABLE)
    catalog.create_database(spark, database, paths.database)
    zone = BronzeZone(spark, paths.bronze, only=[landed])

    def get_catalog_types() -> dict[str, str]:
        return {
            field: dtype or "string"
            for field, dtype in catalog.bronze_field_types(spark, table).items()
        }

    previous_types = get_catalog_types()
    with default_settings(spark, small_file_settings(spark)):
        catalog.register_bronze_table(
            table, zone, EventSchema.discover(read_raw_lines(zone.files)).merged_types
        )
    changes = [
        ColumnChange(field, previous_types.get(field), dtype)
        for field, dtype in get_catalog_types().items()
    ]
    changes = [
        change for change in changes if change.previous_type != change.column_type
    ]
    for change in changes:
        logger.info(
            "Column %r of %s was %s and is now %s",
            change.field_name,
            table,
            *change[1:],
        )
    return changes


def bronze_inventory(
    spark: SparkSession, root: str, database: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` per ``hour_folder`` for the bronze partitions registered in the catalog.

    Lines are counted as text because the JSON reader would expand a top-level array into multiple rows.
    To maintain a running total, pass the directories that have not been counted yet as ``folders``.
    """
    zone = BronzeZone(spark, LakePaths(root).bronze, only=folders)
    partitions_df = catalog.bronze_folders(
        spark, catalog.table_name(database, BRONZE_TABLE)
    )
    registered_files_df = zone.folders().join(partitions_df, "folder")
    counts_df = aggregate(
        read_raw_lines(zone.files).where(f"NOT {is_blank('raw_line')}"),
        ["file_path"],
        lines="count(*)",
    )
    matched_df = counts_df.join(registered_files_df, "file_path", "left_semi")
    return aggregate(
        matched_df,
        aliased_columns(hour_folder=hour_folder("file_path")),
        row_count="sum(lines)",
    )


def lake_inventory(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Return the row count of every registered bronze, silver and gold partition."""
    inventory_df = derive(bronze_inventory(spark, root, database), lake_zone="'bronze'")
    for zone, table, keys in (
        ("silver", SILVER_TABLE, DATE_DEPARTMENT_PARTITIONING),
        ("gold", GOLD_TABLE, DATE_PARTITIONING),
    ):
        counts_df = aggregate(
            catalog.read_table(spark, database, table), list(keys), row_count="count(*)"
        )
        inventory_df = inventory_df.unionByName(
            derive(counts_df, lake_zone=f"'{zone}'"), allowMissingColumns=True
        )
    return inventory_df.select(
        "lake_zone", "hour_folder", *DATE_DEPARTMENT_PARTITIONING, "row_count"
    )


def extra_field_report(spark: SparkSession, database: str) -> DataFrame:
    """Count the silver rows, feeds and dates in which each passthrough source field is populated."""
    column_mapping = map_extra_columns(
        catalog.bronze_field_types(spark, catalog.table_name(database, BRONZE_TABLE))
    )
    passthrough_cols = {
        field: column
        for field, column in column_mapping.items()
        if field not in SILVER_COLUMNS
    }
    return materialize(
        profile_populated_columns(
            catalog.read_table(spark, database, SILVER_TABLE), passthrough_cols
        )
    )


def publish_dashboard(spark: SparkSession, gold_table: str, path: str) -> DataFrame:
    """Publish the dashboard CSV from the catalog table ``gold_table``, and return its rows."""
    dashboard_df = materialize(dashboard_metrics(spark.table(gold_table)))
    publish_csv(dashboard_df, path, DASHBOARD_KEYS)
    return dashboard_df


def rebuild_tables(
    spark: SparkSession, root: str, database: str, now: datetime | None = None
) -> dict[str, int]:
    """Rebuild silver and gold from a single bronze file listing, register all three, and return their row counts."""
    paths = LakePaths(root)
    now = resolve_run_time(now)
    zone = BronzeZone(spark, paths.bronze)
    row_counts = build_silver(spark, paths.bronze, paths.silver, now, zone)
    row_counts |= build_gold(spark, paths.silver, paths.gold, now)
    register_lake(spark, root, database, zone)
    return row_counts


def refresh(
    spark: SparkSession, root: str, database: str, now: datetime | None = None
) -> RefreshResult:
    """Run a full, idempotent refresh of the lake at ``root``."""
    row_counts = rebuild_tables(spark, root, database, now)
    return RefreshResult(
        row_counts,
        publish_dashboard(
            spark, catalog.table_name(database, GOLD_TABLE), LakePaths(root).dashboard
        ),
    )


def load_uploads(
    spark: SparkSession,
    source: str,
    root: str,
    database: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime | None = None,
) -> RefreshResult:
    """Ingest new rows from ``source``, then `refresh` the lake.

    A column missing from some files is null in their rows. A column missing from all files gets its fallback value.
    """
    paths = LakePaths(root)
    now = resolve_run_time(now)
    ingest_uploads(spark, source, paths.bronze, paths.ingest_state, batch_size, now)
    return refresh(spark, root, database, now)
