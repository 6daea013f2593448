"""Queries for building and maintaining the bronze, silver and gold zones."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import derive, null_safe_join
from wardlake.operators import bronze_audit, events, gold, silver
from wardlake.plans import compaction, lake, maintenance
from wardlake.plans.lake import LakePaths
from wardlake.queries.inputs import (
    RUN_TIME,
    keeps_only_its_result,
    create_lake_with_bronze,
    land_bronze_by_day,
    create_landing_folder,
    load_observations,
    scratch_database,
)
from wardlake.schema import GOLD_KEYS, OBSERVATION_COLUMNS, SILVER_COLUMNS
from wardlake.session import (
    default_settings,
    small_file_settings,
    create_local_dataframe,
)
from wardlake.sources.datasets import load_table, table_path
from wardlake.sources.partitioned import daily_table, silver_table
from wardlake.workspace import materialize, scratch_path, scratch_scope


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the raw JSON files, and return its known columns."""
    path = scratch_path(spark, "silver")
    with scratch_scope(spark):
        lake.build_silver(
            spark,
            LakePaths(create_lake_with_bronze(spark, data_dir)).bronze,
            path,
            RUN_TIME,
        )
    return silver.with_known_fields(silver_table(spark, path).read()).select(
        *SILVER_COLUMNS
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the observations, and return it."""
    path = scratch_path(spark, "gold")
    lake.build_gold(spark, table_path(data_dir, "observations"), path, RUN_TIME)
    gold_df = daily_table(spark, path).read()
    return gold_df.select(
        *GOLD_KEYS, *(name for name in gold_df.columns if name not in GOLD_KEYS)
    )


@keeps_only_its_result
def register_lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register all three zones, and return the row count per partition."""
    root = create_lake_with_bronze(spark, data_dir)
    with scratch_database(spark) as database:
        lake.rebuild_tables(spark, root, database, RUN_TIME)
        return materialize(lake.lake_inventory(spark, root, database))


@keeps_only_its_result
def evolve_catalog_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bronze catalog table as each day's files land, and list added columns and type changes."""
    root, history, pending_folders, total_rows = scratch_path(spark, "lake"), [], [], 0
    with scratch_database(spark) as database, default_settings(
        spark, small_file_settings(spark)
    ):
        for day_folder, write_folder in land_bronze_by_day(
            spark, data_dir, LakePaths(root).bronze
        ):
            pending_folders.append(write_folder)
            if changes := lake.update_bronze_table(spark, root, database, write_folder):
                inventory_df = lake.bronze_inventory(
                    spark, root, database, pending_folders
                )
                total_rows += inventory_df.selectExpr(
                    "coalesce(sum(row_count), 0)"
                ).first()[0]
                pending_folders = []
                history += [(day_folder, *change, total_rows) for change in changes]
    schema = "day_folder string, field_name string, previous_type string, column_type string, table_rows bigint"
    return create_local_dataframe(spark, history, schema)


@keeps_only_its_result
def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw JSON files, and return the published dashboard."""
    with scratch_database(spark) as database:
        return lake.refresh(
            spark, create_lake_with_bronze(spark, data_dir), database, RUN_TIME
        ).dashboard


@keeps_only_its_result
def uploads_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new lake from the uploaded CSV files, and return the published dashboard."""
    landing_path = create_landing_folder(spark, data_dir)
    root = scratch_path(spark, "lake")
    with scratch_database(spark) as database:
        return lake.load_uploads(
            spark, landing_path, root, database, now=RUN_TIME
        ).dashboard


@keeps_only_its_result
def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, and return the row count per stage."""
    paths = LakePaths(create_lake_with_bronze(spark, data_dir))
    row_counts = lake.build_silver(spark, paths.bronze, paths.silver, RUN_TIME)
    row_counts |= lake.build_gold(spark, paths.silver, paths.gold, RUN_TIME)
    return create_local_dataframe(
        spark, list(row_counts.items()), "stage string, row_count bigint"
    )


def discover_bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of the raw events, with the evidence for each field's type."""
    return events.infer_field_types(load_table(spark, data_dir, "bronze_lines"))


def _build_silver_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = events.parse_known_events(
        load_table(spark, data_dir, "bronze_lines"),
        [*silver.FIELDS_WITH_FALLBACK, "source_dataset", "csv_row_number"],
    )
    return silver.to_silver(silver.mark_absent_columns(events_df), RUN_TIME)


def silver_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's derived columns, cleaning each feed according to its own schema."""
    return _build_silver_per_feed(spark, data_dir).select(
        "source_dataset",
        "csv_row_number",
        "sim_patient_id",
        "event_timestamp",
        "event_date",
        "department",
        "abnormal_vitals_flag",
        "sepsis_risk_category",
    )


def gold_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and rates per feed, cleaning each feed according to its own schema."""
    return gold.daily_metrics(
        _build_silver_per_feed(spark, data_dir),
        averaged=(),
        keys=["source_dataset", *GOLD_KEYS],
    )


def daily_distinct_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts at the gold grain."""
    return gold.daily_distinct_counts(load_observations(spark, data_dir))


def quarantine_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines rejected from silver, and return the quarantine table."""
    return maintenance.quarantine_lines(
        load_table(spark, data_dir, "bronze_lines"), scratch_path(spark, "quarantine")
    )


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that lenient casts convert to null, per feed and column."""
    return bronze_audit.count_cast_failures(load_table(spark, data_dir, "bronze_lines"))


def bronze_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: the fields added to or removed from each feed."""
    return bronze_audit.detect_schema_changes(
        load_table(spark, data_dir, "bronze_lines")
    )


@keeps_only_its_result
def compact_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw JSON files, and return statistics for each hourly partition."""
    return compaction.compact_bronze(
        spark, LakePaths(create_lake_with_bronze(spark, data_dir)).bronze
    )


def dedupe_retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried batches into silver, and return each row's first delivery with its copy count."""
    silver_df = maintenance.store_first_deliveries(
        load_observations(spark, data_dir), scratch_path(spark, "silver")
    )
    return silver_df.select(*OBSERVATION_COLUMNS, "copies")


def merge_silver_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new delivery into silver, and return every row with its ``merge_action``."""
    path = scratch_path(spark, "silver")
    maintenance.store_latest_versions(load_observations(spark, data_dir), path)
    changes_df = maintenance.merge_delivery(
        load_table(spark, data_dir, "new_observations"), path
    )
    actions_df = changes_df.select("sim_patient_id", "merge_action")
    merged_df = (
        silver_table(spark, path).read().join(actions_df, "sim_patient_id", "left")
    )
    return merged_df.fillna({"merge_action": "kept"}).select(
        *OBSERVATION_COLUMNS, "merge_action"
    )


@keeps_only_its_result
def refresh_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh gold with the new delivery, and return it with the rebuilt dates flagged."""
    paths = LakePaths(scratch_path(spark, "lake"))
    maintenance.store_observations(load_observations(spark, data_dir), paths.silver)
    lake.build_gold(spark, paths.silver, paths.gold, RUN_TIME)
    dates_df = maintenance.absorb_delivery(
        load_table(spark, data_dir, "new_observations"), paths.silver, paths.gold
    )
    gold_df = daily_table(spark, paths.gold).read().select(*gold.CORE_COLUMNS)
    return null_safe_join(
        gold_df, derive(dates_df, rebuilt="true"), ["event_date"], "left"
    ).fillna({"rebuilt": False})
