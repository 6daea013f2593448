"""Maintenance jobs that clean and update an existing lake without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.functions.json_values import EXACT_JSON_OPTIONS
from wardlake.functions.times import resolve_run_time
from wardlake.operators.bronze_audit import find_rejected_lines
from wardlake.operators.gold import to_gold
from wardlake.operators.silver import add_missing_derived_columns
from wardlake.operators.sketches import build_daily_sketches
from wardlake.operators.versions import (
    deduplicate_deliveries,
    get_latest_versions,
    find_upserts,
)
from wardlake.sources.partitioned import daily_table, silver_table
from wardlake.workspace import materialize


def quarantine_lines(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with the raw lines rejected from silver, and return it."""
    rejected_df = find_rejected_lines(lines_df)
    rejected_df.hint("rebalance").write.parquet(quarantine_path, mode="overwrite")
    return lines_df.sparkSession.read.schema(rejected_df.schema).parquet(
        quarantine_path
    )


def store_observations(observations: DataFrame, silver: str) -> DataFrame:
    """Overwrite ``silver`` with typed observations, adding any missing derived columns, and return it."""
    table = silver_table(observations.sparkSession, silver)
    if table.exists() and not set(table.read().inputFiles()).isdisjoint(
        observations.inputFiles()
    ):
        raise ValueError(
            f"{silver} would be replaced while it is being read; write to another path"
        )
    table.overwrite(add_missing_derived_columns(observations))
    return table.read()


def store_first_deliveries(observations: DataFrame, silver: str) -> DataFrame:
    """Deduplicate retried batches in ``observations``, write the result as a new silver table, and return it."""
    return store_observations(deduplicate_deliveries(observations), silver)


def store_latest_versions(observations: DataFrame, silver: str) -> DataFrame:
    """Write the latest version of each source row as a new silver table, ready for `merge_delivery`."""
    return store_observations(get_latest_versions(observations), silver)


def merge_delivery(delivery: DataFrame, silver: str) -> DataFrame:
    """Upsert a delivery into a silver table of latest versions, rewriting only the affected partitions.

    Returns the rows that were inserted or updated, with their ``merge_action``.
    """
    table = silver_table(delivery.sparkSession, silver)
    table.finish_update()
    changes_df = materialize(find_upserts(table.read(), delivery))
    table.upsert(
        add_missing_derived_columns(changes_df.drop("merge_action")),
        ["sim_patient_id"],
        rows_can_move=True,
    )
    return changes_df


def absorb_delivery(
    delivery: DataFrame,
    silver: str,
    gold: str,
    delivery_id: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Append a delivery to silver, rebuild only the affected gold partitions, and return their dates.

    The append is idempotent. Deliveries are identified by ``delivery_id``, or by a content
    checksum if no ID is given.
    """
    spark = delivery.sparkSession
    observations_table = silver_table(spark, silver)
    metrics_table = daily_table(spark, gold)
    enriched_df = add_missing_derived_columns(delivery)
    observations_table.append_once(
        enriched_df, delivery_id or _compute_checksum(delivery)
    )

    dates_df = materialize(enriched_df.select("event_date").distinct())
    affected_df = observations_table.read().where(
        metrics_table.is_in(metrics_table.partitions_of(dates_df))
    )
    metrics_table.overwrite_partitions(to_gold(affected_df, resolve_run_time(now)))
    return dates_df


def _compute_checksum(df: DataFrame) -> str:
    """Return a checksum that is independent of row order.

    Rows are hashed as JSON to distinguish those that differ only in which column is null.
    """
    row_hash = (
        f"cast(xxhash64(to_json(struct(*), {EXACT_JSON_OPTIONS})) AS DECIMAL(28))"
    )
    count, checksum = df.selectExpr("count(*)", f"coalesce(sum({row_hash}), 0)").first()
    return f"{count}-{int(checksum) % 2**64:016x}"


def store_daily_sketches(silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the table of daily distinct-count sketches, and return it."""
    table = daily_table(silver.sparkSession, path)
    table.overwrite(build_daily_sketches(silver))
    return table.read()
