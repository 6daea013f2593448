"""Deduplication and version selection for source rows that are delivered more than once.

Rows are selected with an aggregate that keeps one whole row per key both before and after the
shuffle, so heavily duplicated rows do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, identifier, aliased_columns
from wardlake.schema import DELIVERY_KEYS


def _non_key_struct_sql(columns: Sequence[str], keys: Sequence[str]) -> str:
    return (
        f"struct({', '.join(identifier(name) for name in columns if name not in keys)})"
    )


def get_latest_versions(
    observations: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the most recently ingested row per ``sim_patient_id``, keeping ``columns`` (all by default)."""
    row_struct = _non_key_struct_sql(
        columns or observations.columns, ["sim_patient_id"]
    )
    latest_versions = aggregate(
        observations,
        ["sim_patient_id"],
        version=f"max_by({row_struct}, ingestion_time)",
    )
    return latest_versions.select("sim_patient_id", "version.*")


def deduplicate_deliveries(observations: DataFrame) -> DataFrame:
    """Keep the first delivery per feed, cycle and source row, with the delivery count in ``copies``."""
    columns = [name for name in observations.columns if name != "copies"]
    first_delivery_expr = f"min_by({_non_key_struct_sql(columns, DELIVERY_KEYS)}, struct(ingestion_time, sim_patient_id))"
    deduplicated = aggregate(
        observations, DELIVERY_KEYS, delivery=first_delivery_expr, copies="count(*)"
    )
    return deduplicated.select(*DELIVERY_KEYS, "delivery.*", "copies").select(
        *map(identifier, columns), "copies"
    )


def find_upserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the versions in ``source`` to upsert into ``target``, with ``merge_action`` set to inserted or updated.

    The semi join lets a small source filter the target table during the scan, without shuffling the target.
    """
    matched = target.join(
        source.select("sim_patient_id").distinct(), "sim_patient_id", "left_semi"
    )
    stored_times = aggregate(
        matched, ["sim_patient_id"], _stored_time="max(ingestion_time)"
    )
    joined = get_latest_versions(source).join(stored_times, "sim_patient_id", "left")
    return joined.where("_stored_time IS NULL OR ingestion_time > _stored_time").select(
        *map(identifier, source.columns),
        *aliased_columns(
            merge_action="IF(_stored_time IS NULL, 'inserted', 'updated')"
        ),
    )
