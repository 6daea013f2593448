"""Tables maintained incrementally by streaming aggregations.

Partial aggregation before the shuffle reduces a hot key, such as a busy department or a shared patient
ID, to one row per task. Each micro-batch emits the full new value of every changed group, which makes
the upsert idempotent. Only the date partitions containing those groups are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.clinical import (
    has_abnormal_vitals,
    has_nurse_alert,
    is_high_risk,
)
from wardlake.functions.numbers import finite
from wardlake.functions.sql import aggregate, derive
from wardlake.functions.times import utc_date
from wardlake.operators.gold import daily_metrics
from wardlake.operators.silver import add_missing_derived_columns
from wardlake.schema import GOLD_KEYS
from wardlake.sources.partitioned import daily_table
from wardlake.streaming.runner import BatchId, for_each_batch


def department_windows(
    observations: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
) -> DataFrame:
    """Compute record counts, warning counts and mean heart rate per department over sliding event-time windows."""
    metrics = {
        "total_records": "count(*)",
        "abnormal_vitals_count": f"count_if({has_abnormal_vitals()})",
        "high_sepsis_risk_count": f"count_if({is_high_risk()})",
        "nurse_alert_count": f"count_if({has_nurse_alert()})",
        "avg_heart_rate": f"avg({finite('heart_rate')})",
    }
    windows_df = aggregate(
        observations,
        [window("event_timestamp", window_duration, slide_duration), "department"],
        **metrics,
    )
    return windows_df.selectExpr("window.start AS window_start", "department", *metrics)


def patient_status(observations: DataFrame) -> DataFrame:
    """Return each patient's latest reading by event time. Late-arriving older readings never replace it."""
    status_cols = (
        "department",
        "sim_device_id",
        "sepsis_risk_category",
        "abnormal_vitals_flag",
    )
    patients_df = aggregate(
        add_missing_derived_columns(
            observations.where("patient_id IS NOT NULL AND event_timestamp IS NOT NULL")
        ),
        ["patient_id"],
        current=f"max(struct(event_timestamp, ingestion_time, sim_patient_id, {', '.join(status_cols)}))",
        last_abnormal_at="max(IF(abnormal_vitals_flag = 1, event_timestamp, NULL))",
        rows_seen="count(*)",
    )
    return patients_df.selectExpr(
        "patient_id",
        "current.event_timestamp AS last_event_at",
        *(f"current.{name}" for name in status_cols),
        "last_abnormal_at",
        "rows_seen",
    )


def maintain_gold(
    observations: DataFrame, gold: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert daily counts, rates and key averages into ``gold``. Late rows update their own event date."""
    return _start_upsert_query(
        daily_metrics(observations), gold, GOLD_KEYS, checkpoint, every
    )


def maintain_department_windows(
    observations: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert `department_windows` into ``table``, partitioned by window start date."""
    windows_df = derive(
        department_windows(observations), event_date=utc_date("window_start")
    )
    return _start_upsert_query(
        windows_df, table, ["window_start", "department"], checkpoint, every
    )


def maintain_patient_status(
    observations: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert `patient_status` into ``table``.

    Partitioning by last event date avoids rewriting rows for patients discharged long ago.
    """
    status_df = derive(
        patient_status(observations), event_date=utc_date("last_event_at")
    )
    return _start_upsert_query(
        status_df, table, ["patient_id"], checkpoint, every, rows_can_move=True
    )


def _start_upsert_query(
    aggregated_df: DataFrame,
    table: str,
    keys: Sequence[str],
    checkpoint: str,
    every: str | None,
    rows_can_move: bool = False,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _: BatchId) -> None:
        daily_table(batch_df.sparkSession, table).upsert(batch_df, keys, rows_can_move)

    return for_each_batch(aggregated_df, upsert_batch, checkpoint, every, mode="update")
