"""Ingestion state tracking: one cursor and its counters per dataset."""

from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import run_timestamp
from wardlake.operators.lineage import batch_number

STATE_SCHEMA = (
    "dataset_name string, next_row bigint, batch_id bigint, cycle int, "
    "last_run_at timestamp_ltz, last_status string, last_sent_count bigint, total_sent bigint"
)

# Maps state columns to their source columns in a run report. Entry order is the sort order for picking the latest run.
_STATE_TO_REPORT_COLUMNS = {
    "last_run_at": "run_at",
    "batch_id": "batch_id",
    "cycle": "cycle",
    "next_row": "next_row",
    "last_sent_count": "sent_count",
    "last_status": "run_status",
}


def plan_ingest(
    records: DataFrame,
    state: DataFrame,
    batch_size: int,
    max_batches: int | None = None,
) -> DataFrame:
    """Plan the rows to ingest (``sent_rows`` rows starting at ``next_row``) for each dataset with a file or cursor.

    Missing, null and negative counters are treated as 0. ``max_batches`` limits how much of a backlog
    is processed per run. ``state`` must also hold the ``file_stamp`` of every existing file, even unread ones.
    """
    row_counts = aggregate(records, ["dataset_name"], file_rows="count(record)")
    counters = {
        name: f"greatest({name}, 0)"
        for name in ("next_row", "batch_id", "cycle", "total_sent")
    }
    cursors = row_counts.join(state, "dataset_name", "full")
    row_limit = "NULL" if max_batches is None else max_batches * batch_size
    return derive(
        cursors.select(
            "dataset_name", "file_rows", "file_stamp", *aliased_columns(**counters)
        ),
        sent_rows=f"least(greatest(file_rows - next_row, 0), {row_limit})",
    )


def select_pending_records(
    records: DataFrame, plan: DataFrame, batch_size: int
) -> DataFrame:
    """Return the records selected by `plan_ingest`, with their ``cycle`` and a ``batch_id`` continuing from the state."""
    joined = records.join(plan.where("sent_rows > 0"), "dataset_name")
    pending = joined.where("csv_row_number - next_row BETWEEN 0 AND sent_rows - 1")
    batch_id = f"batch_id + {batch_number('csv_row_number - next_row', batch_size)}"
    return pending.select(
        *records.columns, "cycle", *aliased_columns(batch_id=batch_id)
    )


def advance_state(plan: DataFrame, batch_size: int, now: datetime) -> DataFrame:
    """Return the state after executing a plan from `plan_ingest`. An empty run still consumes a batch id.

    ``finished_stamp`` is set to ``file_stamp`` once the file is fully ingested.
    """
    batch_count = f"IF(sent_rows = 0, 1, {batch_number('sent_rows - 1', batch_size)})"
    return plan.select(
        "dataset_name",
        *aliased_columns(
            next_row="next_row + sent_rows",
            batch_id=f"batch_id + {batch_count}",
            cycle="cycle",
            last_run_at=run_timestamp(now),
            last_status="""CASE
                WHEN sent_rows > 0 THEN 'sent'
                WHEN file_rows IS NULL AND file_stamp IS NULL THEN 'dataset_missing'
                ELSE 'empty_or_completed'
            END""",
            last_sent_count=f"sent_rows - ({batch_count} - 1) * {batch_size}",
            total_sent="total_sent + sent_rows",
            finished_stamp="IF(next_row + sent_rows < file_rows, NULL, file_stamp)",
        ),
        "sent_rows",
    )


def apply_run_reports(state: DataFrame, run_reports: DataFrame) -> DataFrame:
    """Merge ingest run reports into the state, counting them in ``runs_applied``.

    The merge is idempotent: identical reports are deduplicated, and runs at or before a dataset's
    ``last_run_at`` are skipped as already applied.
    """
    joined = run_reports.join(
        state.select("dataset_name", "last_run_at"), "dataset_name", "left"
    )
    # Repartition to avoid skew: with the join's partitioning, one task would deduplicate all of a dataset's reports.
    new_reports = (
        joined.where("last_run_at IS NULL OR run_at > last_run_at")
        .repartition(*run_reports.columns)
        .distinct()
    )
    report_fields = ", ".join(
        f"{source} AS {name}" for name, source in _STATE_TO_REPORT_COLUMNS.items()
    )
    updates = aggregate(
        new_reports,
        ["dataset_name"],
        newest=f"max(struct({report_fields}))",
        sent="sum(sent_count)",
        runs="count(*)",
    )
    merged = derive(
        state.join(updates, "dataset_name", "full"),
        **{
            name: f"IF(runs IS NULL, {name}, newest.{name})"
            for name in _STATE_TO_REPORT_COLUMNS
        },
        total_sent="IF(runs IS NULL, total_sent, coalesce(total_sent, 0) + sent)",
        runs_applied="coalesce(runs, 0)",
    )
    return merged.select(*state.columns, "runs_applied")
