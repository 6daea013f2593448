"""Ingestion audits: reconcile sent and stored batches, and detect late or missing data."""

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import micros_between, utc_date
from wardlake.operators.quantiles import quantile, rank_distinct_values
from wardlake.operators.sequences import (
    ScanFrame,
    Sequences,
    scan_max,
    aggregate_runs,
    scan_sum,
)


def summarize_batches(observations: DataFrame) -> DataFrame:
    """Return each stored batch's size and cursor, with a running total per feed. Retried batches count once."""
    batches = aggregate(
        observations,
        ["source_dataset", "batch_id"],
        cycle="max(cycle)",
        stored_rows="count(*)",
        sent_count="count(DISTINCT csv_row_number)",
        first_row="min(csv_row_number)",
        next_row="max(csv_row_number) + 1",
        last_ingested_at="max(ingestion_time)",
    )
    ordered = Sequences.of(batches, ["source_dataset"], ["batch_id"])
    return ordered.scan(total_sent=scan_sum("sent_count", ScanFrame.THROUGH)).rows


def reconcile_batches(run_reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare reported and stored row counts, assigning a ``verdict`` to every batch in either input."""
    keys = ["dataset_name", "batch_id"]
    reported = aggregate(run_reports, keys, reported_rows="max(sent_count)")
    stored = aggregate(
        derive(observations, dataset_name="source_dataset"),
        keys,
        stored_rows="count(*)",
        distinct_rows="count(DISTINCT csv_row_number)",
    )
    return derive(
        reported.join(stored, keys, "full").fillna(0, ["stored_rows", "distinct_rows"]),
        verdict="""CASE
            WHEN reported_rows IS NULL THEN 'unreported'
            WHEN reported_rows = 0 AND stored_rows = 0 THEN 'idle'
            WHEN stored_rows = 0 THEN 'lost'
            WHEN distinct_rows < reported_rows THEN 'short'
            WHEN distinct_rows > reported_rows THEN 'surplus'
            WHEN stored_rows > distinct_rows THEN 'duplicated'
            ELSE 'ok'
        END""",
    )


def find_missing_row_ranges(observations: DataFrame) -> DataFrame:
    """Find gaps in the source row numbers within each feed and cycle.

    Row numbers are packed into 64-bit bitmaps before the shuffle, which deduplicates them and reduces
    the shuffled rows by up to a factor of 64.
    """
    keys = ["source_dataset", "cycle"]
    bitmaps = aggregate(
        observations,
        [
            *keys,
            *aliased_columns(first_row="csv_row_number - pmod(csv_row_number, 64)"),
        ],
        bits="bit_or(shiftleft(1L, int(pmod(csv_row_number, 64))))",
    )
    last_row = "first_row + length(bin(bits)) - 1"
    with_previous_row = (
        Sequences.of(bitmaps, keys, ["first_row"])
        .scan(row_before=scan_max(last_row, ScanFrame.BEFORE))
        .rows
    )
    unpacked = derive(
        with_previous_row.where("bits <> -1 OR row_before < first_row - 1"),
        present="filter(sequence(first_row, first_row + 63), (number, bit) -> getbit(bits, bit) = 1)",
    )
    gap_bounds = "transform(present, (number, i) -> struct(coalesce(get(present, i - 1), row_before) + 1, number - 1))"
    gaps = unpacked.selectExpr(
        *keys, f"inline({gap_bounds}) AS (first_missing, last_missing)"
    )
    return derive(
        gaps.where("first_missing <= last_missing"),
        missing_rows="last_missing - first_missing + 1",
    )


def find_idle_periods(run_reports: DataFrame) -> DataFrame:
    """Find periods of consecutive empty batches per dataset, with their start and recovery times."""
    batches = aggregate(
        run_reports,
        ["dataset_name", "batch_id"],
        run_at="min(run_at)",
        idle="max(sent_count) <= 0",
        missing="bool_or(run_status = 'dataset_missing')",
    )
    return aggregate_runs(
        Sequences.of(batches, ["dataset_name"], ["batch_id"]),
        "idle",
        first_batch_id="min(batch_id)",
        last_batch_id="max(batch_id) FILTER (WHERE idle)",
        idle_batches="count_if(idle)",
        missing_batches="count_if(idle AND missing)",
        started_at="min_by(run_at, batch_id)",
        recovered_at="max(run_at) FILTER (WHERE NOT idle)",
    )


def compute_daily_lag(
    observations: DataFrame, late_after_seconds: int = 1800
) -> DataFrame:
    """Summarize the lag from event time to ingestion time per gateway and day, with exact quantiles."""
    keys = ["sim_gateway_id", "ingestion_date"]
    lags = derive(
        observations,
        ingestion_date=utc_date("ingestion_time"),
        value=f"{micros_between('event_timestamp', 'ingestion_time')} / 1e6",
    )
    return aggregate(
        rank_distinct_values(lags, keys),
        keys,
        total_records="sum(copies)",
        untimed_records="sum(IF(value IS NULL, copies, 0))",
        late_records=f"sum(IF(value > {late_after_seconds}, copies, 0))",
        future_records="sum(IF(value < 0, copies, 0))",
        median_lag_seconds=quantile(0.5),
        p95_lag_seconds=quantile(0.95),
        max_lag_seconds="max(value)",
    )
