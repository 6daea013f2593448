"""Ward alarm jobs that track bursts of abnormal readings and abnormal readings with no follow-up alert.

A late reading can merge two old bursts or answer an old alarm, so state must never expire. Without a
watermark, Spark's session windows would emit the full history in every batch, and a stream-stream join
would pair every alarm for a shared patient ID with every alert. Both jobs therefore store their state
in their own output table, and each micro-batch reprocesses only the dates it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.clinical import has_abnormal_vitals, has_nurse_alert
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import MICROS_PER_MINUTE, micros_between, utc_date
from wardlake.operators.sequences import ScanFrame, Sequences, scan_min
from wardlake.sources.partitioned import daily_table
from wardlake.streaming.runner import BatchId, for_each_batch
from wardlake.workspace import materialize

BURST_GAP_MINUTES = 90
RESPONSE_WINDOW_MINUTES = 120

_INTERVAL_AGGREGATES = {
    "started_at": "min(started_at)",
    "ended_at": "max(ended_at)",
    "abnormal_records": "sum(abnormal_records)",
    "nurse_alerts": "sum(nurse_alerts)",
}


def _add_minutes_sql(timestamp: str, minutes: int) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + {minutes * MICROS_PER_MINUTE})"


def merge_intervals(
    intervals_df: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Merge each device's intervals of abnormal readings that are at most ``gap_minutes`` apart.

    Intervals that start in the same ``gap_minutes`` time bucket always merge, so they are pre-aggregated.
    With the default gap, the window functions process at most 16 rows per device per day.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    bucket_cols = aliased_columns(
        slot=f"unix_micros(started_at) - pmod(unix_micros(started_at), {gap_micros})"
    )
    buckets_df = aggregate(
        intervals_df, ["sim_device_id", *bucket_cols], **_INTERVAL_AGGREGATES
    )
    device_window = "PARTITION BY sim_device_id ORDER BY slot"
    prev_max_end = f"max(ended_at) OVER ({device_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = derive(
        buckets_df,
        after_gap=f"{micros_between(prev_max_end, 'started_at')} > {gap_micros}",
    )
    numbered_df = derive(
        flagged_df, burst=f"count_if(after_gap) OVER ({device_window})"
    )
    return aggregate(
        numbered_df, ["sim_device_id", "burst"], **_INTERVAL_AGGREGATES
    ).drop("burst")


def _add_event_date(bursts_df: DataFrame) -> DataFrame:
    return derive(bursts_df, event_date=utc_date("ended_at"))


def _find_merge_candidates(
    existing_df: DataFrame, incoming_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the existing bursts that could merge with incoming bursts from the same device."""
    bounds_df = aggregate(
        incoming_df,
        ["sim_device_id"],
        earliest=_add_minutes_sql("min(started_at)", -gap_minutes),
        latest=_add_minutes_sql("max(ended_at)", gap_minutes),
    )
    (min_date,) = bounds_df.selectExpr(utc_date("min(earliest)")).first()
    recent_df = existing_df.where(existing_df.event_date >= min_date).join(
        bounds_df, "sim_device_id"
    )
    return recent_df.where("ended_at >= earliest AND started_at <= latest").drop(
        "earliest", "latest"
    )


def maintain_alarm_bursts(
    observations: DataFrame,
    table: str,
    checkpoint: str,
    gap_minutes: int = BURST_GAP_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each device's bursts of abnormal readings in ``table``, partitioned by end date."""
    alarms_df = observations.where(
        f"sim_device_id IS NOT NULL AND event_timestamp IS NOT NULL AND {has_abnormal_vitals()}"
    )
    intervals_df = alarms_df.select(
        "sim_device_id",
        *aliased_columns(
            started_at="event_timestamp",
            ended_at="event_timestamp",
            abnormal_records="1L",
            nurse_alerts=f"bigint({has_nurse_alert()})",
        ),
    )

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        bursts_table = daily_table(batch_df.sparkSession, table)
        if bursts_table.finish_update() == str(batch_id):
            return
        merged_df = materialize(merge_intervals(batch_df, gap_minutes))
        candidates_df = _add_event_date(merged_df).limit(0)
        if bursts_table.exists():
            candidates_df = materialize(
                _find_merge_candidates(bursts_table.read(), merged_df, gap_minutes)
            )
            merged_df = materialize(
                merge_intervals(
                    merged_df.unionByName(candidates_df.drop("event_date")), gap_minutes
                )
            )
        partitions = bursts_table.partitions_of(
            _add_event_date(merged_df), candidates_df
        )
        bursts_table.update(
            _add_event_date(merged_df),
            candidates_df.select("sim_device_id", "started_at"),
            partitions,
            str(batch_id),
        )

    return for_each_batch(intervals_df, merge_batch, checkpoint, every)


def match_alarm_responses(
    events_df: DataFrame, answer_minutes: int = RESPONSE_WINDOW_MINUTES
) -> DataFrame:
    """Merge events by patient and timestamp, and match each to the next nurse alert within ``answer_minutes``.

    An existing ``alerted_at`` is retained unless an earlier alert is found, so events can be
    processed in arbitrary batches and safely replayed.
    """
    deduplicated_df = aggregate(
        events_df,
        ["patient_id", "event_timestamp"],
        abnormal="bool_or(abnormal)",
        alert="bool_or(alert)",
        alerted_at="min(alerted_at)",
    )
    sequences = Sequences.of(deduplicated_df, ["patient_id"], ["event_timestamp"])
    next_alert_df = sequences.scan(
        next_alert=scan_min("IF(alert, event_timestamp, NULL)", ScanFrame.ONWARD)
    ).rows
    in_response_window = (
        f"next_alert <= {_add_minutes_sql('event_timestamp', answer_minutes)}"
    )
    return derive(
        next_alert_df,
        alerted_at=f"least(alerted_at, IF({in_response_window}, next_alert, NULL))",
    ).drop("next_alert")


def maintain_alert_followups(
    observations: DataFrame,
    table: str,
    checkpoint: str,
    answer_minutes: int = RESPONSE_WINDOW_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert abnormal readings and nurse alerts into ``table`` by patient and timestamp. See `read_followups`."""
    events_df = observations.where(
        "patient_id IS NOT NULL AND event_timestamp IS NOT NULL"
    ).select(
        "patient_id",
        "event_timestamp",
        *aliased_columns(
            abnormal=has_abnormal_vitals(),
            alert=has_nurse_alert(),
            alerted_at="cast(NULL AS TIMESTAMP_LTZ)",
        ),
    )

    def upsert_batch(batch_df: DataFrame, _: BatchId) -> None:
        followups_table = daily_table(batch_df.sparkSession, table)
        followups_table.finish_update()
        if followups_table.exists():
            batch_df = materialize(batch_df)
            start_date, end_date = (
                utc_date(_add_minutes_sql("event_timestamp", sign * answer_minutes))
                for sign in (-1, 1)
            )
            dates_df = batch_df.select(
                *aliased_columns(
                    event_date=f"explode(sequence({start_date}, {end_date}))"
                )
            )
            patients_df = materialize(batch_df.select("patient_id").distinct())
            existing_df = followups_table.read(
                followups_table.partitions_of(dates_df)
            ).join(patients_df, "patient_id", "left_semi")
            batch_df = batch_df.unionByName(existing_df.drop("event_date"))
        followups_df = derive(
            match_alarm_responses(batch_df, answer_minutes),
            event_date=utc_date("event_timestamp"),
        )
        followups_table.upsert(followups_df, ["patient_id", "event_timestamp"])

    return for_each_batch(
        events_df.where("abnormal OR alert"), upsert_batch, checkpoint, every
    )


def read_followups(spark: SparkSession, table: str) -> DataFrame:
    """Read each patient's abnormal events with the time of the follow-up alert, if any."""
    return (
        daily_table(spark, table)
        .read()
        .where("abnormal")
        .select(
            "patient_id",
            *aliased_columns(abnormal_at="event_timestamp"),
            "alerted_at",
            *aliased_columns(unanswered="alerted_at IS NULL"),
        )
    )
