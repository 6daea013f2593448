"""Patient load and risk metrics per department."""

from pyspark.sql import DataFrame

from wardlake.functions.clinical import (
    breaches,
    has_abnormal_vitals,
    has_nurse_alert,
    is_high_risk,
)
from wardlake.functions.numbers import finite
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import epoch_hour, hour_start, utc_date
from wardlake.operators.patients import select_timestamped_readings, build_timelines
from wardlake.operators.sequences import ScanFrame, nearest
from wardlake.schema import VITAL_LIMITS


def rolling_rates(observations: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling rates over the last ``days`` calendar days and rank departments by deterioration rate."""
    daily_counts = aggregate(
        observations.where("event_timestamp IS NOT NULL"),
        ["department", *aliased_columns(event_date=utc_date("event_timestamp"))],
        day_records="count(*)",
        abnormal=f"count_if({has_abnormal_vitals()})",
        deterioration="count_if(deterioration_next_12h = 1)",
    )
    window = f"OVER (PARTITION BY department ORDER BY unix_date(event_date) RANGE {days - 1} PRECEDING)"
    rates = {
        f"{name}_rate_{days}d": f"sum({name}) {window} / sum(day_records) {window}"
        for name in ("abnormal", "deterioration")
    }
    rolling_metrics = daily_counts.select(
        "department",
        "event_date",
        "day_records",
        *aliased_columns(window_records=f"sum(day_records) {window}", **rates),
    )
    rank_expr = f"rank() OVER (PARTITION BY event_date ORDER BY deterioration_rate_{days}d DESC)"
    return derive(rolling_metrics, deterioration_rank=rank_expr)


def abnormal_breakdown(observations: DataFrame) -> DataFrame:
    """Count abnormal readings and their outcomes per department and combination of breached limits."""
    triggers = ", ".join(
        f"IF({breaches(limit)}, '{limit.column}', NULL)" for limit in VITAL_LIMITS
    )
    breach_counts = aggregate(
        observations.where(has_abnormal_vitals()),
        ["department", *aliased_columns(triggered_by=f"concat_ws('+', {triggers})")],
        abnormal_records="count(*)",
        nurse_alerts=f"count_if({has_nurse_alert()})",
        deteriorations="count_if(deterioration_next_12h = 1)",
    )
    share = aliased_columns(
        department_share="abnormal_records / sum(abnormal_records) OVER (PARTITION BY department)"
    )
    return breach_counts.select(
        "department",
        "triggered_by",
        "abnormal_records",
        *share,
        "nurse_alerts",
        "deteriorations",
    )


def compute_hourly_census(
    observations: DataFrame, lookback_hours: int = 4
) -> DataFrame:
    """Count, at each hour boundary, the patients whose latest reading is less than ``lookback_hours`` old.

    Patients are counted in that reading's department. Each reading covers the hour boundaries up to
    the patient's next reading, so it explodes to at most ``lookback_hours`` rows and no join to a
    calendar table is needed.
    """
    readings = select_timestamped_readings(
        observations, "department", high_risk=is_high_risk()
    )
    previous_microsecond = "timestamp_micros(unix_micros(event_timestamp) - 1)"
    with_first_hour = derive(
        readings, first_hour=f"{epoch_hour(previous_microsecond)} + 1"
    )
    intervals = (
        build_timelines(with_first_hour, observations)
        .scan(next_hour=nearest("first_hour", ScanFrame.AFTER))
        .rows
    )
    last_hour = f"least(next_hour, first_hour + {lookback_hours}) - 1"
    patient_hours = intervals.where(f"first_hour <= {last_hour}").select(
        "department",
        "high_risk",
        *aliased_columns(hour=f"explode(sequence(first_hour, {last_hour}))"),
    )
    return aggregate(
        patient_hours,
        [*aliased_columns(census_at=hour_start("hour")), "department"],
        patients="count(*)",
        high_risk_patients="count_if(high_risk)",
    )


def highest_risk_patients(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` patients by peak sepsis score per day and department.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits at most
    ``top_n`` patients per day and department.
    """
    readings = select_timestamped_readings(
        observations, "department", score=finite("sepsis_risk_score")
    )
    peak_scores = aggregate(
        readings.where("score IS NOT NULL"),
        [
            *aliased_columns(event_date=utc_date("event_timestamp")),
            "department",
            "patient_id",
        ],
        peak_score="max(score)",
        peak_at="min(struct(-score, event_timestamp)).event_timestamp",
        readings="count(*)",
    )
    rank_expr = "row_number() OVER (PARTITION BY event_date, department ORDER BY peak_score DESC, patient_id)"
    return peak_scores.select(
        "event_date",
        "department",
        *aliased_columns(risk_rank=rank_expr),
        "patient_id",
        "peak_score",
        "peak_at",
        "readings",
    ).where(f"risk_rank <= {top_n}")
