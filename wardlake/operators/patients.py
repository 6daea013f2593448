"""Patient timelines: stays, episodes, trends, forward-filled labs, band transitions, monitoring gaps and outcomes.

A *reading* is the latest delivered version of a source row. A patient's readings are ordered by
event time, then by source row. The patient id can be heavily skewed because many people can share
one id, so all operations that depend on this order use `Sequences`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.functions.clinical import has_abnormal_vitals, has_nurse_alert, risk_band
from wardlake.functions.numbers import finite, is_finite
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between
from wardlake.operators.sequences import (
    ScanFrame,
    Sequences,
    nearest,
    aggregate_runs,
    scan_sum,
)
from wardlake.operators.versions import get_latest_versions
from wardlake.schema import LABS
from wardlake.workspace import materialize

READING_ORDER = ("event_timestamp", "sim_patient_id")
_READING_SORT_KEY = "struct(event_timestamp, sim_patient_id)"
_READING_COLUMNS = ("sim_patient_id", "patient_id", "event_timestamp")
# Row roles in `compute_vital_trends`, in sort order per timestamp: totals, readings, previous bucket's totals.
_TOTAL, _READER, _ECHO = range(3)


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def select_timestamped_readings(
    observations: DataFrame, *columns: str, **derived_exprs: str
) -> DataFrame:
    """Select ``columns`` and ``derived_exprs`` from readings with a non-null patient id and timestamp.

    The filter runs after deduplication because a correction can set a reading's patient id to null.
    """
    selected_columns = ["patient_id", "event_timestamp", *columns, *derived_exprs]
    return get_latest_versions(
        derive(observations, **derived_exprs), selected_columns
    ).where(_all_not_null_sql(selected_columns[:2]))


def build_timelines(
    readings: DataFrame, observations: DataFrame, keys: Sequence[str] = ("patient_id",)
) -> Sequences:
    """Order timestamped readings per patient, sampling their source ``observations`` to size the blocks."""
    not_null_filter = _all_not_null_sql([*keys, "event_timestamp"])
    return Sequences.of(
        readings.where(not_null_filter),
        keys,
        READING_ORDER,
        like=observations.where(not_null_filter),
    )


def summarize_stays(observations: DataFrame) -> DataFrame:
    """Summarize each patient's time span, departments, abnormal readings, alerts, peak risk and outcome."""
    readings = select_timestamped_readings(
        observations,
        "department",
        abnormal=has_abnormal_vitals(),
        alerted=has_nurse_alert(),
        score=finite("sepsis_risk_score"),
        deteriorated="deterioration_event <=> 1",
    )
    department_sort_key = f"IF(department IS NULL, NULL, {_READING_SORT_KEY})"
    return aggregate(
        readings,
        ["patient_id"],
        readings="count(*)",
        first_seen_at="min(event_timestamp)",
        last_seen_at="max(event_timestamp)",
        first_department=f"min_by(department, {department_sort_key})",
        last_department=f"max_by(department, {department_sort_key})",
        department_count="count(DISTINCT department)",
        abnormal_readings="count_if(abnormal)",
        nurse_alerts="count_if(alerted)",
        peak_sepsis_score="max(score)",
        deteriorated="bool_or(deteriorated)",
    )


def find_abnormal_episodes(observations: DataFrame) -> DataFrame:
    """Find each patient's runs of consecutive abnormal readings. A normal reading ends a run; a time gap does not."""
    readings = select_timestamped_readings(
        observations,
        "department",
        abnormal=has_abnormal_vitals(),
        alerted=has_nurse_alert(),
    )
    agg_exprs = {
        "started_at": "min(event_timestamp)",
        "ended_at": "max(event_timestamp) FILTER (WHERE abnormal)",
        "department": f"min_by(department, {_READING_SORT_KEY})",
        "readings": "count_if(abnormal)",
        "nurse_alerts": "count_if(abnormal AND alerted)",
        "resolved_at": "max(event_timestamp) FILTER (WHERE NOT abnormal)",
    }
    first_reading = f"min({_READING_SORT_KEY}).sim_patient_id"
    episodes = aggregate_runs(
        build_timelines(readings, observations),
        "abnormal",
        first_reading=first_reading,
        **agg_exprs,
    )
    ordered_episodes = Sequences.of(
        episodes, ["patient_id"], ["started_at", "first_reading"]
    )
    return ordered_episodes.scan(
        episode_no=scan_sum("1", ScanFrame.THROUGH)
    ).rows.select("patient_id", "episode_no", *agg_exprs)


def _assign_time_buckets(df: DataFrame, hours: int) -> DataFrame:
    """Add each row's time bucket (``tile``) and ``tile_offset``, shifting `_ECHO` rows to the next bucket."""
    bucket_micros = hours * MICROS_PER_HOUR
    offset = f"pmod(unix_micros(event_timestamp), {bucket_micros})"
    bucket_start = f"unix_micros(event_timestamp) - {offset} + IF(role = {_ECHO}, {bucket_micros}, 0)"
    return derive(df, tile=bucket_start, tile_offset=offset)


def compute_vital_trends(observations: DataFrame, hours: int = 6) -> DataFrame:
    """Compute the patient's rolling means over the last ``hours`` and the heart rate change for each reading.

    A sliding frame would re-aggregate the whole window for every row. Instead, time is bucketed by
    the window length, so each window is a prefix of one bucket plus a suffix of the previous one.
    Each timestamp's totals are sorted just before its readings and copied into the next bucket. Two
    running sums then compute both parts in linear time, however many readings share a timestamp.
    """
    metric_columns = {
        "heart_rate": "heart_rate",
        "spo2_pct": "spo2_pct",
        "sepsis_score": "sepsis_risk_score",
    }
    readings = select_timestamped_readings(
        observations,
        **{name: finite(column) for name, column in metric_columns.items()},
    )
    with_previous = (
        build_timelines(readings, observations)
        .scan(previous=nearest("struct(heart_rate)", ScanFrame.BEFORE))
        .rows
    )
    with_deltas = materialize(
        derive(
            with_previous, heart_rate_change="heart_rate - previous.heart_rate"
        ).drop("previous")
    )

    agg_exprs = {"readings": "count(*)"}
    for name in metric_columns:
        agg_exprs |= {f"sum_{name}": f"sum({name})", f"count_{name}": f"count({name})"}
    timestamp_totals = aggregate(
        with_deltas, ["patient_id", "event_timestamp"], **agg_exprs
    )
    tagged_readings = derive(with_deltas.drop(*metric_columns), role=f"{_READER}")
    combined = tagged_readings.unionByName(
        derive(timestamp_totals, role=f"explode(array({_TOTAL}, {_ECHO}))"),
        allowMissingColumns=True,
    )
    buckets = Sequences.of(
        _assign_time_buckets(combined, hours),
        ["patient_id", "tile"],
        ["tile_offset", "role", "sim_patient_id"],
    )
    running_sums = buckets.scan(
        **{
            f"head_{name}": scan_sum(
                f"IF(role = {_TOTAL}, {name}, NULL)", ScanFrame.THROUGH
            )
            for name in agg_exprs
        },
        **{
            f"tail_{name}": scan_sum(
                f"IF(role = {_ECHO}, {name}, NULL)", ScanFrame.ONWARD
            )
            for name in agg_exprs
        },
    )
    window_totals = {name: f"head_{name} + tail_{name}" for name in agg_exprs}
    trend_exprs = {f"readings_{hours}h": window_totals["readings"]} | {
        f"mean_{name}_{hours}h": f"try_divide({window_totals[f'sum_{name}']}, {window_totals[f'count_{name}']})"
        for name in metric_columns
    }
    return running_sums.rows.where(f"role = {_READER}").select(
        *_READING_COLUMNS, *aliased_columns(**trend_exprs), "heart_rate_change"
    )


def forward_fill_labs(observations: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Forward-fill each lab with the patient's last finite value, if it is at most ``max_age_hours`` old."""
    last_value_scans = {
        f"last_{lab}": nearest(
            f"IF({is_finite(lab)}, struct({lab} AS value, event_timestamp AS drawn_at), NULL)",
            ScanFrame.THROUGH,
        )
        for lab in LABS
    }
    with_last_values = (
        build_timelines(select_timestamped_readings(observations, *LABS), observations)
        .scan(**last_value_scans)
        .rows
    )
    max_age_micros = max_age_hours * MICROS_PER_HOUR
    is_fresh = {
        lab: f"{micros_between(f'last_{lab}.drawn_at', 'event_timestamp')} <= {max_age_micros}"
        for lab in LABS
    }
    return with_last_values.select(
        *_READING_COLUMNS,
        *aliased_columns(
            **{lab: f"IF({is_fresh[lab]}, last_{lab}.value, NULL)" for lab in LABS}
        ),
        *aliased_columns(
            carried_labs=" + ".join(
                f"IF({is_fresh[lab]} AND {finite(lab)} IS NULL, 1, 0)" for lab in LABS
            )
        ),
    )


def count_band_transitions(observations: DataFrame) -> DataFrame:
    """Count risk band transitions between consecutive readings, grouped by the earlier reading's department."""
    readings = select_timestamped_readings(
        observations, "department", from_band=risk_band()
    )
    with_next_band = (
        build_timelines(readings, observations)
        .scan(to_band=nearest("from_band", ScanFrame.AFTER))
        .rows
    )
    transition_counts = aggregate(
        with_next_band.where("to_band IS NOT NULL"),
        ["department", "from_band", "to_band"],
        transitions="count(*)",
        patients="count(DISTINCT patient_id)",
    )
    return derive(
        transition_counts,
        transition_share="transitions / sum(transitions) OVER (PARTITION BY department, from_band)",
    )


def find_monitoring_gaps(observations: DataFrame, hours: int = 2) -> DataFrame:
    """Find gaps longer than ``hours`` between consecutive readings for the same device and patient."""
    keys = ["sim_device_id", "patient_id"]
    timelines = build_timelines(
        select_timestamped_readings(observations, "sim_device_id"), observations, keys
    )
    with_previous = timelines.scan(
        silent_from=nearest("event_timestamp", ScanFrame.BEFORE)
    ).rows
    gap_micros = micros_between("silent_from", "event_timestamp")
    return with_previous.where(f"{gap_micros} > {hours * MICROS_PER_HOUR}").select(
        *keys,
        "silent_from",
        *aliased_columns(
            resumed_at="event_timestamp",
            silent_minutes=f"{gap_micros} / {MICROS_PER_MINUTE}",
        ),
    )


def compute_survival_curves(observations: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier deterioration-free survival by admission type and hour of stay.

    Each patient's latest reading with a valid outcome gives either an event at the deterioration hour or
    censoring at the end of the stay. The windows run over stay hours, so they do not grow with patient count.
    """
    stay_hour_expr = "CASE deterioration_event WHEN 1 THEN deterioration_hour WHEN 0 THEN los_hours END"
    outcome_expr = f"struct(admission_type, {stay_hour_expr} AS stay_hour, deterioration_event = 1 AS is_event)"
    readings = get_latest_versions(
        derive(observations, outcome=outcome_expr),
        ["patient_id", "event_timestamp", "outcome"],
    )
    valid_readings = readings.where("patient_id IS NOT NULL AND outcome.stay_hour >= 0")
    patient_outcomes = aggregate(
        valid_readings, ["patient_id"], outcome=f"max_by(outcome, {_READING_SORT_KEY})"
    ).select("outcome.*")
    count_exprs = {
        "event_count": "count_if(is_event)",
        "censored_count": "count_if(NOT is_event)",
    }
    hourly_counts = aggregate(
        patient_outcomes, ["admission_type", "stay_hour"], **count_exprs
    )

    window_spec = "PARTITION BY admission_type ORDER BY stay_hour"
    at_risk = derive(
        hourly_counts,
        at_risk=f"sum(event_count + censored_count) OVER ({window_spec} DESC)",
    )
    survival_expr = f"IF(event_count = at_risk, 0D, exp(sum(log1p(-event_count / at_risk)) OVER ({window_spec})))"
    return at_risk.select(
        "admission_type",
        "stay_hour",
        "at_risk",
        *count_exprs,
        *aliased_columns(event_free_share=survival_expr),
    )
