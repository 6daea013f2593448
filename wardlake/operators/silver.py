"""Transform raw events into silver observations with typed columns, event dates and clinical flags.

A column that a feed never sends is *absent* and gets a fallback; a column that is only null in
some rows does not. Absence is determined from the DataFrame's schema, or per feed after
`mark_absent_columns`. Every step is a stateless projection or filter and also supports streaming.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.functions.clinical import has_abnormal_vitals, risk_band
from wardlake.functions.json_values import lenient_cast
from wardlake.functions.sql import aggregate, derive, null_safe_join, literal, literals
from wardlake.functions.times import parse_iso_time, run_timestamp, utc_date
from wardlake.schema import (
    ABSENT_COLUMNS,
    EVENT_FIELDS,
    HIGH_RISK_SCORE,
    INTEGER_FIELDS,
    MEASUREMENTS,
    MEDIUM_RISK_SCORE,
    TEXT_FIELDS,
    UNKNOWN_CATEGORY,
    VITAL_LIMITS,
    VITALS,
    VitalLimit,
)
from wardlake.workspace import materialize

# Fields whose absence affects silver or gold output.
FIELDS_WITH_FALLBACK = (
    "sim_patient_id",
    "event_time",
    "department",
    "admission_type",
    *VITALS,
    "sepsis_risk_score",
    "nurse_alert",
    "deterioration_next_12h",
)


def mark_absent_columns(events: DataFrame) -> DataFrame:
    """Tag rows with their feed's absent columns, so later steps apply fallbacks per feed rather than per table.

    ``events`` has variant columns, in which only a missing key is SQL null.
    """
    fields = [name for name in events.columns if name in FIELDS_WITH_FALLBACK]
    absence_checks = ", ".join(
        f"IF(count({name}) = 0, '{name}', NULL)" for name in fields
    )
    events = derive(events, _feed="string(source_dataset)")
    absent_by_feed = materialize(
        aggregate(
            events,
            ["_feed"],
            **{ABSENT_COLUMNS: f"array_compact(array({absence_checks}))"},
        )
    )
    return null_safe_join(
        events, absent_by_feed.where(f"size({ABSENT_COLUMNS}) > 0"), ["_feed"], "left"
    ).drop("_feed")


def if_present(
    rows: DataFrame, columns: Sequence[str], value: str, fallback: str
) -> str:
    """Return SQL that evaluates to ``value`` if all ``columns`` are present, and to ``fallback`` otherwise."""
    if not set(columns) <= set(rows.columns):
        return fallback
    if ABSENT_COLUMNS in rows.columns:
        return f"IF(arrays_overlap({ABSENT_COLUMNS}, array({literals(columns)})), {fallback}, {value})"
    return value


def cast_columns(rows: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Leniently cast existing columns to ``target_types``; values that cannot be cast become null."""
    cast_exprs = {
        name: lenient_cast(name, source_type, target_types[name])
        for name, source_type in rows.dtypes
        if target_types.get(name, source_type) != source_type
    }
    return derive(rows, **cast_exprs)


def cast_measurements(rows: DataFrame) -> DataFrame:
    """Cast vitals, labs and scores to double."""
    return cast_columns(rows, dict.fromkeys(MEASUREMENTS, "double"))


def cast_integers(rows: DataFrame) -> DataFrame:
    """Cast identifiers, hours, ordinal scores and flags to integers."""
    return cast_columns(rows, INTEGER_FIELDS)


def drop_null_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``sim_patient_id``, unless that column is absent."""
    return rows.where(
        if_present(rows, ["sim_patient_id"], "sim_patient_id IS NOT NULL", "true")
    )


def parse_event_time(rows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Parse ``event_time`` into ``event_timestamp``, using null if it is invalid and the run time if it is absent."""
    timestamp_expr = parse_iso_time("event_time")
    return derive(
        rows,
        event_timestamp=if_present(
            rows, ["event_time"], timestamp_expr, run_timestamp(now)
        ),
    )


def add_event_date(rows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_timestamp``, or of the run time if that column is absent."""
    timestamp_expr = if_present(
        rows, ["event_timestamp"], "event_timestamp", run_timestamp(now)
    )
    return derive(rows, event_date=utc_date(timestamp_expr))


def flag_abnormal_vitals(
    rows: DataFrame,
    limits: Sequence[VitalLimit] = VITAL_LIMITS,
    if_absent: int | None = None,
) -> DataFrame:
    """Add ``abnormal_vitals_flag`` (1 or 0), falling back to ``if_absent`` if any vital column is absent."""
    fallback = f"int({'NULL' if if_absent is None else if_absent})"
    vitals = [limit.column for limit in limits]
    return derive(
        rows,
        abnormal_vitals_flag=if_present(
            rows, vitals, f"int({has_abnormal_vitals(limits)})", fallback
        ),
    )


def band_sepsis_risk(
    rows: DataFrame, high: float = HIGH_RISK_SCORE, medium: float = MEDIUM_RISK_SCORE
) -> DataFrame:
    """Add ``sepsis_risk_category``, which is UNKNOWN only if the score column is absent."""
    band_expr = if_present(
        rows, ["sepsis_risk_score"], risk_band(high, medium), "'UNKNOWN'"
    )
    return derive(rows, sepsis_risk_category=band_expr)


def default_dimensions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Default absent grouping columns to ``Unknown``; null values stay null."""
    return derive(
        rows,
        **{
            name: if_present(rows, [name], name, literal(UNKNOWN_CATEGORY))
            for name in columns
        },
    )


def stamp_processed_at(
    rows: DataFrame, name: str, now: datetime | None = None
) -> DataFrame:
    """Record the run time in the column ``name``."""
    return derive(rows, **{name: run_timestamp(now)})


def to_silver(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Clean bronze events. Duplicates are preserved, and unknown columns pass through."""
    valid_events = drop_null_ids(
        cast_columns(events, dict.fromkeys(TEXT_FIELDS, "string"))
    )
    return (
        valid_events.transform(cast_measurements)
        .transform(cast_integers)
        .transform(default_dimensions, ["department"])
        .transform(derive, department="nullif(department, '')")
        .transform(parse_event_time, now)
        .transform(add_event_date, now)
        .transform(flag_abnormal_vitals)
        .transform(band_sepsis_risk)
        .transform(stamp_processed_at, "silver_processed_at", now)
    )


def add_missing_derived_columns(
    rows: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Add any missing date, risk band, vitals flag and dimension columns to typed observations, keeping existing ones."""
    if "event_date" not in rows.columns:
        rows = add_event_date(rows, now)
    if "sepsis_risk_category" not in rows.columns:
        rows = band_sepsis_risk(rows)
    if "abnormal_vitals_flag" not in rows.columns:
        rows = flag_abnormal_vitals(rows, if_absent=0)
    return default_dimensions(rows, ["department", "admission_type"])


def with_known_fields(silver: DataFrame) -> DataFrame:
    """Add every absent known field as a null column, for readers that expect the full schema."""
    existing_columns = set(silver.columns)
    return derive(
        silver,
        **{
            name: f"{data_type}(NULL)"
            for name, data_type in EVENT_FIELDS.items()
            if name not in existing_columns
        },
    )
