"""Aggregate silver into gold metrics per date, department, admission type and sepsis risk band."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.functions.clinical import is_high_risk
from wardlake.functions.numbers import rounded_mean, rounded_ratio
from wardlake.functions.sql import aggregate, derive
from wardlake.operators.silver import (
    cast_columns,
    add_missing_derived_columns,
    if_present,
    stamp_processed_at,
)
from wardlake.schema import GOLD_KEYS, HIGH_RISK_SCORE, MEASUREMENTS

DECIMAL_PLACES = 4

# Prefixes of the per-reading `_flag` columns and the per-group `_count` and `_rate` columns.
FLAGS = ("abnormal_vitals", "deterioration_next_12h", "nurse_alert", "high_sepsis_risk")
COUNT_COLUMNS = ("total_records", *(f"{flag}_count" for flag in FLAGS))
RATE_COLUMNS = tuple(f"{flag}_rate" for flag in FLAGS)

# Columns with a daily mean in gold, and the subset shown in reports.
AVERAGED_COLUMNS = (
    *MEASUREMENTS,
    "age",
    "mobility_score",
    "comorbidity_index",
    "los_hours",
)
CORE_MEASUREMENTS = (
    "heart_rate",
    "respiratory_rate",
    "spo2_pct",
    "temperature_c",
    "sepsis_risk_score",
)
CORE_COLUMNS = (
    *GOLD_KEYS,
    *COUNT_COLUMNS,
    *RATE_COLUMNS,
    *(f"avg_{name}" for name in CORE_MEASUREMENTS),
)

_DISTINCT_COUNT_COLUMNS = {
    "estimated_unique_patients": "sim_patient_id",
    "estimated_unique_devices": "sim_device_id",
}


def flag_high_sepsis_risk(
    df: DataFrame, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Add ``high_sepsis_risk_flag``, which is 0 if the score is null or its column is missing."""
    flag_expr = if_present(
        df, ["sepsis_risk_score"], f"int({is_high_risk(threshold)})", "0"
    )
    return derive(df, high_sepsis_risk_flag=flag_expr)


def add_outcome_flags(df: DataFrame) -> DataFrame:
    """Add integer flags for deterioration and nurse alerts. Nulls are preserved; missing columns default to 0."""
    outcomes = ("deterioration_next_12h", "nurse_alert")
    df = cast_columns(df, dict.fromkeys(outcomes, "int"))
    return derive(
        df, **{f"{name}_flag": if_present(df, [name], name, "0") for name in outcomes}
    )


def with_gold_inputs(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return silver rows with the four grouping keys and four flags needed for the gold aggregation."""
    return add_outcome_flags(
        flag_high_sepsis_risk(add_missing_derived_columns(silver, now))
    )


def count_aggregates() -> dict[str, str]:
    """Return aggregate expressions for `COUNT_COLUMNS`. A count is null if its flag is null for the whole group."""
    return {
        "total_records": "count(*)",
        **{f"{flag}_count": f"sum({flag}_flag)" for flag in FLAGS},
    }


def distinct_count_aggregates(silver: DataFrame, exact: bool = False) -> dict[str, str]:
    """Return distinct count expressions for source rows and devices, skipping missing columns."""
    template = "count(DISTINCT {})" if exact else "approx_count_distinct({})"
    return {
        name: template.format(column)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
        if column in silver.columns
    }


def mean_aggregates(
    silver: DataFrame, columns: Sequence[str] = AVERAGED_COLUMNS
) -> dict[str, str]:
    """Return rounded mean expressions for the ``columns`` present in ``silver``."""
    return {
        f"avg_{name}": rounded_mean(f"double({name})", DECIMAL_PLACES)
        for name in columns
        if name in silver.columns
    }


def add_daily_rates(counts: DataFrame) -> DataFrame:
    """Add each flag's rate per group. The denominator includes rows with a null flag."""
    return derive(
        counts,
        **{
            f"{flag}_rate": rounded_ratio(
                f"{flag}_count", "total_records", DECIMAL_PLACES
            )
            for flag in FLAGS
        },
    )


def daily_metrics(
    silver: DataFrame,
    averaged: Sequence[str] = CORE_MEASUREMENTS,
    keys: Sequence[str] = GOLD_KEYS,
) -> DataFrame:
    """Compute counts, rates and selected means, without distinct counts. Also supports streaming DataFrames."""
    means = mean_aggregates(silver, averaged)
    metrics = add_daily_rates(
        aggregate(with_gold_inputs(silver), keys, **count_aggregates(), **means)
    )
    return metrics.select(*keys, *COUNT_COLUMNS, *RATE_COLUMNS, *means)


def to_gold(
    silver: DataFrame, now: datetime | None = None, exact: bool = False
) -> DataFrame:
    """Build the full gold table in one aggregation. Distinct counts are approximate unless ``exact`` is set."""
    measures = (
        count_aggregates()
        | distinct_count_aggregates(silver, exact)
        | mean_aggregates(silver)
    )
    daily = aggregate(with_gold_inputs(silver, now), GOLD_KEYS, **measures)
    return stamp_processed_at(add_daily_rates(daily), "gold_processed_at", now)


def daily_distinct_counts(silver: DataFrame) -> DataFrame:
    """Compute exact distinct counts of source rows, devices and real patients at the gold grain."""
    return aggregate(
        add_missing_derived_columns(silver),
        GOLD_KEYS,
        total_records="count(*)",
        unique_source_rows="count(DISTINCT sim_patient_id)",
        unique_devices="count(DISTINCT sim_device_id)",
        unique_patients="count(DISTINCT patient_id)",
    )
