"""Hourly aggregate features for model training."""

from pyspark.sql import DataFrame

from wardlake.functions.numbers import rounded_mean
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import epoch_hour, hour_start
from wardlake.operators.dashboard import get_decimal_places
from wardlake.operators.silver import add_missing_derived_columns
from wardlake.schema import FEATURE_KEYS
from wardlake.workspace import materialize

_AVERAGED_COLUMNS = (
    "sepsis_risk_score",
    "heart_rate",
    "respiratory_rate",
    "spo2_pct",
    "temperature_c",
)

# Each department's partition has one row per hour, regardless of the number of readings.
DEPARTMENT_HOUR_WINDOW = "PARTITION BY department ORDER BY hour_start"


def add_time_index(silver: DataFrame) -> DataFrame:
    """Add the hour since admission as ``time_index``, dropping rows where it is null."""
    return derive(
        silver.where("hour_from_admission IS NOT NULL"),
        time_index="int(hour_from_admission)",
    )


def build_hourly_features(silver: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Compute case counts, mean vitals and ``extra_aggregates`` per hour since admission, department and admission type."""
    return aggregate(
        add_time_index(add_missing_derived_columns(silver)),
        FEATURE_KEYS,
        total_records="count(*)",
        deterioration_cases="sum(deterioration_next_12h)",
        abnormal_vitals_cases="sum(abnormal_vitals_flag)",
        nurse_alert_cases="sum(nurse_alert)",
        high_sepsis_risk_cases="count_if(sepsis_risk_category = 'HIGH')",
        **{
            f"avg_{name}": rounded_mean(name, get_decimal_places(name))
            for name in _AVERAGED_COLUMNS
        },
        **extra_aggregates,
    )


def build_hourly_series(silver: DataFrame) -> DataFrame:
    """Compute counts per department and UTC hour over the table's full time range, filling gaps with zeros."""
    count_exprs = {
        "total_records": "count(*)",
        "deterioration_cases": "count_if(deterioration_next_12h = 1)",
        "abnormal_vitals_cases": "count_if(abnormal_vitals_flag = 1)",
    }
    with_hour = derive(
        add_missing_derived_columns(silver.where("event_timestamp IS NOT NULL")),
        hour=epoch_hour("event_timestamp"),
    )
    hourly_counts = materialize(
        aggregate(with_hour, ["department", "hour"], **count_exprs)
    )
    min_hour, max_hour = hourly_counts.selectExpr(
        "coalesce(min(hour), 0)", "coalesce(max(hour), 0)"
    ).first()
    # Explode days first, then hours, so an outlier timestamp cannot create an array of millions of hours.
    days = (
        hourly_counts.select("department")
        .distinct()
        .select(
            "*",
            *aliased_columns(day=f"explode(sequence({min_hour}L, {max_hour}L, 24))"),
        )
    )
    zero_counts = days.select(
        "department",
        *aliased_columns(
            hour=f"explode(sequence(day, least(day + 23, {max_hour})))",
            **dict.fromkeys(count_exprs, "0L"),
        ),
    )
    return aggregate(
        hourly_counts.unionByName(zero_counts),
        ["department", *aliased_columns(hour_start=hour_start("hour"))],
        **{name: f"sum({name})" for name in count_exprs},
    )


def build_calendar_features(silver: DataFrame) -> DataFrame:
    """Add lagged case counts, a rolling sum and a 12-hour lead to the gap-filled `build_hourly_series` output."""
    return derive(
        build_hourly_series(silver),
        cases_12h_before=f"lag(deterioration_cases, 12) OVER ({DEPARTMENT_HOUR_WINDOW})",
        cases_24h_before=f"lag(deterioration_cases, 24) OVER ({DEPARTMENT_HOUR_WINDOW})",
        cases_12h_after=f"lead(deterioration_cases, 12) OVER ({DEPARTMENT_HOUR_WINDOW})",
        abnormal_last_6h=f"sum(abnormal_vitals_cases) OVER ({DEPARTMENT_HOUR_WINDOW} ROWS 5 PRECEDING)",
    )
