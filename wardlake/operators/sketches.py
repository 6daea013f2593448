"""Approximate distinct counts that can be merged across days.

Daily distinct counts are not additive, since a patient stays for several days, but theta sketches
can be unioned. A sketch keeps the smallest hashes of its values, so it has a bounded size, is
exact for small groups, and is unaffected by input order or duplicates.
"""

from pyspark.sql import DataFrame

from wardlake.functions.clinical import is_high_risk
from wardlake.functions.sql import aggregate, aliased_columns
from wardlake.operators.silver import add_missing_derived_columns
from wardlake.schema import DASHBOARD_KEYS, GOLD_KEYS

# 2**11 hashes: at most 16 KiB per sketch, with a relative standard error of 2.2%.
SKETCH_BITS = 11

_IDENTIFIERS = {
    "source_rows": "sim_patient_id",
    "patients": "patient_id",
    "devices": "sim_device_id",
}


def _sketch_sql(column: str, predicate: str = "true") -> str:
    """Return a SQL theta sketch aggregate. Values are hashed first because the sketch would skip empty strings."""
    return f"theta_sketch_agg(IF({column} IS NOT NULL AND {predicate}, xxhash64({column}), NULL), {SKETCH_BITS})"


def _distinct_estimate_sql(sketch: str) -> str:
    return f"theta_sketch_estimate(theta_union_agg({sketch}, {SKETCH_BITS}))"


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Compute the row count and sketches of source rows, patients and devices at the gold grain."""
    sketch_exprs = {
        f"{name}_sketch": _sketch_sql(column) for name, column in _IDENTIFIERS.items()
    }
    return aggregate(
        add_missing_derived_columns(silver),
        GOLD_KEYS,
        total_records="count(*)",
        **sketch_exprs,
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at the dashboard grain from any date range of `build_daily_sketches` output."""
    estimate_exprs = {
        f"estimated_{name}": _distinct_estimate_sql(f"{name}_sketch")
        for name in _IDENTIFIERS
    }
    return aggregate(
        sketches, DASHBOARD_KEYS, total_records="sum(total_records)", **estimate_exprs
    )


def estimate_rolling_patient_counts(silver: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct patients over the last ``days`` days for each department and date with readings."""
    daily_sketches = aggregate(
        add_missing_derived_columns(silver.where("event_timestamp IS NOT NULL")),
        ["department", "event_date"],
        records="count(*)",
        patients=_sketch_sql("patient_id"),
        high_risk_patients=_sketch_sql("patient_id", is_high_risk()),
    )
    rolling_counts = aggregate(
        daily_sketches.select(
            "*", *aliased_columns(days_back=f"explode(sequence(0, {days - 1}))")
        ),
        ["department", *aliased_columns(event_date="date_add(event_date, days_back)")],
        has_readings="min(days_back) = 0",
        window_records="sum(records)",
        **{
            f"estimated_{name}_{days}d": _distinct_estimate_sql(name)
            for name in ("patients", "high_risk_patients")
        },
    )
    return rolling_counts.where("has_readings").drop("has_readings")
