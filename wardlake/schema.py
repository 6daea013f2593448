"""Column names, types and clinical thresholds shared by every job."""

from typing import NamedTuple


class VitalLimit(NamedTuple):
    """An exclusive threshold beyond which a vital sign is abnormal."""

    column: str
    comparison: str
    bound: float


# The five clinical thresholds used to derive the abnormal-vitals flag.
VITAL_LIMITS = (
    VitalLimit("heart_rate", ">", 120),
    VitalLimit("respiratory_rate", ">", 24),
    VitalLimit("spo2_pct", "<", 92),
    VitalLimit("temperature_c", ">", 38),
    VitalLimit("systolic_bp", "<", 90),
)

# Minimum sepsis scores for the HIGH and MEDIUM risk bands.
HIGH_RISK_SCORE = 0.7
MEDIUM_RISK_SCORE = 0.4

UNKNOWN_CATEGORY = "Unknown"
DEFAULT_BATCH_SIZE = 25

# Floating-point observation columns.
VITALS = tuple(limit.column for limit in VITAL_LIMITS)
LABS = ("wbc_count", "lactate", "creatinine", "crp_level", "hemoglobin")
MEASUREMENTS = (
    *VITALS,
    "diastolic_bp",
    "oxygen_flow",
    *LABS,
    "sepsis_risk_score",
    "baseline_risk_score",
)

# Integer observation columns: hours, ordinal scores and binary outcomes.
CLINICAL_INTEGERS = (
    "hour_from_admission",
    "mobility_score",
    "nurse_alert",
    "age",
    "comorbidity_index",
    "los_hours",
    "deterioration_event",
    "deterioration_within_12h_from_admission",
    "deterioration_hour",
    "deterioration_next_12h",
)

# Known bronze event fields, mapped to their data types in silver.
EVENT_FIELDS = {
    "source_dataset": "string",
    "simulation_type": "string",
    "batch_id": "bigint",
    "cycle": "int",
    "csv_row_number": "bigint",
    "sim_patient_id": "string",
    "sim_device_id": "string",
    "sim_gateway_id": "string",
    "department": "string",
    "event_time": "string",
    "ingestion_time": "string",
    "patient_id": "bigint",
    "admission_type": "string",
    **dict.fromkeys(MEASUREMENTS, "double"),
    **dict.fromkeys(CLINICAL_INTEGERS, "int"),
}
INTEGER_FIELDS = {
    name: data_type
    for name, data_type in EVENT_FIELDS.items()
    if data_type in ("int", "bigint")
}
TEXT_FIELDS = tuple(
    name for name, data_type in EVENT_FIELDS.items() if data_type == "string"
)

# A typed observation has the same fields as an event, with event and ingestion times cast to timestamps.
OBSERVATION_COLUMNS = (
    "sim_patient_id",
    "source_dataset",
    "simulation_type",
    "sim_device_id",
    "sim_gateway_id",
    "department",
    "batch_id",
    "cycle",
    "csv_row_number",
    "event_timestamp",
    "ingestion_time",
    "patient_id",
    "admission_type",
    *MEASUREMENTS,
    *CLINICAL_INTEGERS,
)

SILVER_DERIVED = (
    "event_timestamp",
    "event_date",
    "abnormal_vitals_flag",
    "sepsis_risk_category",
)
SILVER_COLUMNS = (*EVENT_FIELDS, *SILVER_DERIVED, "silver_processed_at")

# Column names reserved in silver by the jobs or Spark. Source fields must not use them.
ABSENT_COLUMNS = "_absent_columns"
WORKING_COLUMNS = (
    ABSENT_COLUMNS,
    "_feed",
    "_exact_department",
    "_metadata",
    "raw_line",
    "is_event",
)

DASHBOARD_KEYS = ("department", "admission_type", "sepsis_risk_category")
GOLD_KEYS = ("event_date", *DASHBOARD_KEYS)
FEATURE_KEYS = ("time_index", "department", "admission_type")

# Deduplication key: identifies a source row within a feed cycle. Retried batches deliver duplicates.
DELIVERY_KEYS = ("source_dataset", "cycle", "csv_row_number")
