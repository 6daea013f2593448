"""Report tests using small, hand-written datasets with manually verifiable results."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.helpers import create_observations_df
from tests.odd_tables import START, make_observation, make_observation_table
from wardlake.operators import departments, measurements, patients
from wardlake.operators.dashboard import dashboard_metrics
from wardlake.operators.features import build_hourly_features
from wardlake.operators.gold import to_gold
from wardlake.operators.silver import to_silver, with_known_fields
from wardlake.session import create_local_dataframe

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def create_readings_df(spark, *readings):
    """Create a DataFrame of one patient's readings from (time offset, column values) pairs."""
    rows = [
        make_observation(i, event_timestamp=START + offset, **values)
        for i, (offset, values) in enumerate(readings)
    ]
    return create_observations_df(spark, rows)


def test_end_to_end_from_silver_to_dashboard_and_features(spark):
    events_df = create_local_dataframe(
        spark,
        [
            ("P-1", "2024-01-01T23:59:59Z", 0, 130, 0.3, 1),
            ("P-2", "2024-01-02T00:00:00Z", 0, 70, 0.1, 1),
            ("P-3", "2024-01-02T00:00:01Z", 1, 80, None, None),
            ("P-3", "2024-01-02T00:00:02Z", None, None, 0.2, 0),
            (None, "2024-01-02T00:00:03Z", 1, 200, 0.9, 1),
        ],
        "sim_patient_id string, event_time string, hour_from_admission int, "
        "heart_rate int, sepsis_risk_score double, nurse_alert int",
    )
    silver_df = to_silver(with_known_fields(events_df))
    gold_df = to_gold(silver_df)
    columns = (
        "total_records",
        "abnormal_vitals_rate",
        "nurse_alert_rate",
        "avg_heart_rate",
        "avg_sepsis_risk_score",
    )
    assert gold_df.orderBy("event_date").select(*columns).collect() == [
        (1, 1, 1, 130, 0.3),
        (3, 0, 0.3333, 75, 0.15),
    ]
    assert dashboard_metrics(gold_df).select(*columns).collect() == [
        (4, 0.5, 0.6667, 102.5, 0.225)
    ]
    hourly_df = (
        build_hourly_features(silver_df)
        .orderBy("time_index")
        .select("total_records", "nurse_alert_cases", "avg_heart_rate")
    )
    assert hourly_df.collect() == [(2, 2, 100), (1, None, 80)]


def test_trend_window_is_inclusive_and_unaffected_by_expired_outlier(spark):
    df = create_readings_df(
        spark,
        (0 * HOUR, {"heart_rate": 1e300}),
        (6 * HOUR, {"heart_rate": 60.0}),
        (6 * HOUR + TICK, {"heart_rate": 70.0}),
        (6 * HOUR + TICK, {"heart_rate": 80.0}),
    )
    trends_df = (
        patients.compute_vital_trends(df)
        .orderBy("sim_patient_id")
        .select("readings_6h", "mean_heart_rate_6h")
    )
    assert trends_df.collect() == [(1, 1e300), (2, 5e299), (3, 70), (3, 70)]


def test_forward_fill_does_not_reset_lab_age(spark):
    df = create_readings_df(
        spark, (0 * HOUR, {"lactate": 2.0}), (24 * HOUR, {}), (24 * HOUR + TICK, {})
    )
    filled_df = (
        patients.forward_fill_labs(df)
        .orderBy("sim_patient_id")
        .select("lactate", "carried_labs")
    )
    assert filled_df.collect() == [(2.0, 0), (2.0, 1), (None, 0)]


def test_census_counts_patient_in_latest_department_for_under_four_hours(spark):
    df = create_readings_df(
        spark,
        (0 * HOUR, {"department": "Emergency"}),
        (HOUR + TICK, {"department": "ICU"}),
    )
    census = departments.compute_hourly_census(df).orderBy("census_at").collect()
    assert [row.department for row in census] == ["Emergency"] * 2 + ["ICU"] * 4


def test_correction_with_null_patient_id_excludes_reading_from_stays(spark):
    df = create_observations_df(
        spark,
        [
            make_observation(0),
            make_observation(0, patient_id=None, ingestion_time=START + HOUR),
        ],
    )
    assert patients.summarize_stays(df).isEmpty()


def test_nan_is_abnormal_even_when_omitted_from_parquet_statistics(spark, tmp_path):
    pq.write_table(
        make_observation_table(
            [make_observation(0), make_observation(1, heart_rate=math.nan)]
        ),
        tmp_path / "rows.parquet",
    )
    [row] = departments.abnormal_breakdown(spark.read.parquet(str(tmp_path))).collect()
    assert (row.triggered_by, row.abnormal_records) == ("heart_rate", 1)


def test_constant_column_has_null_correlation_and_zero_stddev(spark):
    df = create_readings_df(
        spark,
        *(
            (HOUR, {"heart_rate": 60.0 + step, "lactate": 5.0 - step, "spo2_pct": 0.1})
            for step in range(7)
        )
    )
    for partitioned_df in (df.coalesce(1), df.repartition(3)):
        correlations = {
            row[:2]: row[2:]
            for row in measurements.compute_correlations(partitioned_df).collect()
        }
        assert correlations["heart_rate", "lactate"] == (7, pytest.approx(-1))
        assert (
            correlations["heart_rate", "spo2_pct"]
            == correlations["heart_rate", "systolic_bp"]
            == (7, None)
        )
        assert correlations["creatinine", "lactate"] == (0, None)
        assert (
            measurements.profile_measurements(partitioned_df)
            .where("measurement = 'spo2_pct'")
            .first()
            .stddev_value
            == 0
        )


def test_masked_outliers_are_removed_iteratively(spark):
    heart_rates = [70.0, 72.0] * 20 + [10.0**power for power in range(3, 9)]
    df = create_readings_df(
        spark, *((HOUR, {"heart_rate": heart_rate}) for heart_rate in heart_rates)
    )
    reference_range = (
        measurements.compute_reference_ranges(df).where("vital = 'heart_rate'").first()
    )
    assert reference_range[2:7] == (46, 40, 70, 72, pytest.approx(71))
