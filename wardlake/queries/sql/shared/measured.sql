-- One row for every observation and floating-point column, nulls included.
SELECT source_dataset, department, event_timestamp, event_date, measurement, value
FROM flagged UNPIVOT INCLUDE NULLS (value FOR measurement IN (
    heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp, diastolic_bp, oxygen_flow,
    wbc_count, lactate, creatinine, crp_level, hemoglobin, sepsis_risk_score, baseline_risk_score))
