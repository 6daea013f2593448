SELECT * FROM (
    SELECT
        patient_id,
        median(heart_rate) FILTER (isfinite(heart_rate)) AS median_heart_rate,
        median(respiratory_rate) FILTER (isfinite(respiratory_rate)) AS median_respiratory_rate,
        median(spo2_pct) FILTER (isfinite(spo2_pct)) AS median_spo2_pct,
        median(temperature_c) FILTER (isfinite(temperature_c)) AS median_temperature_c,
        median(systolic_bp) FILTER (isfinite(systolic_bp)) AS median_systolic_bp,
        count(*) FILTER (deterioration_event = 1) > 0 AS deteriorated
    FROM observations
    GROUP BY patient_id
)
WHERE COLUMNS(*) IS NOT NULL
