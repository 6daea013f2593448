-- with: typed=delivered, flagged, readings, timelines
WITH labs AS (
    SELECT sim_patient_id, patient_id, event_timestamp, position, lab, IF(isfinite(value), value, NULL) AS own
    FROM timelines UNPIVOT INCLUDE NULLS (value FOR lab IN (wbc_count, lactate, creatinine, crp_level, hemoglobin))
), filled AS (
    SELECT *, IF(max(event_timestamp) FILTER (own IS NOT NULL) OVER so_far >= event_timestamp - INTERVAL 24 HOUR,
        last_value(own IGNORE NULLS) OVER so_far, NULL) AS value
    FROM labs
    WINDOW so_far AS (PARTITION BY patient_id, lab ORDER BY position)
)
SELECT
    sim_patient_id, patient_id, event_timestamp,
    max(value) FILTER (lab = 'wbc_count') AS wbc_count, max(value) FILTER (lab = 'lactate') AS lactate,
    max(value) FILTER (lab = 'creatinine') AS creatinine, max(value) FILTER (lab = 'crp_level') AS crp_level,
    max(value) FILTER (lab = 'hemoglobin') AS hemoglobin,
    (count(value) - count(own))::INT AS carried_labs
FROM filled
GROUP BY ALL
