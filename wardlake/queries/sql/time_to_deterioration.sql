-- with: typed=delivered, flagged, readings
WITH outcomes AS (
    SELECT
        admission_type, deterioration_event,
        CASE deterioration_event WHEN 1 THEN deterioration_hour WHEN 0 THEN los_hours END AS stay_hour
    FROM readings
    WHERE patient_id IS NOT NULL AND stay_hour >= 0
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC NULLS LAST, sim_patient_id DESC) = 1
), hours AS (
    SELECT
        admission_type, stay_hour,
        (sum(count(*)) OVER (PARTITION BY admission_type ORDER BY stay_hour DESC))::BIGINT AS at_risk,
        count(*) FILTER (deterioration_event = 1) AS event_count,
        count(*) FILTER (deterioration_event = 0) AS censored_count
    FROM outcomes
    GROUP BY admission_type, stay_hour
)
SELECT *, product(1 - event_count / at_risk) OVER (PARTITION BY admission_type ORDER BY stay_hour) AS event_free_share
FROM hours
