-- The rows of `as_sent`, with the fallbacks for columns that no event has.
WITH feed AS (SELECT list(DISTINCT name) AS sent FROM fields)
SELECT as_sent.* REPLACE (
    IF('event_time' IN sent, event_date, DATE '2024-02-02') AS event_date,
    IF('department' IN sent, department, 'Unknown') AS department,
    IF('admission_type' IN sent, admission_type, 'Unknown') AS admission_type,
    IF(list_has_all(sent, ['heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp']),
        abnormal, NULL) AS abnormal,
    IF('sepsis_risk_score' IN sent, sepsis_risk_category, 'UNKNOWN') AS sepsis_risk_category,
    IF('deterioration_next_12h' IN sent, deterioration_next_12h, 0) AS deterioration_next_12h,
    IF('nurse_alert' IN sent, nurse_alert, 0) AS nurse_alert
)
FROM as_sent, feed
