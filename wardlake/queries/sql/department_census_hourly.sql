-- with: typed=delivered, flagged, readings, timelines
WITH recent AS (
    SELECT *, date_trunc('hour', event_timestamp) + to_hours(unnest(range(5))) AS census_at FROM timelines
), present AS (
    SELECT *
    FROM recent
    WHERE event_timestamp <= census_at AND census_at < event_timestamp + INTERVAL 4 HOUR
    QUALIFY position = max(position) OVER (PARTITION BY patient_id, census_at)
)
SELECT census_at, department, count(*) AS patients, count(*) FILTER (high_risk) AS high_risk_patients
FROM present
GROUP BY ALL
