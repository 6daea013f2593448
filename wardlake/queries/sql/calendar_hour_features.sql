-- with: typed=delivered, flagged
WITH timed AS (SELECT *, date_trunc('hour', event_timestamp) AS own_hour FROM flagged WHERE event_timestamp IS NOT NULL),
grid AS (
    SELECT ward, unnest((SELECT generate_series(min(own_hour), max(own_hour), INTERVAL 1 HOUR) FROM timed)) AS hour_start
    FROM (SELECT DISTINCT department AS ward FROM timed)
), series AS (
    SELECT
        ward AS department, hour_start, count(own_hour) AS total_records,
        count(*) FILTER (deterioration_next_12h = 1) AS deterioration_cases,
        count(*) FILTER (abnormal) AS abnormal_vitals_cases
    FROM grid LEFT JOIN timed ON ward IS NOT DISTINCT FROM department AND hour_start = own_hour
    GROUP BY ward, hour_start
)
SELECT
    *,
    lag(deterioration_cases, 12) OVER hours AS cases_12h_before,
    lag(deterioration_cases, 24) OVER hours AS cases_24h_before,
    lead(deterioration_cases, 12) OVER hours AS cases_12h_after,
    (sum(abnormal_vitals_cases) OVER (hours ROWS 5 PRECEDING))::BIGINT AS abnormal_last_6h
FROM series
WINDOW hours AS (PARTITION BY department ORDER BY hour_start)
