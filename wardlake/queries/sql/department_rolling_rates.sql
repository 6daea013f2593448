-- with: typed=delivered, flagged
WITH days AS (SELECT DISTINCT department AS ward, event_date AS last_day FROM flagged WHERE event_date IS NOT NULL),
rates AS (
    SELECT
        department, last_day AS event_date,
        count(*) FILTER (flagged.event_date = last_day) AS day_records,
        count(*) AS window_records,
        count(*) FILTER (abnormal) / count(*) AS abnormal_rate_7d,
        count(*) FILTER (deterioration_next_12h = 1) / count(*) AS deterioration_rate_7d
    FROM days JOIN flagged ON ward IS NOT DISTINCT FROM department AND event_date BETWEEN last_day - 6 AND last_day
    GROUP BY department, last_day
)
SELECT *, (rank() OVER (PARTITION BY event_date ORDER BY deterioration_rate_7d DESC))::INT AS deterioration_rank FROM rates
