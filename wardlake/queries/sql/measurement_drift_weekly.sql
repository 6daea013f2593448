-- with: typed=delivered, flagged, measured
WITH weekly AS (
    SELECT department, measurement, value, date_trunc('week', event_date)::DATE AS own_week
    FROM measured
    WHERE isfinite(value) AND event_date IS NOT NULL AND measurement IN (
        'heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp', 'sepsis_risk_score')
), shares AS (
    SELECT
        department, measurement, week_start,
        count(*) FILTER (own_week = week_start) OVER pair AS value_count,
        count(*) FILTER (own_week < week_start) OVER pair AS previous_count,
        count(*) FILTER (own_week = week_start) OVER (pair ORDER BY value) / nullif(value_count, 0)
            - count(*) FILTER (own_week < week_start) OVER (pair ORDER BY value) / nullif(previous_count, 0) AS gap
    FROM (SELECT *, unnest([own_week, own_week + 7]) AS week_start FROM weekly)
    WINDOW pair AS (PARTITION BY department, measurement, week_start)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS ks_distance FROM shares WHERE gap IS NOT NULL GROUP BY ALL
