-- with: typed=delivered, flagged, measured
WITH RECURSIVE passes AS (
    SELECT department, measurement AS vital, count(*) AS value_count, list(value) AS kept
    FROM measured
    WHERE isfinite(value) AND measurement IN ('heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp')
    GROUP BY ALL
    UNION ALL
    SELECT department, vital, value_count, [value FOR value IN kept IF abs(value - mean) <= reach]
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM passes)
    WHERE list_min(kept) < list_max(kept) AND greatest(list_max(kept) - mean, mean - list_min(kept)) > reach
)
SELECT
    department, vital, value_count, len(kept) AS kept_count, list_min(kept) AS kept_min, list_max(kept) AS kept_max,
    list_avg(kept) AS kept_mean, list_stddev_samp(kept) AS kept_stddev
FROM passes
QUALIFY kept_count = min(kept_count) OVER (PARTITION BY department, vital)
