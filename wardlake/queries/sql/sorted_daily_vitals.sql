-- with: typed=delivered, flagged, measured
SELECT event_date, department, measurement AS vital, list_sort(list(value)) AS sorted_values
FROM measured
WHERE isfinite(value) AND measurement IN ('heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp')
GROUP BY ALL
