-- with: typed=delivered, flagged, measured
SELECT
    source_dataset, measurement,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_values,
    count(usable) AS finite_values, count(DISTINCT usable) AS distinct_values,
    min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value, stddev_samp(usable) AS stddev_value
FROM (SELECT *, IF(isfinite(value), value, NULL) AS usable FROM measured)
GROUP BY ALL
