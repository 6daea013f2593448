-- with: typed=delivered, flagged
SELECT
    department,
    concat_ws('+', IF(heart_rate > 120, 'heart_rate', NULL), IF(respiratory_rate > 24, 'respiratory_rate', NULL),
        IF(spo2_pct < 92, 'spo2_pct', NULL), IF(temperature_c > 38, 'temperature_c', NULL),
        IF(systolic_bp < 90, 'systolic_bp', NULL)) AS triggered_by,
    count(*) AS abnormal_records,
    count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share,
    count(*) FILTER (alerted) AS nurse_alerts,
    count(*) FILTER (deterioration_next_12h = 1) AS deteriorations
FROM flagged
WHERE abnormal
GROUP BY department, triggered_by
