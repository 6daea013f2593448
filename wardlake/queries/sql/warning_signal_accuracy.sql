-- with: typed=delivered, flagged
WITH signals AS (
    SELECT
        department, deterioration_next_12h = 1 AS positive,
        unnest(['abnormal_vitals', 'high_sepsis_risk', 'nurse_alert']) AS signal_name,
        unnest([abnormal, high_risk, alerted]) AS fired
    FROM flagged
    WHERE deterioration_next_12h IN (0, 1)
)
SELECT
    department, signal_name,
    count(*) FILTER (fired AND positive) AS true_positives,
    count(*) FILTER (fired AND NOT positive) AS false_positives,
    count(*) FILTER (NOT fired AND positive) AS false_negatives,
    count(*) FILTER (NOT fired AND NOT positive) AS true_negatives,
    avg(fired::INT) FILTER (positive) AS sensitivity,
    avg((NOT fired)::INT) FILTER (NOT positive) AS specificity,
    avg(positive::INT) FILTER (fired) AS positive_predictive_value
FROM signals
GROUP BY ALL
