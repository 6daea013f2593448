WITH ranked AS (
    SELECT
        department, sepsis_risk_score AS threshold, deterioration_next_12h = 1 AS positive,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM observations
    WHERE isfinite(sepsis_risk_score) AND deterioration_next_12h IN (0, 1)
    WINDOW rising AS (PARTITION BY department ORDER BY sepsis_risk_score)
), counted AS (
    SELECT DISTINCT
        department, threshold,
        count(*) FILTER (positive) OVER (ward ORDER BY threshold DESC) AS true_positives,
        count(*) FILTER (NOT positive) OVER (ward ORDER BY threshold DESC) AS false_positives,
        nullif(count(*) FILTER (positive) OVER ward, 0) AS positives,
        nullif(count(*) FILTER (NOT positive) OVER ward, 0) AS negatives,
        sum(mid_rank) FILTER (positive) OVER ward AS rank_sum
    FROM ranked
    WINDOW ward AS (PARTITION BY department)
)
SELECT
    department, threshold, true_positives, false_positives,
    true_positives / positives AS true_positive_rate, false_positives / negatives AS false_positive_rate,
    (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) AS auc
FROM counted
