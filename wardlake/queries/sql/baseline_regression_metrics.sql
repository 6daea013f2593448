-- with: labelled
WITH scored AS (
    SELECT department, deterioration_cases AS actual, actual - greatest(0, coalesce(
        avg(actual) FILTER (NOT is_test) OVER (PARTITION BY department, admission_type),
        avg(actual) FILTER (NOT is_test) OVER ())) AS error
    FROM labelled
    QUALIFY is_test
)
SELECT
    department, count(*) AS test_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    IF(min(actual) = max(actual), (rmse = 0)::DOUBLE, 1 - avg(error * error) / var_pop(actual)) AS r2
FROM scored
GROUP BY ROLLUP (department)
