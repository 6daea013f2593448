-- with: labelled
SELECT
    * EXCLUDE (is_test, deterioration_cases),
    deterioration_cases AS actual_deterioration_cases,
    avg(deterioration_cases) FILTER (NOT is_test) OVER () AS training_mean
FROM labelled
QUALIFY is_test
