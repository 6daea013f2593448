-- with: labelled
SELECT
    * EXCLUDE (is_test, department, admission_type, deterioration_cases),
    department, admission_type, deterioration_cases
FROM labelled
