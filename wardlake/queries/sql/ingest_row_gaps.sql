SELECT
    source_dataset, cycle,
    lag(csv_row_number) OVER (PARTITION BY source_dataset, cycle ORDER BY csv_row_number) + 1 AS first_missing,
    csv_row_number - 1 AS last_missing,
    csv_row_number - first_missing AS missing_rows
FROM observations
QUALIFY missing_rows > 0
