-- with: delivered
SELECT *, count(*) OVER (PARTITION BY source_dataset, cycle, csv_row_number) AS copies
FROM delivered
QUALIFY row_number() OVER (PARTITION BY source_dataset, cycle, csv_row_number ORDER BY ingestion_time, sim_patient_id) = 1
