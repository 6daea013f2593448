-- with: records, headers, cells, ingested
SELECT dataset_name, csv_row_number, source_dataset, sim_patient_id, patient_id, heart_rate, admission_type FROM ingested
