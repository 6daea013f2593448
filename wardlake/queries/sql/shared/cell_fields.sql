-- The cells of the uploads as the fields of bronze events.
SELECT dataset_name AS file_path, csv_row_number AS line_no, name, kind, text FROM cells WHERE name <> 'sim_patient_id'
UNION ALL
SELECT dataset_name, csv_row_number, 'sim_patient_id', 'VARCHAR', sim_patient_id FROM ingested
