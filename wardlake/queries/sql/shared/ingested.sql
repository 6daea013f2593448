-- What ingestion makes of every row of every upload.
SELECT
    dataset_name, csv_row_number,
    IF(bool_or(name = 'source_dataset'), max(text) FILTER (name = 'source_dataset'), dataset_name) AS source_dataset,
    IF(bool_or(name = 'batch_id'), TRY_CAST(max(text) FILTER (name = 'batch_id' AND kind = 'BIGINT') AS BIGINT),
        csv_row_number // 25 + 1) AS batch_id,
    IF(bool_or(name = 'sim_patient_id'), max(text) FILTER (name = 'sim_patient_id'),
        'P-' || sha256(dataset_name || ':' || csv_row_number)[:12]) AS sim_patient_id,
    TRY_CAST(max(text) FILTER (name = 'patient_id' AND kind = 'BIGINT') AS BIGINT) AS patient_id,
    (max(text) FILTER (name = 'heart_rate' AND kind IN ('BIGINT', 'DOUBLE')))::DOUBLE AS heart_rate,
    max(text) FILTER (name = 'admission_type') AS admission_type,
    count_if(kind = 'NULL')::INT AS null_cells,
    count_if(kind = 'BOOLEAN')::INT AS boolean_cells,
    count_if(kind IN ('BIGINT', 'DOUBLE'))::INT AS number_cells,
    count_if(kind = 'VARCHAR')::INT AS text_cells
FROM cells
GROUP BY dataset_name, csv_row_number
