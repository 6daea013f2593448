-- with: delivered
SELECT
    row_number() OVER (ORDER BY ingestion_time, sim_patient_id) - 1 AS row_index,
    row_index // 25 + 1 AS new_batch_id,
    sim_patient_id, ingestion_time
FROM delivered
