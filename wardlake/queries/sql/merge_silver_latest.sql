-- with: delivered_twice
SELECT
    * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER (PARTITION BY sim_patient_id) THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM delivered_twice
QUALIFY row_number() OVER (PARTITION BY sim_patient_id ORDER BY ingestion_time DESC, is_new) = 1
