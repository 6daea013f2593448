-- The last delivered version of every source row.
SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY sim_patient_id ORDER BY ingestion_time DESC) = 1
