WITH keyed AS (
    SELECT
        source_dataset, patient_id, 'P-' || sha256(source_dataset || ':' || patient_id)[:12] AS patient_key,
        count(DISTINCT sim_patient_id) AS source_rows
    FROM observations
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY patient_key) > 1 AS key_collides FROM keyed
