-- with: typed=delivered, flagged
WITH RECURSIVE uses AS (SELECT DISTINCT patient_id, sim_device_id, event_date FROM flagged WHERE patient_id IS NOT NULL),
links AS (SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM uses a JOIN uses b USING (sim_device_id, event_date)),
reached AS (
    SELECT patient_id, patient_id AS origin FROM uses
    UNION
    SELECT b, origin FROM reached JOIN links ON a = patient_id WHERE origin < b
), members AS (SELECT patient_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT
    patient_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(*) FILTER (ever_high) OVER (PARTITION BY group_id) AS high_risk_patients
FROM members JOIN (SELECT patient_id, bool_or(high_risk) AS ever_high FROM flagged GROUP BY ALL) USING (patient_id)
