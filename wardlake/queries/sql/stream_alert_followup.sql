-- with: typed=delivered, flagged
SELECT
    a.patient_id, a.event_timestamp AS abnormal_at, min(b.event_timestamp) AS alerted_at, alerted_at IS NULL AS unanswered
FROM flagged a LEFT JOIN (SELECT * FROM flagged WHERE alerted) b
    ON a.patient_id = b.patient_id AND b.event_timestamp BETWEEN a.event_timestamp AND a.event_timestamp + INTERVAL 2 HOUR
WHERE a.abnormal AND a.patient_id IS NOT NULL AND a.event_timestamp IS NOT NULL
GROUP BY a.patient_id, a.event_timestamp
