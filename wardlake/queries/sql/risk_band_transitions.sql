-- with: typed=delivered, flagged, readings, timelines
SELECT
    a.department, a.sepsis_risk_category AS from_band, b.sepsis_risk_category AS to_band,
    count(*) AS transitions, count(DISTINCT a.patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY a.department, from_band) AS transition_share
FROM timelines a JOIN timelines b ON a.patient_id = b.patient_id AND a.position + 1 = b.position
GROUP BY a.department, from_band, to_band
