-- The known columns of silver, without the run time.
SELECT
    * EXCLUDE (abnormal, high_risk, alerted, sepsis_risk_category),
    abnormal::INT AS abnormal_vitals_flag,
    sepsis_risk_category
FROM flagged
