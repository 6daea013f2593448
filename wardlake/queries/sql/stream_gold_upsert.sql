-- with: typed=delivered, flagged, daily
SELECT
    COLUMNS(lambda name: name NOT LIKE 'avg%'),
    avg_heart_rate, avg_respiratory_rate, avg_spo2_pct, avg_temperature_c, avg_sepsis_risk_score
FROM daily
