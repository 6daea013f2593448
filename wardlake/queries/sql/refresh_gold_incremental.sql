-- with: typed=delivered_twice, flagged, daily
SELECT
    COLUMNS(lambda name: name NOT LIKE 'avg%'),
    avg_heart_rate, avg_respiratory_rate, avg_spo2_pct, avg_temperature_c, avg_sepsis_risk_score,
    EXISTS (FROM new_observations WHERE make_timestamp(epoch_us(event_timestamp))::DATE IS NOT DISTINCT FROM event_date)
        AS rebuilt
FROM daily
