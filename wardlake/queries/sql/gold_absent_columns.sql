-- with: objects, fields, converted, typed=cast_events, flagged, silver_per_feed
SELECT
    source_dataset, event_date, department, admission_type, sepsis_risk_category,
    count(*) AS total_records,
    sum(COLUMNS('(.*)_flag'))::BIGINT AS "\1_count",
    sign(sum(COLUMNS('(.*)_flag')))
        * ((20000 * abs(sum(COLUMNS('(.*)_flag'))) + count(*)) // (2 * count(*))) / 10000 AS "\1_rate"
FROM silver_per_feed
GROUP BY source_dataset, event_date, department, admission_type, sepsis_risk_category
