-- with: delivered
SELECT
    sim_gateway_id, ingestion_time::DATE AS ingestion_date,
    count(*) AS total_records, count(*) - count(seconds) AS untimed_records,
    count(*) FILTER (seconds > 1800) AS late_records, count(*) FILTER (seconds < 0) AS future_records,
    quantile_cont(seconds, 0.5) AS median_lag_seconds, quantile_cont(seconds, 0.95) AS p95_lag_seconds,
    max(seconds) AS max_lag_seconds
FROM (SELECT *, (epoch_us(ingestion_time) - epoch_us(event_timestamp)) / 1e6 AS seconds FROM delivered)
GROUP BY ALL
