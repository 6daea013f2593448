-- with: delivered
SELECT DISTINCT
    sim_patient_id, ingestion_time, source_dataset, event_timestamp,
    max(event_timestamp) OVER (PARTITION BY source_dataset ORDER BY epoch_us(ingestion_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS feed_clock,
    (epoch_us(feed_clock) - epoch_us(event_timestamp)) / 6e7 AS minutes_behind
FROM delivered
QUALIFY minutes_behind > 360
