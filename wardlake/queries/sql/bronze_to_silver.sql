-- with: objects, fields, converted, cast_events, typed=identified_events, flagged, silver
SELECT *, TIMESTAMP '2024-02-02' AS silver_processed_at FROM silver
