-- with: typed=delivered, flagged, daily
SELECT *, TIMESTAMP '2024-02-02' AS gold_processed_at FROM daily
