-- with: typed=delivered, flagged, daily, dashboard
SELECT * FROM dashboard
