-- with: objects, fields, converted, cast_events, typed=identified_events, flagged, daily, dashboard
SELECT * FROM dashboard
