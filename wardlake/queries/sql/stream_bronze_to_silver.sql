-- with: objects, fields, converted, cast_events, typed=identified_events, flagged, silver
SELECT * FROM silver
