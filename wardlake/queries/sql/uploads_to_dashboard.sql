-- with: records, headers, cells, ingested, fields=cell_fields, converted, cast_events, typed=identified_events, as_sent=flagged, flagged=with_fallbacks, daily, dashboard
SELECT * FROM dashboard
