-- with: records, headers, cells, ingested
SELECT * FROM ingested
