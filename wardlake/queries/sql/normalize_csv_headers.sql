-- with: records, headers
SELECT * FROM headers
