-- The enriched records of the records file.
WITH board_records AS (SELECT * RENAME (line_id AS record_id) FROM {{json_records}})
SELECT * RENAME (record_id AS line_id) FROM {{enriched_records_report}}
