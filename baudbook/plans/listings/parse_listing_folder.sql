-- The records of the raw files.
WITH listing_lines AS (SELECT file_path AS file_id, line_no, line FROM {{read_listing_files}})
SELECT * RENAME (file_id AS file_path) FROM {{parse_listings}}
