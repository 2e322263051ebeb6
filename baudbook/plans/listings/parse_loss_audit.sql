-- What becomes of each file's phone lines.
WITH phones AS (SELECT * FROM {{extract_listing_fields}} WHERE field_name = 'phone')
SELECT file_id, count(*) AS line_count, count(*) FILTER (closes) AS closed_blocks,
       count(DISTINCT close_line) FILTER (field_name IS NOT NULL) AS record_count,
       count(field_name) FILTER (close_line IS NOT NULL) - record_count AS overwritten_phones,
       count(*) FILTER (close_line IS NULL) AS tail_lines,
       count(field_name) FILTER (close_line IS NULL) AS tail_phones
FROM {{block_lines}} LEFT JOIN phones USING (file_id, line_no)
GROUP BY file_id
