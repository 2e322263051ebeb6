-- The numbered blocks of each file.
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY min(line_no)) AS block_no,
       min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS line_count,
       close_line IS NOT NULL AS closed
FROM {{block_lines}}
GROUP BY file_id, close_line
