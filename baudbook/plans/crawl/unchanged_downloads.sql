-- Whether a saved file has the same lines as the one before it.
WITH contents AS (
    SELECT file_id, list(line ORDER BY line_no) AS lines FROM listing_lines GROUP BY file_id
)
SELECT d.file_id, d.previous_file_id, coalesce(len(own.lines), 0) AS line_count,
       CASE WHEN d.previous_file_id IS NULL THEN 'first'
            WHEN own.lines IS NOT DISTINCT FROM earlier.lines THEN 'unchanged'
            ELSE 'changed' END AS verdict
FROM {{successive_downloads}} d
LEFT JOIN contents own ON own.file_id = d.file_id
LEFT JOIN contents earlier ON earlier.file_id = d.previous_file_id
