-- Each saved download with the one before it of the same url.
SELECT file_id,
       lag(file_id) OVER (PARTITION BY url ORDER BY fetched_at, file_id) AS previous_file_id
FROM downloads
WHERE http_status = 200
