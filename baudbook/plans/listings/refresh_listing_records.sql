-- The records of each url's newest saved file.
WITH newest AS (
    SELECT url, arg_max(file_id, (fetched_at, file_id)) AS file_id
    FROM downloads
    WHERE http_status = 200
    GROUP BY url
)
SELECT * FROM newest JOIN {{parse_listings}} USING (file_id)
