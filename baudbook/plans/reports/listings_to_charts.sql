-- Starts and mean duration per year and state in the newest download of each url.
WITH newest AS (
    SELECT arg_max(file_id, (fetched_at, file_id)) AS file_id
    FROM downloads
    WHERE http_status = 200
    GROUP BY url
),
board_records AS (SELECT * FROM {{parse_listings}} JOIN newest USING (file_id))
SELECT start_year, state_code, count(*) AS starts, avg(duration) AS mean_duration
FROM {{located_records}}
WHERE start_year IS NOT NULL
GROUP BY ALL
