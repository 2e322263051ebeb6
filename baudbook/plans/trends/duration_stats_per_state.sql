-- Count, mean and quantiles of duration per state.
WITH ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY state_code ORDER BY duration) AS share
    FROM {{located_records}}
    WHERE duration IS NOT NULL
)
SELECT state_code, count(*) AS boards, count(*) FILTER (end_number IS NULL) AS assumed_count,
       count(*) FILTER (duration < 0) AS negative_count, avg(duration) AS mean_duration,
       min(duration) FILTER (share >= 0.5) AS median_duration,
       min(duration) FILTER (share >= 0.9) AS p90_duration
FROM ranked
GROUP BY state_code
