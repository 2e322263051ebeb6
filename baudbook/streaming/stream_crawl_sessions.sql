-- Each host's runs of downloads without a gap of more than 30 minutes.
WITH marked AS (
    SELECT regexp_extract(url, '://([^/]*)', 1) AS host, fetched_at, http_status,
           fetched_at > lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at)
               + INTERVAL 30 MINUTE AS after_gap
    FROM downloads
    WHERE contains(url, '://')
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY host ORDER BY fetched_at) AS visit
    FROM marked
)
SELECT host, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures
FROM numbered
GROUP BY host, visit
