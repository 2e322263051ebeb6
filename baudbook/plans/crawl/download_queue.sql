-- Listings not saved since they were last named, numbered per host.
WITH named AS (
    SELECT target_url, max(fetched_at) AS named_at
    FROM {{download_manifest}} JOIN index_pages USING (page_id)
    GROUP BY target_url
),
saved AS (
    SELECT url AS target_url, max(fetched_at) AS saved_at
    FROM downloads
    WHERE http_status = 200
    GROUP BY url
)
SELECT regexp_extract(target_url, '://([^/]*)', 1) AS host, target_url, named_at, saved_at,
       row_number() OVER (PARTITION BY host ORDER BY saved_at NULLS FIRST, target_url) AS turn_no
FROM named LEFT JOIN saved USING (target_url)
WHERE contains(target_url, '://') AND coalesce(saved_at < named_at, true)
