-- Wanted listings against download attempts.
WITH wanted AS (
    SELECT page_id, target_url AS url, count(*) AS mentions FROM {{download_manifest}} GROUP BY ALL
),
tried AS (
    SELECT page_id, url, count(*) AS attempts, bool_or(http_status = 200) AS saved
    FROM downloads
    GROUP BY ALL
)
SELECT page_id, url, coalesce(mentions, 0) AS mentions, coalesce(attempts, 0) AS attempts,
       CASE WHEN wanted.mentions IS NULL THEN 'unlisted'
            WHEN tried.attempts IS NULL THEN 'missing'
            WHEN saved THEN 'saved'
            ELSE 'failed' END AS outcome
FROM wanted FULL JOIN tried USING (page_id, url)
