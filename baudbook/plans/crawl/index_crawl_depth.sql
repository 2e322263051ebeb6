-- The fewest links from a front page to each url.
WITH RECURSIVE links AS (
    SELECT DISTINCT url, unnest(regexp_extract_all(html, 'href="([^"]*)"', 1)) AS target
    FROM index_pages
),
reached (url, depth, front_url) USING KEY (url) AS (
    SELECT DISTINCT url, 0, url FROM index_pages WHERE ends_with(url, '/index.html')
    UNION ALL
    SELECT target, min(depth) + 1, min(front_url)
    FROM reached JOIN links USING (url)
    WHERE target NOT IN (SELECT url FROM recurring.reached)
    GROUP BY target
)
SELECT url, depth, front_url
FROM (SELECT DISTINCT url FROM index_pages) LEFT JOIN reached USING (url)
