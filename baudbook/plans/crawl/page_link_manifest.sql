-- Every link to a path on the same site, with its full url.
WITH found AS (
    SELECT page_id, url, regexp_extract_all(html, 'href="(/[^"]*)"', 1) AS paths FROM pages
),
links AS (
    SELECT page_id, url, generate_subscripts(paths, 1) AS match_no, unnest(paths) AS link_path
    FROM found
)
SELECT page_id, match_no::INTEGER AS match_no, link_path,
       nullif(regexp_extract(url, '^[A-Za-z]+://[^/?#]+'), '') || link_path AS target_url
FROM links
