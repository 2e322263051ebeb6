-- Every mention of a listing in an index page, with where to fetch and save it.
WITH found AS (
    SELECT page_id, url, regexp_extract_all(html, '([0-9]{1,3})\.txt', 1) AS keys FROM index_pages
),
mentions AS (
    SELECT page_id, url, generate_subscripts(keys, 1)::INTEGER AS match_no, unnest(keys) AS file_key
    FROM found
)
SELECT page_id, match_no, file_key,
       regexp_replace(url, '[^/]*$', '') || file_key || '/' || file_key || '.txt' AS target_url,
       'downloads/' || file_key || '.txt' AS file_name
FROM mentions
