-- Each file that is saved, or that an index page of its folder asks for, and what became of it.
WITH asked AS (
    SELECT folder || name AS file_path, count(*) AS mentions,
           'http://lists.example/' || name[:-5] || '/' || name AS target_url
    FROM (
        SELECT regexp_extract(file_path, '(?s)^.*/') AS folder,
               unnest(regexp_extract_all(line, '[0-9]{1,3}\.txt')) AS name
        FROM {{read_listing_files}}
        WHERE ends_with(file_path, '.html')
    )
    GROUP BY folder, name
),
parsed AS (SELECT file_path, count(*) AS records FROM {{parse_listing_folder}} GROUP BY ALL)
SELECT regexp_extract(file_path, '(?s)^.*/') AS folder,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       coalesce(asked.mentions, 0) AS mentions, target_url, coalesce(records, 0) AS record_count,
       CASE WHEN ends_with(file_path, '.html') THEN 'index'
            WHEN asked.mentions IS NULL THEN 'unlisted'
            WHEN file_bytes IS NULL THEN 'missing'
            WHEN records IS NULL THEN 'no_records'
            ELSE 'parsed' END AS outcome
FROM listing_files LEFT JOIN parsed USING (file_path) FULL JOIN asked USING (file_path)
