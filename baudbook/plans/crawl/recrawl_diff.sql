-- Phones added, removed and changed from one download of a url to the next.
WITH pairs AS (SELECT * FROM {{successive_downloads}} WHERE previous_file_id IS NOT NULL),
boards AS (
    SELECT * FROM {{parse_listings}}
    QUALIFY close_line = max(close_line) OVER (PARTITION BY file_id, phone)
),
later AS (SELECT * FROM pairs JOIN boards USING (file_id)),
earlier AS (
    SELECT pairs.*, boards.* EXCLUDE (file_id)
    FROM pairs JOIN boards ON boards.file_id = pairs.previous_file_id
),
compared AS (
    SELECT file_id, phone, previous_file_id,
           CASE WHEN a.close_line IS NULL THEN 'added'
                WHEN b.close_line IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           list_filter([
               CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
               CASE WHEN a.end_year IS DISTINCT FROM b.end_year THEN 'end_year' END,
               CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
               CASE WHEN a.software IS DISTINCT FROM b.software THEN 'software' END,
               CASE WHEN a.start_year IS DISTINCT FROM b.start_year THEN 'start_year' END,
               CASE WHEN a.state IS DISTINCT FROM b.state THEN 'state' END,
               CASE WHEN a.sysop IS DISTINCT FROM b.sysop THEN 'sysop' END
           ], lambda field: field IS NOT NULL) AS fields
    FROM earlier a FULL JOIN later b USING (file_id, phone, previous_file_id)
)
SELECT file_id, phone, previous_file_id, change_kind,
       CASE WHEN change_kind = 'changed' THEN fields ELSE [] END AS changed_fields
FROM compared
WHERE change_kind <> 'changed' OR len(fields) > 0
