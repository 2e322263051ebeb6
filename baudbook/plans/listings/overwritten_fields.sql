-- The settings of a record's field that differ from its last.
WITH settings AS (
    SELECT file_id, close_line, field_name, list(field_value ORDER BY line_no) AS texts
    FROM {{block_lines}}
    JOIN {{extract_listing_fields}} USING (file_id, line_no)
    SEMI JOIN {{parse_listings}} USING (file_id, close_line)
    GROUP BY ALL
)
SELECT file_id, close_line, field_name, texts[-1] AS kept_value,
       list_filter(texts, lambda text: text <> texts[-1]) AS lost_values
FROM settings
WHERE list_unique(texts) > 1
