-- Phones that a file mentions and none of its records has.
WITH mentions AS (
    SELECT file_id, line_no, unnest(regexp_extract_all(line, '\d{3}-\d{3}-\d{4}')) AS phone
    FROM listing_lines
)
SELECT file_id, phone, count(*) AS mentions, min(line_no) AS first_line
FROM mentions ANTI JOIN {{parse_listings}} USING (file_id, phone)
GROUP BY ALL
