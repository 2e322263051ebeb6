-- The 100 most common shapes of lines that set no field.
WITH shapes AS (
    SELECT file_id, regexp_replace(regexp_replace(regexp_replace(
               line, '[A-Za-z]([A-Za-z ]*[A-Za-z])?', 'a', 'g'), '[0-9]+', '9', 'g'), ' +', ' ', 'g'
           ) AS shape
    FROM {{block_lines}} ANTI JOIN {{extract_listing_fields}} USING (file_id, line_no)
    WHERE line <> '' AND NOT closes
)
SELECT shape, (row_number() OVER (ORDER BY count(*) DESC, shape))::INTEGER AS rank_no,
       count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM shapes
GROUP BY shape
QUALIFY rank_no <= 100
